"""Deduplication that keeps one complete row per key.

The retained row is selected by a min aggregate over a total order. The result is therefore
independent of input order, and a hot key is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.functions.identity import INGESTED_AT, KEY
from recordhub.functions.text import quoted


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    order: Sequence[Column | str] = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key by ``order``, breaking ties on the remaining columns.

    Fields are never merged across rows. ``totals`` are extra per-key aggregates, added as columns.
    """
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    ranked = F.struct(
        F.struct(*order).alias("rank"), F.struct(*value_columns).alias("fields")
    )
    grouped = df.groupBy(*keys).agg(F.min(ranked).alias("_first"), *totals)
    agg_columns = grouped.columns[len(keys) + 1 :]
    if conflicts := set(agg_columns) & set(df.columns):
        raise ValueError(f"the table already has the columns {sorted(conflicts)}")
    return grouped.selectExpr(
        *(
            name if name in keys else f"_first.fields.{quoted(name)}"
            for name in df.columns
        ),
        *agg_columns,
    )


def deduplicate(
    records: DataFrame,
    order: Sequence[Column | str] = (),
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return one record per identity hash, with its input row count in ``n_rows``."""
    return first_per_key(
        records, order=order, totals=[F.expr("count(*) AS n_rows"), *totals]
    )


def latest_per_key(
    master: DataFrame, totals: Sequence[Column] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ingested row per key; tie-break ascending by ``ties``, then all columns."""
    newest_first = [F.isnull(INGESTED_AT), -F.unix_micros(INGESTED_AT), *ties]
    return first_per_key(master, order=newest_first, totals=totals)
