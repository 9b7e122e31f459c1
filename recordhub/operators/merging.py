"""Merge a dataset into the master table by key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.functions.identity import INGESTED_AT, KEY
from recordhub.functions.text import quoted
from recordhub.operators import shaping
from recordhub.operators.dedup import latest_per_key


def compact(master: DataFrame) -> DataFrame:
    """Return the latest ``record`` per key, with its ``n_copies`` and ``first_ingested`` time."""
    aggregates = [
        F.expr("count(*) AS n_copies"),
        F.min(INGESTED_AT).alias("first_ingested"),
    ]
    records = master.selectExpr(KEY, INGESTED_AT, "struct(*) AS record")
    return latest_per_key(records, aggregates).drop(KEY, INGESTED_AT)


def upsert(
    master: DataFrame, dataset: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Upsert ``dataset`` into ``master``, returning (``record``, ``outcome``) per key in either.

    Keys in ``dataset`` must be unique. Its non-null values overwrite those of the key's latest
    row. The outcome is ``inserted``, ``updated``, ``unchanged`` or, for keys not in the dataset,
    ``untouched``. Change detection only compares string columns that already exist in ``master``.
    """
    incoming = shaping.conform_for_load(dataset, as_of, keep_nulls=True)
    join_sides = {"new": incoming, "old": latest_per_key(master)}

    def build_merge_expr(name: str) -> str:
        sources = [
            f"{side}.{quoted(name)}"
            for side, df in join_sides.items()
            if name in df.columns
        ]
        fallback = "NULL" if name == INGESTED_AT else "''"
        return f"coalesce({', '.join(sources)}, {fallback}) AS {quoted(name)}"

    compared_columns = [
        quoted(n) for n in master.columns if n in incoming.columns and n != INGESTED_AT
    ]
    has_changes = " OR ".join(f"new.{name} != old.{name}" for name in compared_columns)
    new, old = (
        df.selectExpr(KEY, f"struct(*) AS {side}") for side, df in join_sides.items()
    )
    columns = dict.fromkeys([*master.columns, *incoming.columns])
    return old.join(new, KEY, "full").selectExpr(
        f"struct({', '.join(map(build_merge_expr, columns))}) AS record",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'untouched' "
        f"WHEN {has_changes} THEN 'updated' ELSE 'unchanged' END AS outcome",
    )
