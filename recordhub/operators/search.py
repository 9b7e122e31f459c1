"""Single searches, bulk key lookups and full exports of the master table.

For batches of searches, see ``matching`` and ``paging``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions.calls import DEFAULT_LIMIT, STANDARD_PRICING_PLAN
from recordhub.functions.identity import INGESTED_AT, KEY
from recordhub.functions.text import quoted
from recordhub.functions.wildcards import contains_term
from recordhub.operators.dedup import latest_per_key
from recordhub.operators.joins import lookup_join
from recordhub.operators.ordering import number_rows

# A top-k sort merges up to this many rows per partition in one task. Deeper pages use a full sort.
TOP_K_ROWS = 10_000


def get_page_sort_columns(master: DataFrame) -> list[str]:
    """Return the total sort order for pages: key, ingest timestamp, then the rest of the schema."""
    return list(dict.fromkeys([KEY, INGESTED_AT, *master.columns]))


def to_record_struct(columns: Sequence[str]) -> Column:
    return F.struct(*map(quoted, columns)).alias("record")


def filter_records(
    master: DataFrame, terms: Mapping[str, str | None], ignore_case: bool = False
) -> DataFrame:
    """Return the records that match all terms.

    ``<column>_like`` is a substring match with optional wildcards; any other name is an equality
    match. Terms that are ``None`` or ``''`` are ignored. Unknown columns raise ``ValueError``.
    Stored names and emails are lowercase, so capitalized substrings require ``ignore_case``.
    """
    for term, value in terms.items():
        name = term.removesuffix("_like")
        if name not in master.columns:
            raise ValueError(f"cannot filter on unknown column {name!r}")
        if value is None or value == "":
            continue
        column = F.col(quoted(name))
        if name == term:
            master = master.filter(column == value)
        elif ignore_case:
            master = master.filter(contains_term(F.lower(column), value.lower()))
        else:
            master = master.filter(contains_term(column, value))
    return master


def search_page(
    master: DataFrame,
    terms: Mapping[str, str | None],
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
    max_limit: int = STANDARD_PRICING_PLAN.max_limit,
    ignore_case: bool = False,
) -> DataFrame:
    """Return one page of matches with a 1-based ``match_no``, ``record`` and ``total_records``.

    Here and below, records are structs so that arbitrary source column names cannot collide.
    """
    if limit < 1 or offset < 0:
        raise ValueError(
            "the limit must be at least 1 and the offset must not be negative"
        )
    limit = min(limit, max_limit)
    matches = filter_records(master, terms, ignore_case).select(
        to_record_struct(get_page_sort_columns(master))
    )
    if offset + limit <= TOP_K_ROWS:
        # This unpartitioned window only processes the rows of one page.
        row_number = F.row_number().over(Window.orderBy("record")).cast("bigint")
        page = matches.orderBy("record").offset(offset).limit(limit)
        page = page.withColumn("match_no", row_number + offset)
    else:
        page = _add_row_numbers(matches, "match_no", first=1)
        page = page.filter(F.col("match_no").between(offset + 1, offset + limit))
    total = matches.selectExpr("count(*)").scalar()
    return page.select(
        "match_no", _restore_column_order(master), total.alias("total_records")
    )


def assign_pages(
    master: DataFrame, page_size: int = STANDARD_PRICING_PLAN.max_limit
) -> DataFrame:
    """Return every ``record`` with its 0-based ``page_no``, in page order."""
    numbered = _add_row_numbers(
        master.select(to_record_struct(get_page_sort_columns(master))), "place", first=0
    )
    return numbered.select(
        _restore_column_order(master), F.expr(f"place div {page_size:d} AS page_no")
    )


def build_page_index(
    paged_records: DataFrame, page_size: int = STANDARD_PRICING_PLAN.max_limit
) -> DataFrame:
    """Compute the size and key range of each page produced by ``assign_pages``."""
    keys = paged_records.select("page_no", f"record.{KEY}")
    return keys.groupBy("page_no").agg(
        F.expr(f"page_no * {page_size:d} AS page_offset"),
        F.expr("count(*) AS n_rows"),
        F.min(KEY).alias("first_key"),
        F.max(KEY).alias("last_key"),
        F.size(F.collect_set(KEY)).cast("bigint").alias("n_keys"),
    )


def _add_row_numbers(records: DataFrame, name: str, first: int) -> DataFrame:
    # Break ties by scan position so that many exact duplicates do not skew one partition.
    # For a stored table, the position is deterministic across task retries.
    with_tiebreaker = records.withColumn("_copy", F.monotonically_increasing_id())
    return number_rows(with_tiebreaker, ["record", "_copy"], name, first)


def _restore_column_order(master: DataFrame) -> Column:
    return F.struct(
        *(F.col("record")[name].alias(name) for name in master.columns)
    ).alias("record")


def get_record(master: DataFrame, key: str) -> DataFrame:
    """Return the latest record for ``key``, if any. The filter prunes files by key range."""
    return latest_per_key(master.filter(F.col(KEY) == key))


def get_latest_records(
    master: DataFrame, keys: DataFrame, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest record for each key in the ``canonical_key`` column of ``keys``."""
    matched_records = lookup_join(master, keys.select(KEY).distinct(), KEY, "left_semi")
    return latest_per_key(matched_records, ties=ties)


def lookup_keys(master: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each distinct requested key with a ``found`` flag and its latest ``record``."""
    requested_keys = keys.select(KEY).filter(F.isnotnull(KEY)).distinct()
    records = get_latest_records(master, requested_keys).select(
        KEY, to_record_struct(master.columns)
    )
    found = F.isnotnull("record").alias("found")
    return requested_keys.join(records, KEY, "left").select(KEY, found, "record")
