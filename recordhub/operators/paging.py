"""Paginate a table of searches without sorting all of their matches.

A broad filter matches much of the table, but its page needs at most a thousand rows. The table is
therefore sorted once into *buckets*, one per task, and the first pass only counts each filter's
matches per bucket. Cumulative counts give each bucket's starting offset, so the second pass numbers
matches from there and emits only those on a requested page, at any depth. Pages are sent to the
tasks that hold the records, so the result rows, which far outnumber both, are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions.calls import FILTER_COLUMNS, SEARCHED_COLUMNS
from recordhub.functions.identity import KEY
from recordhub.functions.text import quoted
from recordhub.operators.joins import lookup_join
from recordhub.operators.matching import SHARD_BYTES, FilterIndex, filter_id
from recordhub.operators.search import to_record_struct, get_page_sort_columns
from recordhub.scratch import checkpoint, stage

SEARCH_COLUMNS = (*FILTER_COLUMNS, "page_limit", "page_offset")

# Minimum record count that justifies a bucket, and the approximate maximum ranked by one task.
BUCKET_ROWS = 2_000
WINDOW_ROWS = 1_000_000

# Pages and buckets are joined on chunks of this many match offsets. This turns the range join into
# an equi-join, and distributes the pages of a fully paginated filter across tasks.
_STRETCH = 16_384


@dataclass(frozen=True)
class SearchResults:
    """Results of a batch of searches.

    ``searches`` has one row per distinct search, with its ``total_records``.
    ``rows`` has one row per match on a page: the search, a 1-based ``row_no`` and the ``record``.
    ``outer_rows`` has only the boundary (first and last) rows of each page.
    """

    searches: DataFrame
    rows: DataFrame
    outer_rows: DataFrame


def run_searches(
    requests: DataFrame,
    master: DataFrame,
    columns: list[str] | None = None,
    bucket_rows: int = BUCKET_ROWS,
    shard_bytes: int = SHARD_BYTES,
    labels: Sequence[Column] = (),
    outer_columns: Sequence[str] = (),
) -> SearchResults:
    """Run the searches in ``requests``, whose ``SEARCH_COLUMNS`` must be valid and non-null.

    ``columns`` selects the master columns in each record (default: all) and must include the key
    and ingest timestamp. ``labels`` are aggregates over each search's requests, added to both the
    searches and their rows. ``outer_columns`` selects the record fields in ``outer_rows``, which
    avoids a shuffle for those rows too.
    """
    distinct_searches = checkpoint(
        requests.groupBy(*SEARCH_COLUMNS).agg(filter_id(), *labels)
    )
    search_columns = distinct_searches.drop("filter_id").columns
    projected = master.select(*map(quoted, columns)) if columns else master
    records = master.select(
        *SEARCHED_COLUMNS, to_record_struct(get_page_sort_columns(projected))
    )
    records = _assign_buckets(records, bucket_rows)

    cumulative_window = Window.partitionBy("filter_id").orderBy("bucket")
    buckets = stage(
        FilterIndex.build(
            distinct_searches.select(*FILTER_COLUMNS).distinct(), shard_bytes
        )
        .counts(records)
        .withColumn("high", F.sum("count").over(cumulative_window))
        .withColumn("is_last", F.isnull(F.lead("bucket").over(cumulative_window)))
        .selectExpr("filter_id", "bucket", "high - count AS low", "high", "is_last")
    )
    totals = buckets.filter("is_last").selectExpr("filter_id", "high AS total_records")
    searches = stage(
        lookup_join(distinct_searches, totals, "filter_id").fillna({"total_records": 0})
    )

    pages = _split_spans_by_chunk(
        searches.selectExpr(
            "*",
            "least(page_limit, total_records - page_offset) AS n_rows",
            "bigint(page_offset) AS low",
            "least(bigint(page_offset) + page_limit, total_records) AS high",
        )
    )
    index = FilterIndex.build(
        _get_required_spans(buckets, pages, [*search_columns, "n_rows"]), shard_bytes
    )

    def get_page_rows(passthrough_column: Column | str) -> DataFrame:
        matches = index.matches(
            records.select(*SEARCHED_COLUMNS, "bucket", passthrough_column)
        )
        row_no = "int(place - search.page_offset + 1) AS row_no"
        return matches.selectExpr("search.*", row_no, "* EXCEPT (search, place)")

    is_boundary = "row_no IN (1, n_rows)"
    if outer_columns:
        fields = (F.col("record")[name].alias(name) for name in outer_columns)
        boundary_rows = get_page_rows(F.struct(*fields).alias("record")).filter(
            is_boundary
        )
    else:
        # There are few boundary rows, so select them by record number and join full records last.
        boundary_rows = get_page_rows("record_no").filter(is_boundary)
        boundary_rows = lookup_join(
            boundary_rows, records.select("record_no", "record"), "record_no", "inner"
        )
    return SearchResults(
        searches.select(*search_columns, "total_records"),
        get_page_rows("record").select(*search_columns, "row_no", "record"),
        boundary_rows.select(*search_columns, "row_no", "record"),
    )


def _assign_buckets(records: DataFrame, bucket_rows: int) -> DataFrame:
    """Sort searchable records into page order, adding ``bucket`` and ``record_no``."""
    key = F.col("record")[KEY]
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    n_rows = max(records.count(), 1)
    n_buckets = max(
        min(math.ceil(n_rows / bucket_rows), parallelism),
        math.ceil(n_rows / WINDOW_ROWS),
    )
    columns_in_record = [
        name for name in SEARCHED_COLUMNS if name in records.select("record.*").columns
    ]
    sorted_records = checkpoint(
        records.dropna(subset=list(SEARCHED_COLUMNS))
        .filter(key.isNotNull())
        .drop(*columns_in_record)
        # Break ties by scan position so that many exact duplicates do not skew one partition.
        .withColumn("copy", F.monotonically_increasing_id())
        .repartitionByRange(n_buckets, "record", "copy")
        .sortWithinPartitions(key, "record")
        .drop("copy")
        .withColumn("bucket", F.spark_partition_id())
        .withColumn("record_no", F.monotonically_increasing_id())
    )
    return sorted_records.select("*", *(f"record.{name}" for name in columns_in_record))


def _split_spans_by_chunk(spans: DataFrame) -> DataFrame:
    """Split each offset range ``[low, high)`` at chunk boundaries."""
    chunks_expr = (
        f"explode(sequence(low div {_STRETCH}, (high - 1) div {_STRETCH})) AS stretch"
    )
    return (
        spans.filter("low < high")
        .selectExpr("*", chunks_expr)
        .withColumns(
            {
                "low": F.expr(f"greatest(low, stretch * {_STRETCH})"),
                "high": F.expr(f"least(high, (stretch + 1) * {_STRETCH})"),
            }
        )
    )


def _get_required_spans(
    buckets: DataFrame, pages: DataFrame, search_columns: Sequence[str]
) -> DataFrame:
    """Return the ``pages`` and their overlapping bucket ``spans`` for each filter and chunk."""
    page = F.struct("low", "high", F.struct(*search_columns).alias("search"))
    pages_by_chunk = pages.groupBy("filter_id", "stretch").agg(
        *(F.first(name).alias(name) for name in FILTER_COLUMNS),
        F.collect_list(page).alias("pages"),
    )
    spans_by_chunk = (
        _split_spans_by_chunk(buckets.withColumn("first", F.col("low")))
        .groupBy("filter_id", "stretch")
        .agg(F.expr("collect_list(struct(bucket, first, low, high)) AS spans"))
    )
    overlapping_spans = "filter(spans, s -> exists(pages, p -> s.low < p.high AND s.high > p.low)) AS spans"
    return stage(
        pages_by_chunk.join(spans_by_chunk, ["filter_id", "stretch"]).selectExpr(
            *FILTER_COLUMNS, overlapping_spans, "pages"
        )
    )
