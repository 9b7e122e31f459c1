"""Match a table of search filters against the master table.

Evaluating every filter on every record would cost filters x records. Instead, tasks index the
filters in size-bounded shards and write the indexes to shared storage. Each task that scans the
records loads one index, so records are not shuffled and counting does not emit a row per match.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from recordhub.functions import wildcards
from recordhub.functions.calls import FILTER_COLUMNS, SEARCHED_COLUMNS
from recordhub.functions.text import null_to_empty
from recordhub.operators.candidates import FilterMatcher
from recordhub.operators.joins import spread
from recordhub.scratch import checkpoint, new_scratch_path
from recordhub.storage import Folder

# Memory limit for one shard's index, enough for half a million typical filters. Each shard
# requires a scan of the records.
SHARD_BYTES = 256 << 20
_BYTES_PER_FILTER = 100
_BYTES_PER_CHARACTER = 40
_BYTES_PER_SPAN = 40
_BYTES_PER_PAGE = 100

# Minimum number of page rows that justifies an additional task reading the same bucket.
SHARE_ROWS = 250_000

_SPANS_TYPE = "ARRAY<STRUCT<bucket: INT, first: BIGINT, low: BIGINT, high: BIGINT>>"
_PAGES_TYPE = "ARRAY<STRUCT<low: BIGINT, high: BIGINT, search: INT>>"

# At this sample size, the probability that the estimation error exceeds both 20% of the count and
# 0.2% of the table is below 1e-15 (Chernoff bound; the worst case is 1% selectivity).
ESTIMATE_SAMPLE_ROWS = 200_000


def filter_id() -> Column:
    """Return a 128-bit hash of ``name_like`` and ``email_like``, which must be non-null."""
    hash_input = "concat(length(name_like), ':', name_like, email_like)"
    return F.expr(f"unhex(left(sha2({hash_input}, 256), 32)) AS filter_id")


def _estimate_index_bytes() -> Column:
    """Return an aggregate that estimates the index size in bytes, given one filter per row."""
    term_bytes = f"length(concat(name_like, email_like)) * {_BYTES_PER_CHARACTER}L"
    page_bytes = f"size(pages) * (octet_length(concat(name_like, email_like)) + {_BYTES_PER_PAGE}L)"
    row_bytes = f"{term_bytes} + {page_bytes} + size(spans) * {_BYTES_PER_SPAN}L + {_BYTES_PER_FILTER}"
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def _shares(filters: DataFrame) -> dict[int, int]:
    """Return the task count for each skewed bucket whose page rows warrant multiple tasks."""
    overlap = "greatest(least(page.high, high) - greatest(page.low, low), 0)"
    rows_by_bucket = dict(
        filters.selectExpr("pages", "inline(spans)")
        .groupBy("bucket")
        .agg(F.expr(f"sum(aggregate(pages, 0L, (total, page) -> total + {overlap}))"))
        .collect()
    )
    n_tasks = max(
        len(rows_by_bucket), filters.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = max(sum(rows_by_bucket.values()) / n_tasks, SHARE_ROWS)
    return {
        bucket: n
        for bucket, n_rows in rows_by_bucket.items()
        if (n := round(n_rows / rows_per_task)) > 1
    }


@dataclass(frozen=True)
class FilterIndex:
    """A sharded index of search filters, stored as one file per entry in ``shards``.

    ``search`` is the field that identifies a page. Pages are skewed toward the first buckets, so
    ``shares`` sets how many tasks read each of those buckets. Each task serves a subset of pages.
    """

    folder: Folder
    shards: list[str]
    search: StructField
    shares: dict[int, int]

    @classmethod
    def build(cls, filters: DataFrame, shard_bytes: int = SHARD_BYTES) -> FilterIndex:
        """Build an index from (name_like, email_like) rows, which must be distinct for ``counts``.

        ``matches`` also requires the ``spans`` and ``pages`` columns; see ``FilterMatcher``.
        """
        spark = filters.sparkSession
        folder = Folder.at(spark, new_scratch_path(spark, "filters")).create()
        tasks_by_bucket = {}
        if "pages" in filters.columns:
            tasks_by_bucket = _shares(filters)
        else:
            filters = filters.selectExpr(
                "*",
                f"cast(array() AS {_SPANS_TYPE}) AS spans",
                f"cast(array() AS {_PAGES_TYPE}) AS pages",
            )
        [total_bytes] = filters.select(_estimate_index_bytes()).first()
        n_shards = math.ceil((total_bytes or 1) / shard_bytes)

        def write_shard_index(shard: pa.Table) -> pa.Table:
            name, [batch] = str(shard["shard"][0]), shard.combine_chunks().to_batches()
            folder.write(name, [cloudpickle.dumps(FilterMatcher(batch))])
            return pa.table({"name": [name]})

        # Salt the hash with the page offset to distribute a single filter's pages across shards.
        shard_hash = F.hash(*FILTER_COLUMNS, F.array_min("pages.low"))
        shard = F.pmod(shard_hash, F.lit(n_shards)).alias("shard")
        terms = filters.select(
            shard,
            filter_id(),
            "spans",
            "pages",
            *map(_parse_search_term, SEARCHED_COLUMNS),
        )
        shard_files = terms.groupBy("shard").applyInArrow(
            write_shard_index, "name STRING"
        )
        search_field = filters.schema["pages"].dataType.elementType["search"]
        return cls(
            folder,
            [row.name for row in shard_files.collect()],
            search_field,
            tasks_by_bucket,
        )

    def counts(self, records: DataFrame) -> DataFrame:
        """Count matches among records with a ``bucket``, returning (filter_id, bucket, count)."""
        schema = StructType().add("filter_id", "binary").add(records.schema["bucket"])
        schema = schema.add("n", "long")
        partial_counts = self._scan(
            records.select(*SEARCHED_COLUMNS, "bucket"), FilterMatcher.count, schema
        )
        return partial_counts.groupBy("filter_id", "bucket").agg(
            F.sum("n").alias("count")
        )

    def matches(self, records: DataFrame) -> DataFrame:
        """Return one row per match on each page: ``search``, ``place`` and pass-through columns.

        Each ``bucket`` must be a single partition, sorted in the order that defines ``place``.
        """
        passthrough_schema = records.drop(*SEARCHED_COLUMNS, "bucket").schema
        schema = StructType(
            [self.search, *StructType.fromDDL("place BIGINT"), *passthrough_schema]
        )
        scan_inputs = [(records, 0)]
        if self.shares:
            skewed_records = checkpoint(
                records.where(F.col("bucket").isin(*self.shares))
            )
            for bucket, n_tasks in self.shares.items():
                bucket_records = skewed_records.where(
                    F.col("bucket") == bucket
                ).coalesce(1)
                scan_inputs += [
                    (bucket_records, task_index) for task_index in range(1, n_tasks)
                ]
        match = partial(FilterMatcher.match, shares=self.shares)
        scans = (
            self._scan(df, partial(match, share=task_index), schema)
            for df, task_index in scan_inputs
        )
        return reduce(DataFrame.union, scans)

    def _scan(
        self, records: DataFrame, process_batches: Callable, schema: StructType
    ) -> DataFrame:
        folder = self.folder
        arrow_schema = to_arrow_schema(schema)
        records = records.dropna(subset=[*SEARCHED_COLUMNS, "bucket"])

        def scan_shard(shard: str) -> DataFrame:
            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                matcher = pickle.loads(folder.read(shard))
                for columns in process_batches(matcher, batches):
                    yield pa.record_batch(list(columns), schema=arrow_schema)

            return records.mapInArrow(process_partition, schema)

        if not self.shards:
            return records.sparkSession.createDataFrame([], schema)
        return reduce(DataFrame.union, map(scan_shard, self.shards))


def _parse_search_term(column: str) -> Column:
    term = F.col(f"{column}_like")
    return F.struct(
        wildcards.literals(term).alias("literals"),
        wildcards.min_match_length(term).alias("length"),
        F.when(~wildcards.is_plain(term), wildcards.to_regex(term)).alias("regex"),
    ).alias(column)


def count_matches(
    searches: DataFrame, master: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return exact ``total_records`` per distinct (name_like, email_like); null counts as empty."""
    terms = (null_to_empty(name).alias(name) for name in FILTER_COLUMNS)
    filters = checkpoint(searches.select(*terms).distinct())
    records = spread(master.select(*SEARCHED_COLUMNS, F.lit("").alias("bucket")))
    counts = FilterIndex.build(filters, shard_bytes).counts(records)
    filters_with_counts = filters.select("*", filter_id()).join(
        counts, "filter_id", "left"
    )
    return filters_with_counts.selectExpr(
        *FILTER_COLUMNS, "coalesce(count, 0) AS total_records"
    )


def estimate_matches(
    searches: DataFrame, master: DataFrame, sample_rows: int = ESTIMATE_SAMPLE_ROWS
) -> DataFrame:
    """Estimate ``count_matches`` from a uniform sample, returning ``approx_records``.

    Matching cost is independent of table size. Small tables are counted exactly.
    """
    sample = master.select(*SEARCHED_COLUMNS)
    scale = 1.0
    total_rows = master.count()
    if total_rows > sample_rows:
        sample = checkpoint(
            sample.sample(sample_rows / total_rows, seed=2).hint("rebalance")
        )
        scale = total_rows / max(sample.count(), 1)
    estimate = F.round(F.col("total_records") * scale).cast("bigint")
    return count_matches(searches, sample).select(
        *FILTER_COLUMNS, estimate.alias("approx_records")
    )
