"""Build a file manifest for a flat landing folder and distribute reads across Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordhub.scratch import checkpoint
from recordhub.sources.tasks import flat_map
from recordhub.storage import Folder

# File extensions for each supported format.
EXTENSIONS = {
    "csv": ("csv",),
    "json": ("json", "jsonl"),
    "parquet": ("parquet",),
    "xml": ("xml",),
    "excel": ("xlsx", "xls"),
    "sql": ("sql", "dump"),
}

SPLIT_BYTES = 32 << 20
_OPEN_COST_BYTES = 8 << 10
_SMALLEST_TASK_BYTES = 2 << 20


def infer_file_format(column: str = "file_name") -> Column:
    """Infer the format from the file extension (case-insensitive); null if unsupported."""
    when_clauses = " ".join(
        rf"WHEN {column} RLIKE r'(?i)\.({'|'.join(extensions)})\z' THEN '{name}'"
        for name, extensions in EXTENSIONS.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def list_files(spark: SparkSession, location: Folder) -> DataFrame:
    """List (file_name, size_bytes) in a single Spark task, including empty and hidden files."""
    single_row_df = spark.range(1, numPartitions=1)
    schema = "file_name STRING, size_bytes BIGINT"
    return checkpoint(flat_map(single_row_df, lambda **row: location.entries(), schema))


@dataclass(frozen=True)
class RawFolder:
    """An input folder and the ``manifest`` (file_name, format, size_bytes) of files to read.

    Files larger than ``split_bytes`` are read by multiple tasks. For each format, ``work_bytes``
    is the estimated read cost in bytes, and ``large_bytes`` is the total size of its large files.
    """

    location: Folder
    manifest: DataFrame
    work_bytes: Mapping[str | None, int]
    large_bytes: Mapping[str | None, int]
    split_bytes: int = SPLIT_BYTES
    encodings: DataFrame | None = None

    @classmethod
    def list(
        cls, spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
    ) -> RawFolder:
        """Create a ``RawFolder`` from a non-recursive listing of ``path``."""
        location = Folder.at(spark, path)
        return cls.of(location, list_files(spark, location), split_bytes)

    @classmethod
    def of(
        cls, location: Folder, listing_df: DataFrame, split_bytes: int = SPLIT_BYTES
    ) -> RawFolder:
        """Create a ``RawFolder`` from a materialized (file_name, size_bytes) listing."""
        manifest_df = listing_df.select(
            "file_name", infer_file_format().alias("format"), "size_bytes"
        )
        totals_df = (
            manifest_df.coalesce(1)
            .groupBy("format")
            .agg(
                F.expr(f"sum(size_bytes + {_OPEN_COST_BYTES}) AS work"),
                F.expr(f"sum(if(size_bytes > {split_bytes}, size_bytes, 0)) AS large"),
            )
        )
        rows = totals_df.collect()
        work_bytes, large_bytes = (
            {row.format: row[metric] for row in rows} for metric in ("work", "large")
        )
        return cls(location, manifest_df, work_bytes, large_bytes, split_bytes)

    def with_encodings(self, encodings: DataFrame) -> RawFolder:
        """Return a copy with per-file encoding overrides, given as (file_name, encoding)."""
        return replace(self, encodings=encodings.select("file_name", "encoding"))

    def files(self, *formats: str) -> DataFrame:
        """Return the files in the given formats, partitioned to about ``split_bytes`` per task.

        The ``encoding`` column holds each file's encoding override, or null.
        """
        files_df = self.manifest.filter(F.col("format").isin(*formats))
        if self.encodings is None:
            files_df = files_df.selectExpr("*", "string(NULL) AS encoding")
        else:
            files_df = files_df.join(self.encodings, "file_name", "left")
        return self.deal(
            files_df, sum(self.work_bytes.get(name, 0) for name in formats)
        )

    def bytes_in_large_files(self, format_name: str) -> int:
        return self.large_bytes.get(format_name, 0)

    @property
    def range_bytes(self) -> int:
        """``split_bytes`` rounded up to an even number to avoid splitting a UTF-16 code unit."""
        return self.split_bytes + self.split_bytes % 2

    def ranges(self, files: DataFrame, work_bytes: int) -> DataFrame:
        """Return one ``offset`` row per ``range_bytes`` of each file, distributed across tasks."""
        offsets_expr = f"sequence(0L, greatest(size_bytes - 1, 0), {self.range_bytes}L)"
        ranges_df = files.selectExpr(
            "file_name", "encoding", f"explode({offsets_expr}) AS offset"
        )
        return self.deal(ranges_df, work_bytes)

    def deal(self, work_df: DataFrame, work_bytes: int) -> DataFrame:
        """Repartition files or ranges, deriving the partition count from ``work_bytes``."""
        parallelism = work_df.sparkSession.sparkContext.defaultParallelism
        partitions_for_size = math.ceil(
            work_bytes / max(self.split_bytes, _SMALLEST_TASK_BYTES)
        )
        partitions_for_cores = min(
            parallelism, math.ceil(work_bytes / _SMALLEST_TASK_BYTES)
        )
        num_partitions = max(partitions_for_size, partitions_for_cores)
        return (
            work_df.repartition(num_partitions)
            if num_partitions > 1
            else work_df.coalesce(1)
        )


def unpack_files(archive_df: DataFrame, path: str) -> None:
    """Write each (file_name, content) row to a file under ``path``, in parallel."""
    target = Folder.at(archive_df.sparkSession, path).create()

    def write_file(file_name: str, content: bytes) -> Iterator[tuple]:
        target.write(file_name, [content])
        yield (file_name,)

    written_df = flat_map(
        archive_df.select("file_name", "content"), write_file, "file_name STRING"
    )
    written_df.write.format("noop").mode("append").save()
