"""Row numbers and running totals that never move a whole table or a skewed group into one task.

Rows are range-partitioned and sorted. Each partition is processed independently, and only one
small aggregate per partition is propagated to later partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions.text import quoted
from recordhub.scratch import checkpoint

PARTITION_ID = "_slice"
PARTITION_OFFSET = "_place"

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def sort_into_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort ascending, adding ``PARTITION_ID`` and ``PARTITION_OFFSET``.

    Range boundaries come from a random sample, so the result is checkpointed to ensure that later
    passes and retried tasks see the same partitions.
    """
    columns = [quoted(name) for name in order]
    return checkpoint(
        df.repartitionByRange(*columns)
        .sortWithinPartitions(*columns)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {PARTITION_ID}",
            f"monotonically_increasing_id() & {_PARTITION_OFFSET_MASK} AS {PARTITION_OFFSET}",
        )
    )


def get_partition_count(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def number_rows(
    df: DataFrame, order: Sequence[str], name: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``name``, starting at ``first``, in ascending ``order``."""
    if name in df.columns:
        raise ValueError(f"the table already has a column {name!r}")
    sorted_df = sort_into_partitions(df, order)
    partition_sizes = [0] * get_partition_count(sorted_df)
    if len(partition_sizes) > 1:
        for partition_id, size in sorted_df.groupBy(PARTITION_ID).count().collect():
            partition_sizes[partition_id] = size
    start_offsets = ", ".join(
        f"{start}L" for start in accumulate(partition_sizes, initial=first)
    )
    row_number = F.expr(f"array({start_offsets})[{PARTITION_ID}] + {PARTITION_OFFSET}")
    return sorted_df.withColumn(name, row_number).drop(PARTITION_ID, PARTITION_OFFSET)


def add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_column: str,
    name: str,
) -> DataFrame:
    """Add the sum of ``value_column`` over preceding rows with the same (non-null) ``keys``."""
    sorted_df = sort_into_partitions(df, [*keys, *order])
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    within_partition = preceding_rows.partitionBy(PARTITION_ID, *keys).orderBy(
        PARTITION_OFFSET
    )
    prefix_sum = F.coalesce(F.sum(value_column).over(within_partition), F.lit(0))
    if get_partition_count(sorted_df) > 1:
        # At most one row per partition: only its first group can start in an earlier partition.
        across_partitions = preceding_rows.partitionBy(*keys).orderBy(PARTITION_ID)
        preceding_totals = (
            sorted_df.groupBy(PARTITION_ID, *keys)
            .agg(F.sum(F.sum(value_column)).over(across_partitions).alias("_carried"))
            .filter("_carried IS NOT NULL")
        )
        sorted_df = sorted_df.join(
            F.broadcast(preceding_totals), [PARTITION_ID, *keys], "left"
        )
        prefix_sum += F.expr("coalesce(_carried, 0)")
    return sorted_df.withColumn(name, prefix_sum).drop(
        PARTITION_ID, PARTITION_OFFSET, "_carried"
    )
