"""Helpers for running streaming queries and backfilling them from stored tables.

The streams in this package accept arbitrarily late and duplicate rows. A watermark would drop late
rows, and without one Spark's state store would retain every ID indefinitely. Each stream therefore
deduplicates a micro-batch against its target table, which has to be retained anyway. This also
makes writes idempotent: a batch reprocessed after a restart finds its rows there and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from recordhub.session import DEFAULT_SETTINGS

DEFAULT_REPLAY_BATCHES = 3

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_parquet_stream(
    spark: SparkSession, input_path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files arriving in ``input_path`` as a streaming DataFrame."""
    return spark.readStream.schema(schema).parquet(input_path)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop.

    To run continuously instead, set ``checkpointLocation`` on the writer and start it directly.
    """
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    )
    with _limit_listing_parallelism(SparkSession.active()):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism, unless the session already configures it.

    This avoids launching one task per new file just to get its size. The file source has no option
    for this setting and reads it from the session config on every micro-batch.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, DEFAULT_SETTINGS[_LISTING_PARALLELISM_KEY])
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int = DEFAULT_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``num_batches`` consecutive ranges of a numeric, non-null ``order_col``."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    [boundaries] = df.select(F.percentile_approx(order_col, percentiles)).first()
    for lower, upper in pairwise([None, *sorted(set(boundaries or ()))[:-1], None]):
        batch_df = df if lower is None else df.filter(order_col > lower)
        yield batch_df if upper is None else batch_df.filter(order_col <= upper)


def replay(
    df: DataFrame,
    order_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    work_path: str,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Backfill a stream from a stored table, in batches ordered by ``order_col``.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    input_path = f"{work_path}/inbox"
    for batch_df in split_into_batches(df, F.col(order_col), num_batches):
        batch_df.write.mode("append").parquet(input_path)
        stream_df = read_parquet_stream(df.sparkSession, input_path, df.schema)
        run_available_now(build_writer(stream_df), f"{work_path}/progress")
