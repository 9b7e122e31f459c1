"""Run a Python generator for each row of a DataFrame of work items, such as files or byte ranges."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_CHUNK_SIZE = 64


def flat_map(
    df: DataFrame,
    func: Callable[..., Iterable[tuple | pa.RecordBatch]],
    schema: str,
    batch_rows: int = 4_096,
) -> DataFrame:
    """Call ``func`` with each row's columns as keyword arguments and return the rows it yields.

    Output is streamed in Arrow batches of ``batch_rows``, so one input row may yield any number of
    rows. ``func`` may also yield whole record batches.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in _iter_rows(batch)
            for result in func(**row)
        )
        for is_batch, items in groupby(
            results, lambda item: isinstance(item, pa.RecordBatch)
        ):
            if is_batch:
                yield from (batch.cast(arrow_schema) for batch in items)
                continue
            for chunk in batched(items, batch_rows):
                yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts, converting in small chunks because each row may hold a whole file."""
    for start in range(0, len(batch), _ROW_CHUNK_SIZE):
        yield from batch.slice(start, _ROW_CHUNK_SIZE).to_pylist()
