"""Helpers for processing rows with NumPy on executors, in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordhub.operators.joins import lookup_join
from recordhub.scratch import stage

CHUNK_BYTES = 1 << 20
BROADCAST_BYTES = 64 << 20
FILTER_WORDS = 1 << 20

# Above this many keys per 64-bit word, the Bloom filter's false positive rate reaches about 50%.
_KEYS_PER_WORD = 32

# Per-row overhead, so that empty texts also count toward the chunk size.
_ROW_BYTES = 128

type Columns = Sequence[np.ndarray | pa.Array | list]


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once for all tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serializes a model with cloudpickle.

    Broadcasts use plain pickle, which would need this package installed on the executors.
    """

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes total about ``limit``. Items are never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for start, stop in chunk_ranges(_sizes(batch["text"]), limit):
            yield batch[start:stop]


def _sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in func(batches)),
        spark_schema,
    )


def map_texts(
    func: Callable[..., Columns], schema: str, *text_cols: Column | str
) -> Column:
    """Apply ``func`` to chunks of the text columns in an Arrow UDF, returning a struct column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _batch(func(*(column[start:stop] for column in columns)), arrow_schema)
            for start, stop in chunk_ranges(sum(map(_sizes, columns)), CHUNK_BYTES)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Marked nondeterministic so the optimizer does not copy the UDF into every filter that uses it.
    return F.arrow_udf(process_batch, spark_schema).asNondeterministic()(*text_cols)


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def mark_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a mask of the first row of each group in a batch sorted by numeric ``keys``."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that rows with equal ``keys`` are never split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(mark_group_starts(batch, keys))[-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def nest_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def unnest_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing or appending columns from ``new_columns``."""
    columns = {name.lower(): (name, F.col("row")[name]) for name in _fields(df, "row")}
    columns |= {name.lower(): (name, column) for name, column in new_columns.items()}
    return df.select(*(column.alias(name) for name, column in columns.values()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    nested = nest_row(df, struct_col.alias("new"))
    return unnest_row(
        nested, **{name: F.col("new")[name] for name in _fields(nested, "new")}
    )


def _fields(df: DataFrame, struct_name: str) -> list[str]:
    return df.schema[struct_name].dataType.names


def attach(
    wide_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_bytes: str = "48",
    rescan: bool = False,
) -> DataFrame:
    """Join wide rows, such as full texts, to a lookup table with few rows per key.

    ``lookup_df`` is materialized and its size estimated with the SQL expression ``row_bytes``. Up
    to ``BROADCAST_BYTES`` it is broadcast. Larger tables use a shuffle join, with a fixed-size
    Bloom filter keeping most unmatched rows out of the shuffle unless the keys would saturate it.
    Join types that return unmatched rows must scan ``wide_df`` twice to use the filter, and do so
    only if ``rescan`` is set. All strategies produce the same result.
    """
    lookup_df = stage(lookup_df)
    size_bytes, row_count = lookup_df.selectExpr(
        f"coalesce(sum({row_bytes}), 0)", "count(*)"
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return wide_df.join(F.broadcast(lookup_df), on, how)

    only_matches = how in ("inner", "left_semi")
    if row_count > _KEYS_PER_WORD * FILTER_WORDS or not (only_matches or rescan):
        return lookup_join(wide_df, lookup_df, on, how)
    candidates, unmatched = _split_by_bloom_filter(wide_df, lookup_df.select(on))
    joined = lookup_join(candidates, lookup_df, on, how)
    return (
        joined
        if only_matches
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def _split_by_bloom_filter(
    wide_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a key in ``keys_df`` and those that definitely do not.

    Each key sets three bits in one of ``FILTER_WORDS`` words, which bounds the broadcast size.
    """
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys_df.schema)
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = F.broadcast(
        stage(
            keys_df.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return wide_df.join(bloom_filter, might_contain, "left_semi"), wide_df.join(
        bloom_filter, might_contain, "left_anti"
    )
