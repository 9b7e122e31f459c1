"""Conform tables of any schema to the master schema. Every step is a single projection."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, TimestampType

from recordhub.functions import headers, identity, times
from recordhub.functions.identity import INGESTED_AT, KEY
from recordhub.functions.text import NESTED_TYPES, as_text, null_to_empty, quoted


def flatten(df: DataFrame) -> DataFrame:
    """Recursively flatten nested columns into ``parent_child`` string columns.

    Arrays of structs use only their first element; other arrays and maps are serialized as JSON.
    Null and empty values become ``''``. Duplicate names are numbered. Flat columns are unchanged.
    """
    names, values = [], []
    for field in df.schema:
        for name, path, data_type in _iter_leaf_fields(
            field.name, quoted(field.name), field.dataType
        ):
            value = F.expr(path)
            if isinstance(data_type, NESTED_TYPES):
                value = F.when(F.size(value) > 0, value)
            if isinstance(field.dataType, NESTED_TYPES):
                value = null_to_empty(as_text(value, data_type))
            names.append(name)
            values.append(value)
    return df.select(*values).toDF(*headers.deduplicate_names(names))


def _iter_leaf_fields(
    name: str, path: str, data_type: DataType
) -> Iterator[tuple[str, str, DataType]]:
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        path = f"get({path}, 0)"
        data_type = data_type.elementType
    if isinstance(data_type, StructType):
        for field in data_type:
            child_path = f"{path}.{quoted(field.name)}"
            yield from _iter_leaf_fields(
                f"{name}_{field.name}", child_path, field.dataType
            )
    else:
        yield name, path, data_type


def serialize_nested_columns(df: DataFrame) -> DataFrame:
    """Serialize each nested column as a JSON string. Nulls become ``''``."""
    scalar_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NESTED_TYPES)
    ]
    return fill_missing(df, keep=scalar_columns)


def fill_missing(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast columns not in ``keep`` to string, replacing null and NaN with ``''``."""
    return to_text(df, keep).selectExpr(
        *(
            (
                quoted(name)
                if name in keep
                else f"coalesce({quoted(name)}, '') AS {quoted(name)}"
            )
            for name in df.columns
        )
    )


def to_text(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast columns not in ``keep`` to string. Nulls are preserved and NaN becomes null."""
    return df.withColumns(
        {
            field.name: as_text(F.col(quoted(field.name)), field.dataType)
            for field in df.schema
            if field.name not in keep and not isinstance(field.dataType, StringType)
        }
    )


def resolve_names(
    df: DataFrame, aliases: Mapping[str, str] = headers.ALIASES
) -> DataFrame:
    """Normalize the column names and apply the aliases."""
    [names] = headers.resolve_column_names([df.columns], aliases)
    return df.toDF(*names)


def normalize_identity(df: DataFrame) -> DataFrame:
    """Lowercase and trim the name, email and phone columns, where present."""
    present_columns = [
        name for name in identity.NORMALIZED_COLUMNS if name in df.columns
    ]
    return df.withColumns(
        {name: identity.lower_and_trim(name) for name in present_columns}
    )


def add_ingest_timestamp(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Set ``ingest_timestamp`` to the same run time on all rows, overwriting existing values."""
    return df.withColumn(INGESTED_AT, times.run_time(as_of))


def add_canonical_key(
    df: DataFrame, key_columns: Sequence[str] = identity.KEY_COLUMNS
) -> DataFrame:
    """Add the identity hash of the key columns present, which must already be normalized."""
    present_columns = [name for name in key_columns if name in df.columns]
    return df.withColumn(KEY, identity.canonical_key(present_columns))


def key_records(
    df: DataFrame, key_columns: Sequence[str] = identity.KEY_COLUMNS
) -> DataFrame:
    """Normalize the identity columns and add the canonical key.

    Expects standard column names. Other columns are unchanged.
    """
    other_columns = set(df.columns) - {*identity.PERSON_COLUMNS, *key_columns}
    return add_canonical_key(
        normalize_identity(fill_missing(df, keep=other_columns)), key_columns
    )


def standardize(
    df: DataFrame,
    aliases: Mapping[str, str] = headers.ALIASES,
    keep: Collection[str] = (),
) -> DataFrame:
    """Flatten to string columns with standard names and normalized identity values.

    Columns whose resolved name is in ``keep`` retain their type.
    """
    return normalize_identity(fill_missing(resolve_names(flatten(df), aliases), keep))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_for_load(
    dataset: DataFrame, as_of: datetime | None = None, keep_nulls: bool = False
) -> DataFrame:
    """Conform a dataset to the serving schema: strings, and ``ingest_timestamp`` in whole seconds.

    Column names are lowercased, with spaces and hyphens replaced by ``_``. String timestamps are
    parsed and become null if invalid; if the column is absent, the run time is used. Null strings
    become ``''`` unless ``keep_nulls`` is set.
    """
    names = headers.deduplicate_names(
        re.sub("[ -]", "_", name.lower()) for name in dataset.columns
    )
    convert = to_text if keep_nulls else fill_missing
    dataset = convert(dataset.toDF(*names), keep=[INGESTED_AT])
    if INGESTED_AT not in names:
        dataset = add_ingest_timestamp(dataset, as_of)
    if isinstance(dataset.schema[INGESTED_AT].dataType, TimestampType):
        return dataset.withColumn(INGESTED_AT, F.date_trunc("second", INGESTED_AT))
    raw_timestamp = F.col(INGESTED_AT).cast("string")
    return dataset.withColumn(INGESTED_AT, times.parse_utc_seconds(raw_timestamp))


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, filling any missing column with ``''``."""
    present_columns = set(df.columns)
    return df.selectExpr(
        *(("" if n in present_columns else "'' AS ") + quoted(n) for n in columns)
    )
