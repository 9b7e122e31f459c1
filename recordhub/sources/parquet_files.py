"""Read Parquet files with heterogeneous schemas, flattening records to string fields.

Spark's Parquet source requires one schema per scan, and schema merging would add other files'
columns to each file, changing its identity keys. Instead, tasks use Arrow to read whole files, or
contiguous row groups of large files, and convert them column by column.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from recordhub.sources import units
from recordhub.sources.folder import RawFolder
from recordhub.sources.parts import SplittableFormat
from recordhub.storage import Folder

REJECTED_STATUS = "unreadable"

_BATCH_ROWS = 8_192
_LIST_TYPES = (pa.ListType, pa.LargeListType, pa.FixedSizeListType)


def read_units(raw: RawFolder) -> DataFrame:
    """Read all Parquet files into units. A file with any corruption is skipped entirely."""
    return SplittableFormat(
        "parquet", REJECTED_STATUS, read_records, _iter_row_group_boundaries
    ).read_units(raw)


def read_records(
    location: Folder, file_name: str, part: range | None = None
) -> Iterator[pa.RecordBatch]:
    with location.open(file_name) as stream:
        batches = pq.ParquetFile(stream).iter_batches(
            _BATCH_ROWS, part, use_threads=False
        )
        for batch in batches:
            columns = zip(batch.schema.names, batch.columns)
            leaf_columns = [
                leaf
                for name, values in columns
                for leaf in _iter_leaf_columns(name, values)
            ]
            headers, values = zip(*leaf_columns)
            yield units.build_record_batch(
                file_name, list(headers), list(map(_cast_to_strings, values))
            )


def _iter_row_group_boundaries(
    location: Folder, file_name: str, split_bytes: int
) -> Iterator[int]:
    """Yield the row group indices that split a file into parts of about ``split_bytes`` each."""
    with location.open(file_name) as stream:
        footer = pq.read_metadata(stream)
    part_bytes = split_bytes
    for row_group_index in range(footer.num_row_groups):
        if part_bytes >= split_bytes:
            yield row_group_index
            part_bytes = 0
        part_bytes += footer.row_group(row_group_index).total_byte_size
    yield footer.num_row_groups


def _iter_leaf_columns(name: str, values: pa.Array) -> Iterator[tuple[str, pa.Array]]:
    """Flatten structs to ``parent_child`` columns, using only the first element of struct lists."""
    data_type = values.type
    is_list = isinstance(data_type, _LIST_TYPES) and not pa.types.is_map(data_type)
    if is_list and pa.types.is_struct(data_type.value_type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        values = values.flatten().take(
            pa.array(lengths.cumsum() - lengths, mask=lengths == 0)
        )
    if pa.types.is_struct(values.type):
        for field, child in zip(values.type, values.flatten()):
            yield from _iter_leaf_columns(f"{name}_{field.name}", child)
    else:
        yield name, values


def _cast_to_strings(values: pa.Array) -> pa.Array:
    data_type = values.type
    if pa.types.is_floating(data_type) or pa.types.is_decimal(data_type):
        return _format_numbers(values)
    if pa.types.is_nested(data_type) or _is_binary_type(data_type):
        return pa.array(
            map(_format_cell, values.to_pylist(maps_as_pydicts="lossy")), pa.string()
        )
    strings = values.cast(pa.string()).fill_null("")
    strings.validate(full=True)
    return strings


def _format_numbers(numbers: pa.Array) -> pa.Array:
    """Format numbers without scientific notation.

    Only values that Arrow renders with letters, such as 1e+21, are reformatted individually.
    """
    strings = numbers.cast(pa.string()).fill_null("")
    needs_reformat = pc.match_substring_regex(strings, "[a-zA-Z]")
    if pa.types.is_decimal(numbers.type):
        reformatted = map(_format_cell, numbers.filter(needs_reformat).to_pylist())
    else:
        strings = pc.replace_substring_regex(strings, "^-?[0-9]+$", r"\0.0")
        reformatted = map(_format_float, numbers.filter(needs_reformat).to_numpy())
    return pc.replace_with_mask(
        strings, needs_reformat, pa.array(reformatted, pa.string())
    )


def _is_binary_type(data_type: pa.DataType) -> bool:
    if pa.types.is_dictionary(data_type):
        return _is_binary_type(data_type.value_type)
    is_fixed_or_extension = isinstance(
        data_type, (pa.FixedSizeBinaryType, pa.BaseExtensionType)
    )
    return (
        is_fixed_or_extension
        or pa.types.is_binary(data_type)
        or pa.types.is_large_binary(data_type)
    )


def _format_float(number: np.floating) -> str:
    return "" if np.isnan(number) else np.format_float_positional(number, trim="0")


def _format_cell(value: object) -> str:
    json_value = _to_json_value(value)
    if json_value in (None, [], {}):
        return ""
    return (
        json_value if isinstance(json_value, str) else units.to_compact_json(json_value)
    )


def _to_json_value(value: object) -> object:
    match value:
        case float():
            return value if math.isfinite(value) else None
        case None | str() | int():
            return value
        case list():
            return [_to_json_value(item) for item in value]
        case dict():
            return {
                _format_cell(name): _to_json_value(item) for name, item in value.items()
            }
        case bytes():
            return base64.b64encode(value).decode()
        case Decimal():
            return format(value, "f")
    return str(value)
