"""The common output schema of all file readers, independent of the source columns.

Each output row, called a *unit*, is one of three kinds:

``record``
    ``headers`` and ``cells`` of equal length. ``section`` is the sheet, SQL table or delimiter.
``corrupt``
    A row or statement that cannot be parsed, with its ``reason`` and ``raw_text``.
``skipped``
    A whole file that is not read. ``reason`` is its status and ``raw_text`` is the explanation.

Column names are stored as data, so one query plan handles any number of source schemas.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordhub.storage import StorageError

SCHEMA = (
    "file_name STRING, kind STRING, section STRING, headers ARRAY<STRING>, cells ARRAY<STRING>, "
    "reason STRING, raw_text STRING"
)

_COLUMNS = [column.split()[0] for column in SCHEMA.split(",")]

_MAX_BUFFERED_UNITS = 100_000


def record(
    file_name: str,
    headers: Sequence[str],
    cells: Sequence[str],
    section: str | None = None,
) -> tuple:
    return file_name, "record", section, headers, cells, None, None


def build_record_from_fields(file_name: str, fields: dict[str, str]) -> tuple:
    """Build a record with sorted headers, for formats that have no column order."""
    headers = sorted(fields)
    return record(file_name, headers, [fields[header] for header in headers])


def build_record_batch(
    file_name: str, headers: Sequence[str], columns: Sequence[pa.Array]
) -> pa.RecordBatch:
    """Build one record per row from string columns, without converting values to Python objects."""
    n_rows, n_columns = len(columns[0]), len(columns)
    row_major_indices = (
        np.arange(n_columns * n_rows).reshape(n_columns, n_rows).T.ravel()
    )
    cells = pa.FixedSizeListArray.from_arrays(
        pa.concat_arrays(columns).take(row_major_indices), n_columns
    )
    unit = record(file_name, headers, cells)
    return pa.record_batch(
        [v if v is cells else pa.repeat(v, n_rows) for v in unit], _COLUMNS
    )


def corrupt(file_name: str, reason: str, raw_text: str) -> tuple:
    return file_name, "corrupt", None, None, None, reason, raw_text


def skipped(file_name: str, status: str, explanation: str) -> tuple:
    return file_name, "skipped", None, None, None, status, explanation


def get_unit_kind(unit: tuple) -> str:
    return unit[1]


def to_compact_json(value: object) -> str:
    """Serialize to compact JSON without escaping non-ASCII. Used to store a list in one cell."""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def until_failure(
    file_name: str, reader: Callable[[], Iterator], status: str
) -> Iterator:
    """Yield units from ``reader``, ending with a ``skipped`` unit if it raises.

    Parsers raise many exception types on malformed input. Only storage and memory errors are
    propagated, so that Spark retries the task.
    """
    try:
        yield from reader()
    except (StorageError, MemoryError):
        raise
    except Exception as error:
        yield skipped(file_name, status, f"{type(error).__name__}: {error}")


def all_or_nothing(
    file_name: str,
    reader: Callable[[], Iterator],
    status: str,
    buffered: int = _MAX_BUFFERED_UNITS,
) -> Iterator:
    """Yield all units of a file, or a single ``skipped`` unit if ``reader`` fails at any point.

    To bound memory usage, a file with more than ``buffered`` units is read twice: once to validate
    it and once to emit its units.
    """
    buffer, unit_count = [], 0
    for item in until_failure(file_name, reader, status):
        is_batch = isinstance(item, pa.RecordBatch)
        if not is_batch and get_unit_kind(item) == "skipped":
            yield item
            return
        unit_count += len(item) if is_batch else 1
        if unit_count <= buffered:
            buffer.append(item)
    yield from buffer if unit_count <= buffered else reader()


def records(units_df: DataFrame) -> DataFrame:
    return units_df.filter("kind = 'record'").select(
        "file_name", "section", "headers", "cells"
    )


def corrupt_rows(units_df: DataFrame) -> DataFrame:
    return units_df.filter("kind = 'corrupt'").select("file_name", "reason", "raw_text")


def skipped_files(units_df: DataFrame) -> DataFrame:
    return units_df.filter("kind = 'skipped'").selectExpr(
        "file_name", "reason AS status", "raw_text AS explanation"
    )
