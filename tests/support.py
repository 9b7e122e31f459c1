"""Helpers for building inputs and comparing results."""

import os
import tracemalloc
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordhub import schemas
from recordhub.sources.folder import SPLIT_BYTES, RawFolder

MASTER_SCHEMA = (
    "canonical_key STRING, name STRING, first_name STRING, last_name STRING, email STRING, "
    "phone STRING, dob STRING, ingest_timestamp TIMESTAMP, company STRING, city STRING"
)

# Disable partition coalescing and auto-broadcast joins so small inputs execute like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sample_data_dir(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def measure_peak_memory(func):
    """Return the peak bytes used by Python objects and NumPy arrays while ``func`` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def create_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(output_dir, **tables):
    """Write each table's rows to a Parquet file in ``output_dir`` and return the directory."""
    table_schemas = {**schemas.SCHEMAS_BY_TABLE, "master_records": MASTER_SCHEMA}
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, table_schemas[name]),
            Path(output_dir, f"{name}.parquet"),
        )
    return str(output_dir)


def write_empty_tables(data_dir, output_dir):
    """Write a schema-only copy of each table in ``data_dir`` to ``output_dir``."""
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), Path(output_dir, path.name))
    return str(output_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def create_drop_folder(spark, path, files, split_bytes=SPLIT_BYTES):
    """Create a drop folder from a mapping of file names to text or bytes."""
    path.mkdir(exist_ok=True)
    for name, content in files.items():
        (path / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return RawFolder.list(spark, str(path), split_bytes)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def to_dicts(result):
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def bag(rows):
    """Convert a DataFrame, Arrow table or iterable of rows to a multiset of tuples."""
    if hasattr(rows, "schema"):
        rows = to_dicts(rows)
    return Counter(_normalize_for_comparison(row) for row in rows)


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_for_comparison, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_rows(actual, expected):
    actual, expected = bag(actual), bag(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(spark, data_dir, query, sql):
    actual = query(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)
    return expected.num_rows
