"""Read Parquet tables from a data folder."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordhub import schemas
from recordhub.sources.folder import RawFolder
from recordhub.sources.tasks import flat_map
from recordhub.storage import qualify_path


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def resolve_table_definitions(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, tuple[str, StructType]]:
    """Return each table's absolute path and declared schema, for ``TableStore.attach``."""
    folder = qualify_path(spark, str(data_dir))
    return {
        n: (table_path(folder, n), StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[n]))
        for n in names
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read
    if name in schemas.SCHEMAS_BY_TABLE:
        reader = reader.schema(schemas.SCHEMAS_BY_TABLE[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_by_schema(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a folder's Parquet files into one DataFrame per schema. Footers are read on executors.

    Spark's built-in schema merging fails if a column has different types in two files.
    """
    raw_folder = RawFolder.list(spark, path)
    location = raw_folder.location

    def read_file_schema(file_name: str) -> Iterator[tuple]:
        with location.open(file_name) as stream:
            yield file_name, pq.read_schema(
                stream
            ).remove_metadata().serialize().to_pybytes()

    def build_glob_escaped_path(file_name: str) -> str:
        return f"{path}/" + re.sub(r"[][{}*?\\]", r"\\\g<0>", file_name)

    files_df = (
        raw_folder.files("parquet")
        .filter("left(file_name, 1) NOT IN ('.', '_')")
        .select("file_name")
    )
    file_schemas_df = flat_map(
        files_df, read_file_schema, "file_name STRING, layout BINARY"
    )
    files_by_schema_df = file_schemas_df.groupBy("layout").agg(
        F.array_sort(F.collect_list("file_name"))
    )
    return [
        spark.read.parquet(*map(build_glob_escaped_path, file_names))
        for file_names in sorted(
            file_names for _, file_names in files_by_schema_df.collect()
        )
    ]
