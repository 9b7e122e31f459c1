"""Scratch folders, stores and tables that let queries run jobs without modifying their inputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from recordhub.scratch import new_scratch_path
from recordhub.sinks.serving_table import ServingTable
from recordhub.sinks.store import TableStore
from recordhub.sources.folder import RawFolder, unpack_files
from recordhub.sources.tables import resolve_table_definitions, read_table, table_path
from recordhub.storage import qualify_path


def create_drop_folder(
    spark: SparkSession, data_dir: str, archive_table: str = "raw_files"
) -> RawFolder:
    """Unpack the files in an archive table into a scratch drop folder."""
    path = new_scratch_path(spark, "drop")
    unpack_files(read_table(spark, data_dir, archive_table), path)
    return RawFolder.list(spark, path)


def create_empty_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> TableStore:
    """Create a store seeded with the given tables from ``data_dir``."""
    store = create_empty_store(spark)
    store.attach(resolve_table_definitions(spark, data_dir, *table_names))
    return store


@contextmanager
def serving_table(
    spark: SparkSession, data_dir: str, copy: bool = True
) -> Iterator[ServingTable]:
    """Yield a temporary catalog table seeded from ``master_records``.

    DataFrames read from it remain valid after the context exits. With ``copy=False``, the table
    points to the original files, so it may be replaced but must not be appended to.
    """
    master_df = read_table(spark, data_dir, "master_records")
    location = table_path(data_dir, "master_records")
    if copy:
        location = new_scratch_path(spark, "master")
        master_df.write.parquet(location)
    table_name = f"master_records_{uuid.uuid4().hex}"
    spark.catalog.createTable(
        table_name, qualify_path(spark, location), "parquet", master_df.schema
    )
    try:
        yield ServingTable(spark, table_name)
    finally:
        # The table is external, so this removes only the catalog entry created above.
        spark.sql(f"DROP TABLE {table_name}")
