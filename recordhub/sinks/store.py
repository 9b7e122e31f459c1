"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions: an overwrite deletes before it writes, and two tables cannot be
swapped atomically. Data is therefore always written to new folders, and a small version manifest
listing each table's current folders is published last. A job that fails before publishing leaves
the tables unchanged.

A store assumes a single writer and never deletes data: older versions stay readable until the
folders that ``locations`` no longer lists are removed externally.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import date
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordhub.functions.text import quoted
from recordhub.storage import get_hadoop_path

_DAY, _VERSION = "_day", "_version"


class ConcurrentCommitError(RuntimeError):
    """Another writer published a version after this store was opened."""


class AlreadyCommittedError(RuntimeError):
    """A run with this name has already been committed."""


class TableStore:
    """Versioned tables under ``root``. Reads see the same snapshot until a commit or refresh.

    A ``run`` name, such as a billing period, is an idempotency key and can be committed only once.
    A job that adds or charges credits is thus safe to retry even if its last outcome is unknown.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.run = run
        self._versions = _VersionLog(spark, f"{self.root}/_versions")
        self.version, self._tables, self._runs = 0, {}, []
        self.refresh()._check_run()

    def refresh(self, version: int | None = None) -> TableStore:
        """Load the given ``version``, or the latest, which another job may have published."""
        version = version or self._versions.newest(self.version)
        if version != self.version:
            manifest = self._versions.read(version)
            self.version, self._tables, self._runs = (
                version,
                manifest["tables"],
                manifest["runs"],
            )
        return self

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def locations(self, name: str) -> list[str]:
        """Return a table's Parquet folders: one after a replace, plus one per append or upsert."""
        return [*self._tables[name]["folders"], *self._tables[name].get("updates", ())]

    def read(self, name: str, days: Sequence[date] | None = None) -> DataFrame:
        """Read a table, pruning to the given ``days`` if it is partitioned by day."""
        metadata = self._tables[name]
        days = days if "day_of" in metadata else None
        schema = StructType.fromJson(metadata["schema"])
        base_path = f"{self.root}/{name}"
        partitioned_paths = (
            metadata["folders"]
            if metadata["partition_by"]
            else metadata.get("dated", [])
        )
        parts = []
        if unpartitioned_paths := sorted(
            set(metadata["folders"]) - set(partitioned_paths)
        ):
            parts.append(self.spark.read.schema(schema).parquet(*unpartitioned_paths))
        if partitioned_paths:
            schema_with_day = StructType([*schema]).add(_DAY, "date")
            df = (
                self.spark.read.schema(schema_with_day)
                .option("basePath", base_path)
                .parquet(*partitioned_paths)
            )
            parts.append(
                df if days is None else df.filter(F.col(_DAY).isin(list(days)))
            )
        df = reduce(
            DataFrame.union, (part.select(*map(quoted, schema.names)) for part in parts)
        )
        if metadata.get("updates"):
            df = self._updated(df, metadata)
        return (
            df
            if days is None
            else df.filter(F.to_date(metadata["day_of"]).isin(list(days)))
        )

    def _updated(self, df: DataFrame, metadata: dict) -> DataFrame:
        schema_with_version = StructType([*df.schema]).add(_VERSION, "long")
        latest_df = (
            self.spark.read.schema(schema_with_version)
            .parquet(*metadata["updates"])
            .groupBy(metadata["key"])
            .agg(
                *(
                    F.max_by(c, _VERSION).alias(c)
                    for c in df.columns
                    if c != metadata["key"]
                )
            )
        )
        return (
            df.join(latest_df, metadata["key"], "left_anti")
            .unionByName(latest_df)
            .select(df.columns)
        )

    def attach(self, tables: Mapping[str, tuple[str, StructType]]) -> None:
        """Register existing Parquet data, given as (path, schema), as tables without copying it."""
        if conflicts := sorted(self._tables.keys() & tables.keys()):
            raise ValueError(f"{self.root} already has the tables {conflicts}")
        self._publish(
            {
                name: _build_table_metadata(schema, [path])
                for name, (path, schema) in tables.items()
            }
        )

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        partition_by: Mapping[str, Sequence[str]] | None = None,
        update: Mapping[str, DataFrame] | None = None,
        by_day_of: Mapping[str, str] | None = None,
    ) -> None:
        """Atomically replace, append to or upsert into tables, creating any that do not exist.

        Appends may add new columns, which are null in existing rows. Rows in ``update`` are
        upserted using their first column as the key; only those rows are written, and they are
        merged on read. ``by_day_of`` names a timestamp column that partitions a table by day in
        this and subsequent commits.
        """

        def write_table(name: str, df: DataFrame, mode: str) -> dict:
            metadata = existing_metadata = self._tables.get(name, {})
            folder = f"{self.root}/{name}/_commit={uuid.uuid4()}"
            if mode == "replace" or not existing_metadata:
                metadata = _build_table_metadata(
                    df.schema, [], (partition_by or {}).get(name, ())
                )
            else:
                df = _align_to_schema(df, StructType.fromJson(metadata["schema"]))
                metadata = {**metadata, "schema": df.schema.toNullable().jsonValue()}
            if mode == "update" and existing_metadata:
                df.selectExpr("*", f"{self.version}L AS {_VERSION}").write.parquet(
                    folder
                )
                update_paths = [*metadata.get("updates", ()), folder]
                return {
                    **metadata,
                    "key": update[name].columns[0],
                    "updates": update_paths,
                }
            partition_cols = metadata["partition_by"]
            if timestamp_col := (by_day_of or {}).get(
                name, existing_metadata.get("day_of")
            ):
                df = df.withColumn(_DAY, F.to_date(timestamp_col))
                partition_cols = [*partition_cols, _DAY]
                metadata = {
                    **metadata,
                    "day_of": timestamp_col,
                    "dated": [*metadata.get("dated", ()), folder],
                }
            df.write.partitionBy(*partition_cols).parquet(folder)
            return {**metadata, "folders": [*metadata["folders"], folder]}

        tables_by_mode = {"replace": replace, "append": append, "update": update}
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), name, df, mode
                )
                for mode, tables in tables_by_mode.items()
                for name, df in (tables or {}).items()
            }
        self._publish({name: future.result() for name, future in futures.items()})

    def compact(self, name: str) -> None:
        """Compact the small files left in a table by frequent commits, such as streaming writes."""
        partition_cols = self._tables[name]["partition_by"]
        rebalanced_df = self.read(name).hint("rebalance", *partition_cols)
        self.commit(replace={name: rebalanced_df}, partition_by={name: partition_cols})

    def _publish(self, changed_tables: Mapping[str, dict]) -> None:
        self._check_run()
        runs = [*self._runs, self.run] if self.run else self._runs
        self._versions.add(
            self.version + 1,
            {"tables": {**self._tables, **changed_tables}, "runs": runs},
        )
        self.refresh(self.version + 1)

    def _check_run(self) -> None:
        if self.run in self._runs:
            raise AlreadyCommittedError(f"{self.root} already has the run {self.run!r}")


class _VersionLog:
    """Version manifests (1.json, 2.json, ...), accessed via Hadoop FileSystem like the tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files, self._folder = get_hadoop_path(spark, folder)

    def newest(self, version: int) -> int:
        """Find the latest version by exponential search from ``version``; the log may be long."""
        step = 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def read(self, version: int) -> dict:
        with closing(self._files.open(self._path(version))) as stream:
            return json.loads(stream.readAllBytes())

    def add(self, version: int, manifest: dict) -> None:
        temp_path = self._path(f"pending-{uuid.uuid4()}")
        target_path = self._path(version)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(json.dumps(manifest).encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentCommitError(
                f"{self._folder} already has a version {version}"
            )

    def _path(self, name: int | str) -> JavaObject:
        return self._folder.suffix(f"/{name}.json")


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to the columns and struct fields of ``schema``, placing any new ones last."""
    if df.schema.toNullable() == schema:
        return df
    return df.sparkSession.createDataFrame([], schema).limit(0).unionByName(df, True)


def _build_table_metadata(
    schema: StructType, folders: list[str], partition_by: Sequence[str] = ()
) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "folders": folders,
        "partition_by": list(partition_by),
    }
