"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from recordhub.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        folder = _get_temp_folder()
    if urlsplit(folder).path not in (current_dir or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _get_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="recordhub-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table and read it back.

    Prefer this to ``checkpoint`` when readers benefit from column pruning, or after a step that
    multiplies rows: a checkpoint keeps the optimizer's stale size estimate, whereas a table
    reports its actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
