import uuid
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from recordhub import scratch
from recordhub.sinks.store import (
    AlreadyCommittedError,
    ConcurrentCommitError,
    TableStore,
)
from tests.support import assert_rows, create_df

NOW = datetime(2025, 5, 1, 12, tzinfo=UTC)
ROW_SCHEMA = "canonical_key STRING, ingest_timestamp TIMESTAMP, name STRING"


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.commit(replace={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(9).selectExpr("if(id = 5, raise_error('stop'), id) AS id")
    with pytest.raises(PySparkException):
        store.commit(replace={"a": spark.range(5)}, append={"b": failing_df})
    reopened_store = TableStore(spark, store.root)
    assert [reopened_store.read(name).count() for name in "ab"] == [1, 1]


def test_reads_are_snapshot_isolated_and_stale_commits_are_rejected(spark, store):
    store.commit(replace={"a": spark.range(1)})
    other_store = TableStore(spark, store.root)
    store.commit(replace={"a": store.read("a").union(spark.range(2))})
    assert other_store.read("a").count() == 1
    with pytest.raises(ConcurrentCommitError):
        other_store.commit(append={"a": spark.range(1)})
    assert other_store.refresh().read("a").count() == 3
    assert other_store.refresh(version=1).read("a").count() == 1


def test_store_opens_at_latest_version(spark, store):
    for version in range(1, 20):
        store.commit()
        assert TableStore(spark, store.root).version == version


def test_already_committed_run_is_rejected(spark, store):
    TableStore(spark, store.root, run="april").commit(append={"a": spark.range(1)})
    TableStore(spark, store.root, run="may").commit(append={"a": spark.range(1)})
    with pytest.raises(AlreadyCommittedError):
        TableStore(spark, store.root, run="april")


def test_append_resolves_columns_by_name_and_preserves_partitioning(spark, store):
    schema = "day STRING, n INT"
    store.commit(
        append={"t": create_df(spark, [], schema)}, partition_by={"t": ["day"]}
    )
    assert store.read("t").isEmpty()
    store.commit(append={"t": create_df(spark, [("01", 1)], schema)})
    store.commit(append={"t": create_df(spark, [(2, "02")], "n INT, day STRING")})
    assert_rows(store.read("t"), [("01", 1), ("02", 2)])
    store.compact("t")
    assert len(store.locations("t")) == 1
    assert_rows(store.read("t"), [("01", 1), ("02", 2)])
    assert all("/day=0" in path for path in store.read("t").inputFiles())


def test_update_writes_only_upserted_rows(spark, store):
    schema = "k INT, v STRING"
    store.commit(replace={"t": create_df(spark, [(1, "a"), (2, "a")], schema)})
    store.commit(update={"t": create_df(spark, [(2, "b"), (3, "b")], schema)})
    store.commit(update={"t": create_df(spark, [(2, None)], schema)})
    assert spark.read.parquet(store.locations("t")[-1]).count() == 1
    for _ in range(2):
        assert_rows(store.read("t"), [(1, "a"), (2, None), (3, "b")])
        store.compact("t")


def test_daily_partitioning_can_be_added_to_existing_table(spark, store):
    timestamps = [datetime(2025, 4, day, 23) for day in (1, 2)]
    df = create_df(spark, zip(timestamps), "at TIMESTAMP_NTZ")
    store.commit(append={"t": df})
    store.commit(append={"t": df}, by_day_of={"t": "at"})
    for _ in range(2):
        assert_rows(store.read("t", [timestamps[1].date()]), [(timestamps[1],)] * 2)
        store.compact("t")
    assert all("/_day=2025-04-0" in path for path in store.read("t").inputFiles())


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in scratch.stage(spark.range(1)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
