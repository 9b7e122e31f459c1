"""Queries that replay a stored table as a stream, restarting the stream after every batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from recordhub.functions.identity import KEY, KEY_COLUMNS, PERSON_COLUMNS
from recordhub.operators.accounts import ACCOUNT_TABLES
from recordhub.operators.joins import lookup_join
from recordhub.queries.workspace import (
    create_empty_store,
    serving_table,
    create_seeded_store,
)
from recordhub.scratch import new_scratch_path
from recordhub.sinks.serving_table import ServingTable
from recordhub.sinks.store import TableStore
from recordhub.sources.folder import unpack_files
from recordhub.sources.tables import read_table
from recordhub.streaming import accounts, loading, monitoring, runner

_ARRIVAL_ORDER = {
    "contact_feed": "row_id",
    "api_requests": "request_id",
    "account_requests": "request_id",
    "usage_logs": "id",
}


def _replay[Sink: (TableStore, ServingTable)](
    data_dir: str,
    table_name: str,
    build_writer: Callable[[DataFrame, Sink], DataStreamWriter],
    sink: Sink,
) -> None:
    source_df = read_table(sink.spark, data_dir, table_name)
    work_path = new_scratch_path(sink.spark, "stream")
    runner.replay(
        source_df,
        _ARRIVAL_ORDER[table_name],
        lambda df: build_writer(df, sink),
        work_path,
    )


def stream_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files from a watched folder and return the rows added to the serving table."""
    archive = read_table(spark, data_dir, "raw_files")
    work_path = new_scratch_path(spark, "stream")
    input_dir = f"{work_path}/inbox"
    journal = create_empty_store(spark)
    existing_keys = read_table(spark, data_dir, "master_records").select(KEY).distinct()
    with serving_table(spark, data_dir) as table:
        for batch_df in runner.split_into_batches(archive, F.unix_micros("arrived_at")):
            unpack_files(batch_df, input_dir)
            runner.run_available_now(
                loading.load_folder(input_dir, table, journal), f"{work_path}/progress"
            )
        return lookup_join(table.read(), existing_keys, KEY, "left_anti").select(
            KEY, *PERSON_COLUMNS
        )


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the contact feed and return the first-seen records added to the serving table."""
    with serving_table(spark, data_dir) as table:
        table.ensure_columns(read_table(spark, data_dir, "contact_feed").columns)
        _replay(data_dir, "contact_feed", loading.load_feed, table)
        appended = table.read().filter("row_id != ''")
        return appended.selectExpr(
            KEY,
            "bigint(row_id) AS row_id",
            "source_name",
            *KEY_COLUMNS,
            "company",
            "city",
        )


def stream_metering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle charges in arrival order and return the outcome of each."""
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES)
    _replay(data_dir, "api_requests", accounts.meter_requests, store)
    return store.read("charges").drop("ts")


def stream_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process signups in arrival order and return the outcome of each."""
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES)
    _replay(data_dir, "account_requests", accounts.register_signups, store)
    return store.read("signups")


def stream_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested request log: deduplicated, partitioned by day, with API keys hashed."""
    store = create_empty_store(spark)
    _replay(data_dir, "api_requests", monitoring.land_requests, store)
    leading_cols = ("request_id", "ts", "request_date", "key_hash")
    return store.read("requests").selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )


def stream_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full usage log and return the final hourly aggregates per endpoint."""
    store = create_empty_store(spark)
    _replay(data_dir, "usage_logs", monitoring.track_hourly_usage, store)
    return store.read("hourly_usage")


def stream_auth_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for invalid API keys used at least five times within a ten-minute window."""
    store = create_seeded_store(spark, data_dir, "api_keys", "users")
    _replay(data_dir, "api_requests", monitoring.alert_on_auth_failures, store)
    return store.read("alerts")
