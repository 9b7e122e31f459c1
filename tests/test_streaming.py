"""Tests for cross-batch deduplication and batch replay after a crash. All data is synthetic."""

import uuid

import pytest

from recordhub.operators.accounts import ACCOUNT_TABLES
from recordhub.queries import streams_sql
from recordhub.queries.workspace import serving_table, create_seeded_store
from recordhub.sources.tables import read_table
from recordhub.streaming import accounts, loading, monitoring, runner
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows, run_sql, write_tables


@pytest.fixture
def odd_dir(spark, tmp_path):
    return write_tables(tmp_path, **generate_edge_case_tables(seed=3))


def delete_last_commit(checkpoint_dir):
    """Delete the last commit file to simulate a crash between a batch's write and its commit."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_crash_recovery(source_df, batch_filters, build_stream, tmp_path):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "progress"
    for batch_index, condition in enumerate(batch_filters):
        if batch_index:
            delete_last_commit(checkpoint_dir)
        source_df.filter(condition).write.mode("append").parquet(input_dir)
        stream_df = runner.read_parquet_stream(
            source_df.sparkSession, input_dir, source_df.schema
        )
        runner.run_available_now(build_stream(stream_df), str(checkpoint_dir))


@pytest.mark.parametrize(
    ("source", "stream", "output", "sql"),
    [
        (
            "api_requests",
            accounts.meter_requests,
            "charges",
            streams_sql.CHARGES_ON_ARRIVAL,
        ),
        (
            "account_requests",
            accounts.register_signups,
            "signups",
            streams_sql.SIGNUPS_ON_ARRIVAL,
        ),
        (
            "api_requests",
            monitoring.land_requests,
            "requests",
            streams_sql.LANDED_REQUESTS,
        ),
        (
            "api_requests",
            monitoring.alert_on_auth_failures,
            "alerts",
            streams_sql.AUTH_FAILURE_ALERTS,
        ),
    ],
    ids=["metering", "signups", "request_log", "auth_failures"],
)
def test_requests_are_processed_exactly_once(
    spark, odd_dir, tmp_path, source, stream, output, sql
):
    store = create_seeded_store(spark, odd_dir, *ACCOUNT_TABLES)
    overlapping_filters = [
        "request_id < 120",
        "request_id >= 120 OR request_id % 3 = 0",
    ]
    source_df = read_table(spark, odd_dir, source)
    run_with_crash_recovery(
        source_df, overlapping_filters, lambda df: stream(df, store), tmp_path
    )
    expected = run_sql(odd_dir, sql)
    assert expected.num_rows
    assert_rows(store.read(output).select(*expected.column_names), expected)


def test_hourly_aggregates_count_late_rows_once(spark, odd_dir, tmp_path, store):
    logs_df = read_table(spark, odd_dir, "usage_logs")
    batch_filters = ["id < 800", "id >= 800"]
    run_with_crash_recovery(
        logs_df,
        batch_filters,
        lambda df: monitoring.track_hourly_usage(df, store),
        tmp_path,
    )
    assert_rows(store.read("hourly_usage"), run_sql(odd_dir, streams_sql.HOURLY_USAGE))


def test_load_feed_inserts_each_identity_once(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "contact_feed")
    with serving_table(spark, odd_dir) as table:
        batch_filters = ["row_id < 60", "row_id > 30"]
        run_with_crash_recovery(
            feed_df, batch_filters, lambda df: loading.load_feed(df, table), tmp_path
        )
        inserted_df = (
            table.read()
            .filter("row_id != ''")
            .selectExpr("canonical_key", "bigint(row_id)")
        )
        expected = run_sql(odd_dir, streams_sql.FIRST_SEEN_RECORDS)
        assert_rows(inserted_df, expected.select(["canonical_key", "row_id"]))
