"""Streaming jobs that log and monitor service traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from recordhub.functions import times
from recordhub.operators import usage
from recordhub.operators.dedup import first_per_key
from recordhub.operators.joins import lookup_join, filter_new_rows
from recordhub.operators.requests import (
    hash_api_keys,
    get_key_owners,
    filter_keys_in_batch,
)
from recordhub.plans.accounts import filter_new_requests
from recordhub.scratch import checkpoint
from recordhub.sinks.store import TableStore


def land_requests(requests: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append deduplicated requests to ``requests``, partitioned by date, with API keys hashed."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests_df = checkpoint(batch_df.distinct())
        if "requests" in store.refresh():
            # Duplicates share the original's timestamp, so scan only this batch's date partitions.
            days = [
                day
                for [day] in new_requests_df.select("request_date").distinct().collect()
            ]
            existing_df = store.read("requests").filter(
                F.col("request_date").isin(days)
            )
            new_requests_df = filter_new_rows(
                new_requests_df, existing_df, "request_id"
            )
        store.commit(
            append={"requests": new_requests_df.hint("rebalance", "request_date")},
            partition_by={"requests": ["request_date"]},
        )

    requests_with_date_df = hash_api_keys(requests).withColumn(
        "request_date", F.to_date("ts")
    )
    return requests_with_date_df.writeStream.foreachBatch(append_batch)


def track_hourly_usage(logs_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Update ``hourly_usage``. State is one row per hour and endpoint, so it needs no eviction."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        usage_df = _upsert(
            checkpoint(updates_df),
            store.refresh(),
            "hourly_usage",
            ["hour_start", "endpoint"],
        )
        store.commit(replace={"hourly_usage": usage_df})

    return (
        usage.hourly_summary(logs_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )


def alert_on_auth_failures(
    requests: DataFrame,
    store: TableStore,
    min_failures: int = 5,
    window_minutes: int = 10,
) -> DataStreamWriter:
    """Upsert ``alerts`` for invalid API keys used repeatedly within a tumbling window.

    Each failure is appended once to ``auth_failures``, which is partitioned by date. Counts for the
    affected windows are recomputed from their date partitions.
    """
    group_keys = ["key_hash", "window_start"]

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        valid_keys_df = get_key_owners(
            filter_keys_in_batch(store.refresh().read("api_keys"), batch_df),
            store.read("users"),
        )
        batch_failures_df = lookup_join(
            batch_df, valid_keys_df, "key_hash", "left_anti"
        ).distinct()
        failures_df = new_failures_df = filter_new_requests(
            batch_failures_df, store, "auth_failures"
        )
        if "auth_failures" in store:
            affected_windows_df = new_failures_df.select(*group_keys).distinct()
            days = [
                day
                for [day] in affected_windows_df.select(F.to_date("window_start"))
                .distinct()
                .collect()
            ]
            existing_df = lookup_join(
                store.read("auth_failures", days),
                affected_windows_df,
                group_keys,
                "left_semi",
            )
            failures_df = new_failures_df.unionByName(existing_df)
        alerts_df = (
            failures_df.groupBy(*group_keys)
            .agg(
                F.expr("count(*) AS n_failures"),
                F.expr("min(ts) AS first_ts"),
                F.expr("max(ts) AS last_ts"),
            )
            .filter(F.col("n_failures") >= min_failures)
        )
        store.commit(
            replace={"alerts": _upsert(alerts_df, store, "alerts", group_keys)},
            append={"auth_failures": new_failures_df},
            by_day_of={"auth_failures": "window_start"},
        )

    window_start = times.floor_minutes("ts", window_minutes).alias("window_start")
    attempts_df = hash_api_keys(requests).filter("key_hash IS NOT NULL")
    attempts_df = attempts_df.select("key_hash", window_start, "request_id", "ts")
    return attempts_df.writeStream.foreachBatch(update_alerts)


def _upsert(
    updates_df: DataFrame, store: TableStore, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Return the stored table with ``updates_df`` upserted on ``keys``."""
    if table_name not in store:
        return updates_df
    combined_df = updates_df.selectExpr("*", "0 AS _age").unionByName(
        store.read(table_name).selectExpr("*", "1 AS _age")
    )
    return first_per_key(combined_df, keys, ["_age"]).drop("_age")
