"""Usage log reports. None of them sorts or collects all of a user's calls in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions import times
from recordhub.functions.calls import (
    FILTER_COLUMNS,
    LOOKUP,
    SEARCH,
    STANDARD_PRICING_PLAN,
    Tariff,
    with_params,
)
from recordhub.functions.identity import INGESTED_AT, KEY
from recordhub.operators.accounts import balance_report
from recordhub.operators.joins import lookup_join
from recordhub.operators.requests import filter_by_endpoint
from recordhub.operators.search import get_latest_records
from recordhub.scratch import checkpoint

# An HLL sketch of 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def _sum_or_zero(name: str) -> Column:
    return F.expr(f"coalesce(sum({name}), 0) AS {name}")


def filter_calls_with_user_and_time(logs: DataFrame) -> DataFrame:
    """Return log rows with a non-null ``user_id`` and ``created_at``."""
    return logs.filter("user_id IS NOT NULL AND created_at IS NOT NULL")


def lookups(logs: DataFrame) -> DataFrame:
    """Return logged lookups with the requested ``canonical_key``."""
    lookup_calls = with_params(filter_by_endpoint(logs, LOOKUP), "key")
    return lookup_calls.filter("key IS NOT NULL").withColumnRenamed("key", KEY)


def daily_summary(logs: DataFrame) -> DataFrame:
    """Aggregate requests, records, credits and mean latency by user, endpoint and day."""
    return logs.groupBy(
        "user_id", "endpoint", F.to_date("created_at").alias("usage_date")
    ).agg(
        F.expr("count(*) AS n_requests"),
        _sum_or_zero("records_returned"),
        _sum_or_zero("credits_used"),
        F.expr("avg(response_time_ms) AS mean_response_ms"),
    )


def hourly_summary(logs: DataFrame) -> DataFrame:
    """Aggregate calls, credits, records and latency by hour and endpoint (batch or streaming)."""
    hour = times.floor_minutes("created_at", 60).alias("hour_start")
    return (
        logs.filter("created_at IS NOT NULL")
        .groupBy(hour, "endpoint")
        .agg(
            F.expr("count(*) AS n_calls"),
            _sum_or_zero("credits_used"),
            _sum_or_zero("records_returned"),
            F.expr("avg(response_time_ms) AS mean_response_ms"),
            F.expr("max(response_time_ms) AS max_response_ms"),
        )
    )


def get_recent_calls(logs: DataFrame, users: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent calls by existing users, with their emails."""
    return (
        lookup_join(
            logs, users.selectExpr("id AS user_id", "email"), "user_id", "inner"
        )
        .selectExpr("id AS log_id", "email", "endpoint", "credits_used", "created_at")
        .orderBy(F.desc_nulls_last("created_at"), F.desc("log_id"))
        .limit(limit)
    )


def audit_billing(
    logs: DataFrame, pricing_plan: Tariff = STANDARD_PRICING_PLAN
) -> DataFrame:
    """Reprice calls from their logged parameters and return mismatches with a ``finding``."""
    limit = F.expr(
        f"CASE endpoint WHEN '{LOOKUP}' THEN 1 WHEN '{SEARCH}' THEN nullif(limit, 0) END"
    )
    finding = (
        "CASE WHEN expected_credits IS NULL THEN 'unpriceable' "
        "WHEN credits_used IS NULL THEN 'unbilled' "
        "WHEN credits_used > expected_credits THEN 'overcharged' "
        "WHEN credits_used < expected_credits THEN 'undercharged' END AS finding"
    )
    return (
        with_params(logs, "limit")
        .withColumn("expected_credits", pricing_plan.cost(limit))
        .selectExpr(
            "id AS log_id", "user_id", "credits_used", "expected_credits", finding
        )
        .filter("finding IS NOT NULL")
    )


def top_search_terms(logs: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most frequent terms per filter, with user, empty-result and credit totals."""
    # Spark keeps only each task's top terms before the shuffle, as the rank has a literal bound.
    rank_window = Window.partitionBy("filter_name").orderBy(
        F.desc("n_searches"), "term"
    )
    return (
        with_params(filter_by_endpoint(logs, SEARCH), *FILTER_COLUMNS)
        .unpivot(
            ["user_id", "records_returned", "credits_used"],
            FILTER_COLUMNS,
            "filter_name",
            "term",
        )
        .filter("term != ''")
        .groupBy("filter_name", "term")
        .agg(
            F.expr("count(*) AS n_searches"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("count_if(records_returned = 0) AS n_empty"),
            _sum_or_zero("credits_used"),
        )
        .withColumn("term_rank", F.row_number().over(rank_window))
        .filter(F.col("term_rank") <= top_n)
        .select(
            "filter_name",
            "term",
            "term_rank",
            "n_searches",
            "n_users",
            "n_empty",
            "credits_used",
        )
    )


def audit_record_access(logs: DataFrame, master: DataFrame) -> DataFrame:
    """Return lookup count, distinct users and first and last lookup time per accessed record."""
    access_stats = checkpoint(
        lookups(logs)
        .groupBy(KEY)
        .agg(
            F.expr("count(*) AS n_lookups"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("min(created_at) AS first_lookup"),
            F.expr("max(created_at) AS last_lookup"),
        )
    )
    records = get_latest_records(master.select(KEY, INGESTED_AT, "email"), access_stats)
    return records.select(KEY, "email").join(access_stats, KEY)


def find_rate_limit_breaches(
    logs: DataFrame, max_calls: int = 10, seconds: int = 60
) -> DataFrame:
    """Find users who made more than ``max_calls`` calls in any sliding window of ``seconds``.

    Time is divided into fixed buckets. A call's load is the running count in its own bucket, plus
    the calls at a later offset in the previous bucket. Each call is therefore counted in two
    buckets, and a window partition never holds more than two buckets of one user's calls.
    """
    bucket_micros = seconds * 1_000_000
    bucket_window = Window.partitionBy("user_id", "span")
    running_delta = F.sum(F.expr("if(ahead = 0, count, -count)")).over(
        bucket_window.orderBy("phase")
    )
    previous_bucket_count = F.sum(F.expr("ahead * count")).over(bucket_window)
    return (
        filter_calls_with_user_and_time(logs)
        .groupBy("user_id", "created_at")
        .count()
        .withColumns(
            {
                "at": times.to_micros("created_at"),
                "ahead": F.expr("explode(array(0, 1))"),
            }
        )
        .selectExpr(
            "*",
            f"at div {bucket_micros:d} + ahead AS span",
            f"at % {bucket_micros:d} AS phase",
        )
        .withColumn("load", running_delta + previous_bucket_count)
        .filter("ahead = 0")
        .groupBy("user_id")
        .agg(
            F.expr("sum(count) AS n_calls"),
            F.expr(f"sum(count) FILTER (WHERE load > {max_calls:d}) AS n_over"),
            F.expr("max(load) AS peak_load"),
            F.expr(
                f"min(created_at) FILTER (WHERE load > {max_calls:d}) AS first_breach"
            ),
        )
        .filter("n_over > 0")
    )


def sessionize(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's calls into sessions, split at gaps of at least ``gap_minutes``.

    Calls in the same fixed time bucket of that length always share a session, so they are
    pre-aggregated. The window then processes one row per bucket, regardless of call volume.
    """
    gap_micros = gap_minutes * 60_000_000
    sum_columns = ("n_calls", "n_searches", "records_returned", "credits_used")
    aggregations = (
        F.expr("min(started_at) AS started_at"),
        F.expr("max(ended_at) AS ended_at"),
        *map(_sum_or_zero, sum_columns),
    )
    calls = (
        filter_calls_with_user_and_time(logs)
        .withColumn("at", times.to_micros("created_at"))
        .selectExpr(
            "*",
            f"at div {gap_micros:d} AS slot",
            "created_at AS started_at",
            "created_at AS ended_at",
            "1 AS n_calls",
            f"if(endpoint = '{SEARCH}', 1, 0) AS n_searches",
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = times.to_micros("started_at") - F.lag(
        times.to_micros("ended_at")
    ).over(user_window)
    return (
        calls.groupBy("user_id", "slot")
        .agg(*aggregations)
        .withColumn("opens", idle_micros >= gap_micros)
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(*aggregations)
        .drop("session")
    )


def signup_cohorts(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute monthly active users and spending for each monthly signup cohort."""
    user_cohorts = users.filter("created_at IS NOT NULL").selectExpr(
        "id AS user_id", "trunc(created_at, 'month') AS cohort_month"
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.expr("count(*) AS cohort_size")
    )
    return (
        filter_calls_with_user_and_time(logs)
        .groupBy("user_id", F.trunc("created_at", "month").alias("usage_month"))
        .agg(_sum_or_zero("credits_used"))
        .join(user_cohorts, "user_id")
        .groupBy("cohort_month", "usage_month")
        .agg(F.expr("count(*) AS active_users"), _sum_or_zero("credits_used"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "usage_month", "cohort_size", "active_users", "credits_used"
        )
        .withColumn("active_share", F.expr("active_users / cohort_size"))
    )


def credit_runway(
    users: DataFrame, credits: DataFrame, logs: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Estimate days of credit left at each user's burn rate in the log's last ``lookback_days``."""
    cutoff_date = logs.select(
        F.date_sub(F.to_date(F.max("created_at")), lookback_days)
    ).scalar()
    spending = (
        logs.filter(F.to_date("created_at") > cutoff_date)
        .groupBy("user_id")
        .agg(F.expr("sum(credits_used) AS spent"))
        .filter("spent > 0")
    )
    return spending.join(balance_report(users, credits), "user_id").selectExpr(
        "user_id",
        "email",
        "available_credits AS credits_balance",
        "spent",
        f"{lookback_days:d}D * greatest(available_credits, 0) / spent AS days_left",
    )


def latency_percentiles(logs: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per endpoint and day."""
    quantiles = F.percentile_approx(
        "response_time_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
    )
    return (
        logs.dropna(subset=["endpoint", "created_at", "response_time_ms"])
        .groupBy("endpoint", F.to_date("created_at").alias("usage_date"))
        .agg(F.expr("count(*) AS n_calls"), quantiles.alias("ms"))
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
        )
    )


def frequent_lookup_keys(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find keys that account for at least ``min_share`` of lookups, without shuffling all keys.

    The first pass finds at most ``2 / min_share`` candidates, with no false negatives.
    The second counts each candidate, and counts all other keys as a single group.
    """
    keys = lookups(logs).selectExpr(f"{KEY} AS lookup_key")
    candidates = keys.freqItems(["lookup_key"], min_share / 2).selectExpr(
        "explode(lookup_key_freqItems) AS lookup_key", "true AS is_candidate"
    )
    return (
        keys.join(F.broadcast(candidates), "lookup_key", "left")
        .groupBy(F.expr("if(is_candidate, lookup_key, NULL) AS lookup_key"))
        .agg(F.expr("count(*) AS approx_lookups"))
        .withColumn("total_lookups", F.expr("sum(approx_lookups) OVER ()"))
        .filter(
            F.isnotnull("lookup_key")
            & (F.expr("approx_lookups / total_lookups") >= min_share)
        )
    )


def rolling_active_users(
    logs: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over each of the trailing ``window_days``, for each day with calls.

    The log is reduced to one HLL sketch per day, so only sketches are replicated across windows.
    """
    daily_sketches = (
        filter_calls_with_user_and_time(logs)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.expr("count(*) AS calls"),
            F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days:d}, users, NULL)))"
        ).alias(f"users_{days}d")
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("usage_date"))
        .agg(F.expr("sum(calls) FILTER (WHERE age = 0) AS n_calls"), *estimates)
        .filter("n_calls IS NOT NULL")
    )
