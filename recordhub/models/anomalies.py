"""Detect anomalous account activity that suggests scraping or a leaked key.

Each account is profiled by its peak daily value for several signals. The baseline is estimated
across all accounts from each log-scaled signal's median and 95th percentile, which are robust to
the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.functions.calls import with_params
from recordhub.operators.usage import filter_calls_with_user_and_time
from recordhub.scratch import checkpoint

# Maps each signal to the type of abuse that a high value suggests.
SIGNALS = {
    "peak_records": "scraping",
    "deepest_offset": "scraping",
    "peak_keys": "scraping",
    "surge": "leaked_key",
    "peak_quiet_calls": "leaked_key",
}

# Z-score of the 95th percentile of a normal distribution.
_Z_95 = 1.645
_MIN_STDDEV = 0.5


def score_accounts(
    logs: DataFrame, users: DataFrame, threshold: float = 2.5
) -> DataFrame:
    """Return each active account with its signals, ``anomaly_score`` and ``strongest_signal``.

    The score is the highest z-score across signals. Accounts scoring at or above ``threshold``
    have ``is_flagged`` set and the suspected type of abuse in ``suspicion``.
    """
    profiles = checkpoint(
        _build_account_profiles(filter_calls_with_user_and_time(logs))
    )
    baselines = profiles.select(
        *(F.percentile_approx(F.log1p(name), [0.5, 0.95]) for name in SIGNALS)
    )
    score_exprs = []
    for (name, abuse_type), baseline in zip(SIGNALS.items(), baselines.first()):
        median, p95 = baseline or (0.0, 0.0)
        stddev = max((p95 - median) / _Z_95, _MIN_STDDEV)
        z_score = f"(log1p({name}) - {median!r}D) / {stddev!r}D"
        score_exprs.append(
            f"struct({z_score} AS z, '{name}' AS signal, '{abuse_type}' AS suspicion)"
        )
    return (
        users.selectExpr("id AS user_id", "email")
        .join(profiles, "user_id")
        .withColumn("top", F.expr(f"greatest({', '.join(score_exprs)})"))
        .selectExpr(
            "* EXCEPT (top)",
            "top.z AS anomaly_score",
            "top.signal AS strongest_signal",
            f"top.z >= {threshold:f} AS is_flagged",
            f"if(top.z >= {threshold:f}, top.suspicion, NULL) AS suspicion",
        )
    )


def _build_account_profiles(calls: DataFrame) -> DataFrame:
    """Aggregate daily activity into per-account signals.

    ``surge`` is the ratio of the peak daily call count to the mean of the other active days.
    """
    daily_stats = (
        with_params(calls, "offset", "key")
        .groupBy("user_id", F.to_date("created_at"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("sum(greatest(records_returned, 0)) AS records"),
            F.max("offset").alias("depth"),
            F.count_distinct("key").alias("keys"),
            F.count_if(F.hour("created_at").isin(_find_off_peak_hours(calls))).alias(
                "quiet_calls"
            ),
        )
    )
    return daily_stats.groupBy("user_id").agg(
        F.expr("sum(calls) AS n_calls"),
        F.expr("count(*) AS active_days"),
        F.expr("max(records) AS peak_records"),
        F.expr("bigint(least(coalesce(max(depth), 0), 1e18)) AS deepest_offset"),
        F.expr("max(keys) AS peak_keys"),
        F.expr(
            "coalesce(try_divide(max(calls) * (count(*) - 1), sum(calls) - max(calls)), 1) AS surge"
        ),
        F.expr("max(quiet_calls) AS peak_quiet_calls"),
    )


def _find_off_peak_hours(calls: DataFrame) -> list[int]:
    """Return the hours of the day with a below-average number of active accounts."""
    accounts_by_hour = dict(
        calls.groupBy(F.hour("created_at")).agg(F.count_distinct("user_id")).collect()
    )
    return [
        hour
        for hour in range(24)
        if accounts_by_hour.get(hour, 0) < sum(accounts_by_hour.values()) / 24
    ]
