"""Classify account activity as normal, scraping or a leaked key, using analyst verdicts as labels.

Scrapers enumerate pages, prefixes or keys sequentially, often at a fixed rate. A leaked key appears
as a period when active hours and usage patterns deviate from the account's baseline. Calls are
sorted only within (account, day, hour) partitions, so high-volume accounts do not cause task skew.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions.calls import with_params
from recordhub.operators.usage import filter_calls_with_user_and_time

VERDICTS = ("normal", "scraping", "leaked_key")

# Predicates on a call and the two preceding calls. Matches are counted per account.
_TRANSITION_FEATURES = {
    "next_pages": "offset > last.offset AND last.offset > before.offset",
    "deep_pages": "offset > 3 * `limit`",
    "next_keys": "key > last.key AND left(key, 1) = left(last.key, 1) AND last.key >= before.key",
    "next_terms": "term > last.term AND last.term > before.term AND length(term) <= 3",
    "even_pace": "abs((created_at - last.created_at) - (last.created_at - before.created_at))"
    " < (created_at - before.created_at) / 10",
    "short_terms": "length(term) <= 3",
}

# Usage patterns, each compared between a rolling window and the account's remaining days.
_USAGE_FEATURES = {
    "hour_sine": "sin(hour(created_at) * pi() / 12)",
    "hour_cosine": "cos(hour(created_at) * pi() / 12)",
    "lookups": "double(key IS NOT NULL)",
    "page_size": "log10(`limit` + 1)",
    "by_email": "nvl2(term, double(email_like IS NOT NULL), NULL)",
}
_WINDOW_RADIUS_DAYS = 2
_N_FEATURES = 2 * len(_TRANSITION_FEATURES) + 2 * len(_USAGE_FEATURES) + 5


def account_features(logs: DataFrame) -> DataFrame:
    """Return one (user_id, n_calls, features) row per account with timestamped calls."""
    account_window = Window.partitionBy("user_id")
    rolling_window = account_window.orderBy("day").rangeBetween(
        -_WINDOW_RADIUS_DAYS, _WINDOW_RADIUS_DAYS
    )
    shifts = {}
    for name in _USAGE_FEATURES:
        rolling_sum, total_sum = (
            F.sum(name).over(window) for window in (rolling_window, account_window)
        )
        n_rolling, n_total = (
            F.sum(f"n_{name}").over(window)
            for window in (rolling_window, account_window)
        )
        scale = F.sqrt(F.try_divide(n_rolling, n_total) * (n_total - n_rolling))
        shift = F.try_divide(
            F.abs(rolling_sum - total_sum * F.try_divide(n_rolling, n_total)), scale
        )
        shifts[f"shift_{name}"] = F.coalesce(shift, F.lit(0.0))

    def mean_expr(sum_col: str, name: str) -> str:
        return f"try_divide(sum({sum_col}), sum(n_{name}))"

    variances = [
        f"{mean_expr(f'square_{name}', name)} - pow({mean_expr(name, name)}, 2)"
        for name in _USAGE_FEATURES
    ]
    sequential_calls = "next_pages + next_keys + next_terms"
    features = [
        f"sum({sequential_calls})",
        f"max({sequential_calls})",
        *(
            f"sum({name}){normalizer}"
            for name in _TRANSITION_FEATURES
            for normalizer in ("", " / sum(n_calls)")
        ),
        *(f"max({name})" for name in shifts),
        *variances,
        f"{variances[0]} + {variances[1]}",
        "max(hypot(shift_hour_sine, shift_hour_cosine)) / sqrt(sum(n_calls))",
        f"max({' + '.join(shifts)}) / sqrt(sum(n_calls))",
    ]
    feature_array = F.array(
        *(F.expr(f"round(coalesce(double({f}), 0), 6)") for f in features)
    )
    by_account = _aggregate_daily_activity(logs).withColumns(shifts).groupBy("user_id")
    return by_account.agg(
        F.sum("n_calls").alias("n_calls"), feature_array.alias("features")
    )


def train(labelled_accounts: DataFrame) -> RandomForestClassificationModel:
    """Train a random forest on ``features`` and ``verdict``, ignoring unknown verdicts."""
    label = F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1.0
    # Add one all-zero example per class so every class is represented even when labels are scarce.
    placeholders = labelled_accounts.sparkSession.range(
        len(VERDICTS), numPartitions=1
    ).selectExpr("double(id)", f"array_repeat(0D, {_N_FEATURES})")
    examples = (
        labelled_accounts.select(label.alias("label"), "features")
        .filter("label >= 0")
        .union(placeholders)
    )
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=7, featureSubsetStrategy="0.3", seed=1
    )
    return classifier.fit(examples.withColumn("features", array_to_vector("features")))


def predict(model: RandomForestClassificationModel, accounts: DataFrame) -> DataFrame:
    """Replace ``features`` with ``predicted_verdict`` and ``abuse_probability``."""
    return model.transform(
        accounts.withColumn("features", array_to_vector("features"))
    ).select(
        *(name for name in accounts.columns if name != "features"),
        F.lit(list(VERDICTS))[F.col("prediction").cast("int")].alias(
            "predicted_verdict"
        ),
        F.round(1 - vector_to_array("probability")[0], 6).alias("abuse_probability"),
    )


def _aggregate_daily_activity(logs: DataFrame) -> DataFrame:
    hourly_window = Window.partitionBy("user_id", "day", F.hour("created_at"))
    ordered_window = hourly_window.orderBy("created_at", "id")
    call = F.struct("created_at", "offset", "key", "term")
    return (
        with_params(
            filter_calls_with_user_and_time(logs),
            "limit",
            "offset",
            "key",
            "name_like",
            "email_like",
        )
        .withColumn("term", F.coalesce("name_like", "email_like"))
        .withColumn("day", F.unix_date(F.to_date("created_at")))
        .withColumns(
            {
                "last": F.lag(call).over(ordered_window),
                "before": F.lag(call, 2).over(ordered_window),
            }
        )
        .groupBy("user_id", "day")
        .agg(
            F.expr("count(*) AS n_calls"),
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in _TRANSITION_FEATURES.items()
            ),
            *(
                F.expr(f"count({expr}) AS n_{name}")
                for name, expr in _USAGE_FEATURES.items()
            ),
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _USAGE_FEATURES.items()
            ),
            *(
                F.expr(f"sum(pow({expr}, 2)) AS square_{name}")
                for name, expr in _USAGE_FEATURES.items()
            ),
        )
    )
