"""Predict call latency to distinguish abnormally slow calls from calls with large workloads.

Workload costs are additive: each filter, skipped record and returned record adds time. Load is
multiplicative: calls are slower at peak hours. The model is a linear regression scaled per hour.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.functions.calls import FILTER_COLUMNS, LOOKUP, SEARCH, with_params
from recordhub.scratch import checkpoint

_WORKLOAD_FEATURES = (
    f"endpoint = '{SEARCH}' OR endpoint IS NULL AND `limit` IS NOT NULL",
    f"endpoint = '{LOOKUP}'",
    *(f"{name} != ''" for name in FILTER_COLUMNS),
    "least(coalesce(`offset`, 0), 1e10)",
    "least(coalesce(`limit`, 0), 1e10)",
    "greatest(records_returned, 0)",
)

# Calls over this many times slower or faster than expected are excluded from the final fit.
_OUTLIER_FACTOR = 3

# Smoothing strength: at this call count, an hour's factor and the global factor have equal weight.
_PRIOR_CALLS = 5


@dataclass(frozen=True)
class LatencyModel:
    """Base latency and workload coefficients in milliseconds, plus hourly load factors."""

    base_ms: float = 0.0
    work_ms: tuple[float, ...] = (0.0,) * len(_WORKLOAD_FEATURES)
    hour_factors: tuple[float, ...] = (1.0,) * 24

    def predict(self, logs: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` to log rows that have a timestamp."""
        return _with_workload_features(logs).select(
            *logs.columns, self._expected().alias("predicted_ms")
        )

    def _unloaded(self) -> Column:
        terms = " + ".join(
            f"{coef!r}D * work[{i}]" for i, coef in enumerate(self.work_ms)
        )
        return F.expr(f"greatest({self.base_ms!r}D + {terms}, 0D)")

    def _load(self) -> Column:
        return F.expr(
            f"array({', '.join(f'{factor!r}D' for factor in self.hour_factors)})[hour]"
        )

    def _expected(self) -> Column:
        return self._unloaded() * self._load()


def train(logs: DataFrame) -> LatencyModel:
    """Fit the model on log rows that have a timestamp and a latency.

    The first pass minimizes relative error so that stalled calls cannot dominate. The second pass
    excludes the outliers identified by the first.
    """
    calls = checkpoint(
        _with_workload_features(logs).selectExpr(
            "work", "hour", "double(response_time_ms) AS ms"
        )
    )
    observed = F.col("ms")
    initial_model = _fit(calls, LatencyModel(), typical=observed)
    expected = initial_model._expected()
    is_inlier = observed.between(expected / _OUTLIER_FACTOR, expected * _OUTLIER_FACTOR)
    return _fit(
        calls.filter(is_inlier), initial_model, typical=initial_model._unloaded()
    )


def _fit(
    calls: DataFrame, previous_model: LatencyModel, typical: Column
) -> LatencyModel:
    if calls.isEmpty():
        return previous_model
    training_data = calls.select(
        array_to_vector("work").alias("features"),
        (F.col("ms") / previous_model._load()).alias("label"),
        F.pow(F.greatest(typical, F.lit(0)) + 10, -2).alias("weight"),
    )
    regression = LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-3
    ).fit(training_data)
    workload_model = LatencyModel(
        regression.intercept, tuple(map(float, regression.coefficients))
    )

    ratio = F.try_divide("ms", workload_model._unloaded())
    medians = (
        calls.rollup("hour")
        .agg(F.percentile_approx(ratio, 0.5), F.count(ratio))
        .collect()
    )
    hourly_stats = {
        hour: (median, count) for hour, median, count in medians if (median or 0) > 0
    }
    global_factor, _ = hourly_stats.get(None, (1.0, 0))
    factors = (
        (median * count + global_factor * _PRIOR_CALLS) / (count + _PRIOR_CALLS)
        for median, count in (hourly_stats.get(hour, (0.0, 0)) for hour in range(24))
    )
    return LatencyModel(workload_model.base_ms, workload_model.work_ms, tuple(factors))


def _with_workload_features(logs: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0D)" for feature in _WORKLOAD_FEATURES
    )
    return with_params(logs, *FILTER_COLUMNS, "limit", "offset").selectExpr(
        *logs.columns, f"array({features_sql}) AS work", "hour(created_at) AS hour"
    )
