"""Predict whether two feed rows refer to the same person, using manually labeled pairs.

Each field in a pair agrees, disagrees or is missing, and a logistic regression learns the weight
of each outcome. This is a supervised form of the Fellegi-Sunter record linkage model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators.joins import lookup_join
from recordhub.scratch import new_scratch_path

# Fields to compare, normalized to remove formatting differences between sources.
_COMPARISON_FIELDS = {
    "name": r"regexp_replace(lower(name), r'\bjr\b|\P{L}', '')",
    "given_name": r"regexp_extract(lower(name), r'([\p{L}\p{M}]+)\p{IsWhite_Space}+\p{L}')",
    "mailbox": r"regexp_replace(lower(email), r'(?s)@.*|[^\p{L}\p{N}]', '')",
    "mailbox_number": "regexp_replace(email, '[^0-9]', '')",
    "phone": "right(regexp_replace(phone, '[^0-9]', ''), 7)",
    "dob": "array_join(sort_array(regexp_extract_all(dob, '[0-9]+', 0)), '-')",
    "company": "trim(lower(company))",
    "city": "trim(lower(city))",
}
_FUZZY_MATCH_FIELDS = ("name", "given_name", "mailbox")
_MAX_EDIT_DISTANCE = 2

_FEATURES = [
    *(f"a.{name} {op} b.{name}" for name in _COMPARISON_FIELDS for op in ("=", "!=")),
    *(
        f"levenshtein(a.{name}, b.{name}, {_MAX_EDIT_DISTANCE}) < 0"
        for name in _FUZZY_MATCH_FIELDS
    ),
]


def pair_features(pairs: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``features`` to the pairs (left_row_id, right_row_id) whose rows are both in the feed."""
    row_ids = pairs.selectExpr(
        "explode(array(left_row_id, right_row_id)) AS row_id"
    ).distinct()
    fields_sql = ", ".join(
        f"nullif({sql}, '') AS {name}" for name, sql in _COMPARISON_FIELDS.items()
    )
    normalized = (
        lookup_join(feed, row_ids, "row_id", "left_semi")
        .selectExpr("row_id", f"struct({fields_sql})")
        .distinct()
    )
    joined = lookup_join(
        pairs, normalized.toDF("left_row_id", "a"), "left_row_id", "inner"
    )
    joined = lookup_join(
        joined, normalized.toDF("right_row_id", "b"), "right_row_id", "inner"
    )
    features_sql = ", ".join(f"if({condition}, 1D, 0D)" for condition in _FEATURES)
    return joined.selectExpr(*pairs.columns, f"array({features_sql}) AS features")


def train(labeled_pairs: DataFrame) -> LogisticRegressionModel:
    """Fit on pairs with ``features`` and a ``same_person`` label. The model can be saved."""
    # Add one all-zero example per class to act as a prior when there are few labels.
    prior = labeled_pairs.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", f"array_repeat(0D, {len(_FEATURES)})"
    )
    training_data = labeled_pairs.selectExpr(
        "double(same_person) AS label", "features"
    ).union(prior)
    estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("features"))
    )
    # Save and reload the model to drop its training summary. The summary references the session,
    # which cannot be serialized for tasks once it has observed any metrics.
    path = new_scratch_path(labeled_pairs.sparkSession, "fitted-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def score(model: LogisticRegressionModel, pairs: DataFrame) -> DataFrame:
    """Replace ``features`` with ``match_probability`` and ``is_match``."""
    passthrough_columns = [name for name in pairs.columns if name != "features"]
    # Round off floating-point noise caused by nondeterministic aggregation order.
    probability = F.round(vector_to_array("probability")[1], 6)
    return (
        model.transform(pairs.withColumn("features", array_to_vector("features")))
        .select(*passthrough_columns, probability.alias("match_probability"))
        .withColumn("is_match", F.col("match_probability") >= 0.5)
    )
