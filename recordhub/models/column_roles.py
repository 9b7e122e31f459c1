"""Classify identity columns by their values to find aliases missing from the static alias list.

Training labels come from headers already in the alias list, so no manual labeling is needed.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.functions.identity import KEY_COLUMNS

OTHER = "other"
ROLES = (OTHER, *KEY_COLUMNS)

# Minimum number of non-empty values a column needs for reliable training or classification.
MIN_CELLS = 5

# Per-cell feature expressions, averaged over each column to build its feature vector.
_CELL_FEATURES = (
    "length(cell)",
    "regexp_count(cell, '[0-9]') / length(cell)",
    r"regexp_count(cell, r'\p{L}+')",
    "int(contains(cell, '@'))",
    r"int(cell RLIKE r'\A\D{0,4}(\d[ ().-]{0,2}){7,13}\s*\z'"
    r" AND cell NOT RLIKE r'\b\d\d[-/.]\d\d\b')",
    r"int(cell RLIKE r'\b\d{2,4}[-/.]\d\d[-/.]\d{2,4}\b')",
    r"int(cell RLIKE r'\b19\d\d\b')",
    r"int(cell RLIKE r'\A\s*\p{L}\S*\s+\p{L}\S*\s*\z')",
    r"int(cell RLIKE r'\p{Lu}{3}' OR cell RLIKE r'\A\p{Ll}')",
)
_LAST_WORD = "substring_index(trim(cell), ' ', -1)"


def describe_columns(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``header_role`` and ``features`` to each column from ``file_columns.explain_headers``.

    Features use cell values only. They include the ratio of distinct last words, which
    distinguishes person names from company names.
    """
    means_sql = ", ".join(f"avg({feature})" for feature in _CELL_FEATURES)
    profiles = (
        records.selectExpr("file_name", "posexplode(cells) AS (header_no, cell)")
        .filter("cell != ''")
        .groupBy("file_name", "header_no")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr(
                f"array({means_sql}, count(DISTINCT {_LAST_WORD}) / count(*)) AS features"
            ),
        )
        .filter(F.col("n_cells") >= MIN_CELLS)
    )
    role = F.when(
        F.col("column_name").isin(*KEY_COLUMNS), F.col("column_name")
    ).otherwise(OTHER)
    profiled_headers = headers.join(
        profiles.hint("shuffle_hash"), ["file_name", "header_no"]
    )
    return profiled_headers.withColumn("header_role", role)


def train(profiles: DataFrame) -> DecisionTreeClassificationModel:
    """Fit a classifier on column profiles. With empty input, it always predicts ``other``."""
    num_features = len(_CELL_FEATURES) + 1
    label = F.array_position(F.lit(list(ROLES)), F.col("header_role")) - 1
    placeholder_row = profiles.sparkSession.range(1, numPartitions=1).selectExpr(
        "id", f"array_repeat(0D, {num_features})"
    )
    training_data = (
        profiles.select(label.alias("label"), "features")
        .union(placeholder_row)
        .select(
            F.col("label").alias(
                "label", metadata={"ml_attr": {"type": "nominal", "vals": ROLES}}
            ),
            array_to_vector("features").alias("features"),
        )
    )
    tree = DecisionTreeClassifier(maxDepth=5, minWeightFractionPerNode=0.01, seed=1)
    return tree.fit(training_data)


def predict(model: DecisionTreeClassificationModel, profiles: DataFrame) -> DataFrame:
    """Add ``predicted_role`` to column profiles and drop ``features``."""
    role = F.get(F.lit(list(ROLES)), F.col("prediction").cast("int"))
    scored = model.transform(
        profiles.withColumn("features", array_to_vector("features"))
    )
    return scored.select(*profiles.columns, role.alias("predicted_role")).drop(
        "features"
    )


def suggest_aliases(predictions: DataFrame) -> DataFrame:
    """Return unrecognized column names classified as identity columns, with their file counts."""
    return (
        predictions.filter(
            (F.col("header_role") == OTHER) & (F.col("predicted_role") != OTHER)
        )
        .groupBy("column_name", "predicted_role")
        .agg(F.expr("count(*) AS n_files"))
    )
