"""Queries that fit a model and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordhub.models import (
    abuse,
    anomalies,
    charsets,
    column_roles,
    duplicates,
    latency,
)
from recordhub.operators import file_columns
from recordhub.queries.workspace import create_drop_folder, create_empty_store
from recordhub.scratch import checkpoint, new_scratch_path
from recordhub.sources import csv_files, scan, units
from recordhub.sources.tables import read_table, read_tables

# Files and calls on or after these cutoffs are held out of training for model evaluation.
HELD_OUT_FILES = "arrived_at >= TIMESTAMP '2025-04-21 00:00:00Z'"
HELD_OUT_CALLS = "created_at >= TIMESTAMP_NTZ '2025-03-01 00:00:00'"


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled pairs outside the holdout set, save the model and score every pair."""
    pairs, feed = read_tables(spark, data_dir, "match_reviews", "contact_feed")
    pairs = pairs.selectExpr(
        "* EXCEPT (same_person)", "if(held_out, NULL, same_person) AS same_person"
    )
    features = checkpoint(duplicates.pair_features(pairs, feed))
    model = duplicates.train(features.filter("same_person IS NOT NULL"))
    model.save(new_scratch_path(spark, "duplicate-model"))
    return duplicates.score(model, features.select("review_id", "held_out", "features"))


def column_role_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's role from its header and from its values; write suggested aliases."""
    blocks = csv_files.csv_blocks(create_drop_folder(spark, data_dir))
    column_profiles = column_roles.describe_columns(
        file_columns.explain_headers(csv_files.extract_file_headers(blocks)),
        units.records(csv_files.parse_blocks(blocks)),
    )
    files = read_table(spark, data_dir, "raw_files").selectExpr(
        "file_name", f"{HELD_OUT_FILES} AS held_out"
    )
    columns = checkpoint(column_profiles.join(files, "file_name"))
    predictions = column_roles.predict(
        column_roles.train(columns.filter("NOT held_out")), columns
    )
    create_empty_store(spark).commit(
        replace={"suggested_aliases": column_roles.suggest_aliases(predictions)}
    )
    return predictions.select(
        "file_name", "header_no", "header_role", "held_out", "predicted_role"
    )


def latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted latency of each call from March 2025 onward."""
    logs = read_table(spark, data_dir, "usage_logs").filter(
        "response_time_ms IS NOT NULL"
    )
    model = latency.train(logs.filter(f"NOT {HELD_OUT_CALLS}"))
    predictions = model.predict(logs.filter(HELD_OUT_CALLS))
    return predictions.selectExpr("id AS log_id", "response_time_ms", "predicted_ms")


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active account for anomalies and flag suspected scraping or leaked keys."""
    return anomalies.score_accounts(
        *read_tables(spark, data_dir, "usage_logs", "users")
    )


def abuse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on review verdicts outside the holdout set and classify every partner account."""
    logs, reviews = read_tables(spark, data_dir, "partner_usage_logs", "abuse_reviews")
    accounts = checkpoint(abuse.account_features(logs).join(reviews, "user_id", "left"))
    return abuse.predict(
        abuse.train(accounts.filter("NOT held_out")), accounts.drop("verdict")
    )


def guess_legacy_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode text files to UTF-8, detecting legacy encodings from many candidate charsets."""
    raw_folder = create_drop_folder(spark, data_dir)
    encodings = checkpoint(charsets.choose_encodings(raw_folder))
    transcoded = scan.transcode(
        raw_folder.with_encodings(encodings), new_scratch_path(spark, "utf8")
    )
    return transcoded.join(
        encodings.select("file_name", "confidence"), "file_name", "left"
    )
