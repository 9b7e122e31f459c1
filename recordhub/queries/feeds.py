"""Queries that clean, standardize, deduplicate and link the tabular feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordhub.functions import text
from recordhub.functions.identity import INGESTED_AT, KEY, KEY_COLUMNS, PERSON_COLUMNS
from recordhub.operators import dedup, linking, profiling, quality, shaping
from recordhub.plans import ingestion
from recordhub.queries.workspace import create_empty_store
from recordhub.sources.tables import read_table, read_tables

REQUIRED_PROFILE_FIELDS = (
    "full_name",
    "email_address",
    "phone_number",
    "score",
    "visits",
    "opted_in",
    "tags",
)


def _read_contact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_feed")


def _read_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_profiles")


def _select_nested_columns(profiles: DataFrame) -> DataFrame:
    nested_columns = (
        f.name for f in profiles.schema if isinstance(f.dataType, text.NESTED_TYPES)
    )
    return profiles.select("profile_id", *map(text.quoted, nested_columns))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected profiles separately and return each profile's missing fields."""
    validated = quality.check_required(
        _read_member_profiles(spark, data_dir), REQUIRED_PROFILE_FIELDS
    )
    store = create_empty_store(spark)
    store.commit(
        replace={
            "valid": validated.filter("is_valid"),
            "rejected": validated.filter("NOT is_valid"),
        }
    )
    all_profiles = store.read("valid").union(store.read("rejected"))
    return all_profiles.select("profile_id", "is_valid", "missing_fields")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control characters and collapse whitespace in the feed's free-text columns."""
    return quality.clean_columns(
        _read_contact_feed(spark, data_dir).select("row_id", "name", "company", "notes")
    )


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate notes to the maximum stored length and return stripped and cleaned versions."""
    return _read_contact_feed(spark, data_dir).select(
        "row_id",
        text.strip(text.cut("notes"), text.WHITE_SPACE_OR_SEPARATOR).alias("stripped"),
        text.sanitize("notes").alias("cleaned"),
        (F.length(text.null_to_empty("notes")) > text.MAX_STORED_LENGTH).alias(
            "was_cut"
        ),
    )


def feed_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed identity values per source."""
    return quality.build_defect_report(_read_contact_feed(spark, data_dir))


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested profile columns into string columns."""
    return shaping.flatten(
        _select_nested_columns(_read_member_profiles(spark, data_dir))
    )


def stringify_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each nested profile column to a JSON string."""
    return shaping.serialize_nested_columns(
        _select_nested_columns(_read_member_profiles(spark, data_dir))
    )


def harmonize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize profile column names, cast values to strings and add an ingest timestamp."""
    harmonized = shaping.add_ingest_timestamp(
        shaping.standardize(_read_member_profiles(spark, data_dir), keep=["profile_id"])
    )
    contact_columns = ("email", "e_mail", "phone", "mobile")
    detail_columns = ("dob", "score", "visits", "opted_in", INGESTED_AT)
    return harmonized.select(
        "profile_id",
        "name",
        "first_name",
        "last_name",
        *contact_columns,
        *detail_columns,
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three flat person tables by column name."""
    combined = shaping.union_by_name(
        shaping.to_text(read_table(spark, data_dir, name)).withColumn(
            "source_table", F.lit(name)
        )
        for name in ("contact_feed", "staged_records", "master_records")
    )
    extra_columns = ("company", "city", "source_name", "loyalty_points")
    return combined.select("source_table", KEY, *PERSON_COLUMNS, *extra_columns)


def key_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized identity columns and canonical key of each feed row."""
    return shaping.key_records(_read_contact_feed(spark, data_dir)).select(
        "row_id", *KEY_COLUMNS, KEY
    )


def dedup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by key, keeping the earliest row and adding row and source counts."""
    keyed = shaping.key_records(_read_contact_feed(spark, data_dir))
    contacts = keyed.select(
        KEY, *KEY_COLUMNS, "row_id", "source_name", "company", "city"
    )
    # collect_set is bounded by the number of source systems, regardless of rows per key.
    n_sources = F.expr("bigint(size(collect_set(source_name))) AS n_sources")
    return dedup.deduplicate(contacts, order=["row_id"], totals=[n_sources])


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the identities shared by each pair of sources."""
    return profiling.compute_source_overlap(
        shaping.key_records(_read_contact_feed(spark, data_dir))
    )


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count after deduplication, per source and in total."""
    return profiling.estimate_distinct_identities(
        shaping.key_records(_read_contact_feed(spark, data_dir))
    )


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contact feed and the member profiles into one master dataset."""
    feeds = read_tables(spark, data_dir, "contact_feed", "member_profiles")
    consolidated = ingestion.consolidate_feeds(feeds, create_empty_store(spark)).counted
    return consolidated.select(
        *(f"record.{name}" for name in (KEY, *PERSON_COLUMNS, "company")), "n_rows"
    )


def consolidate_validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the contact feed, rejecting rows missing a name or email."""
    consolidated = ingestion.consolidate_validated(
        _read_contact_feed(spark, data_dir), create_empty_store(spark)
    ).counted
    return consolidated.select(
        *(f"record.{name}" for name in (KEY, *KEY_COLUMNS)), "n_rows"
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feed rows that are linked by shared emails or phone numbers."""
    return linking.cluster_rows(_read_contact_feed(spark, data_dir))


def merged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of linked feed rows into one golden record."""
    return ingestion.merge_identities(
        _read_contact_feed(spark, data_dir), create_empty_store(spark)
    )
