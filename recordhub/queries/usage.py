"""Reports on the usage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordhub.operators import usage
from recordhub.sources.tables import read_table, read_tables


def _read_usage_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_logs")


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, records, credits and mean latency per user, endpoint and day."""
    return usage.daily_summary(_read_usage_logs(spark, data_dir))


def recent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent calls with each user's email."""
    return usage.get_recent_calls(*read_tables(spark, data_dir, "usage_logs", "users"))


def billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that were billed incorrectly or cannot be priced."""
    return usage.audit_billing(_read_usage_logs(spark, data_dir))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms for each search filter."""
    return usage.top_search_terms(_read_usage_logs(spark, data_dir))


def record_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup count, distinct users and first and last lookup times per person record."""
    return usage.audit_record_access(
        *read_tables(spark, data_dir, "usage_logs", "master_records")
    )


def rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who would have exceeded a rate limit of ten calls per rolling minute."""
    return usage.find_rate_limit_breaches(_read_usage_logs(spark, data_dir))


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's calls with a 30-minute inactivity timeout."""
    return usage.sessionize(_read_usage_logs(spark, data_dir))


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity and credit usage of each monthly signup cohort."""
    return usage.signup_cohorts(*read_tables(spark, data_dir, "users", "usage_logs"))


def credit_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each active user's credit balance will last."""
    return usage.credit_runway(
        *read_tables(spark, data_dir, "users", "credits", "usage_logs")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail latency per endpoint and day."""
    return usage.latency_percentiles(_read_usage_logs(spark, data_dir))


def frequent_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record keys that account for at least 0.5% of all lookups."""
    return usage.frequent_lookup_keys(_read_usage_logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling daily, weekly and monthly active user counts for each day."""
    return usage.rolling_active_users(_read_usage_logs(spark, data_dir))
