"""Account maintenance and audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordhub.operators import accounts
from recordhub.operators.accounts import ACCOUNT_TABLES, Accounts
from recordhub.operators.shaping import union_by_name
from recordhub.plans import accounts as jobs
from recordhub.queries.workspace import create_seeded_store
from recordhub.sources.tables import read_table, read_tables


def _read_account_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_requests")


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process signups and return the outcome of each."""
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES)
    decisions = jobs.register_users(_read_account_requests(spark, data_dir), store)
    balance = f"if(status = 'ok', {accounts.OPENING_CREDITS}L, NULL) AS credits_balance"
    return decisions.selectExpr("*", balance)


def topup_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply top-ups and return each new balance with the amount added."""
    store = create_seeded_store(spark, data_dir, "users", "credits")
    return jobs.top_up_credits(_read_account_requests(spark, data_dir), store).drop(
        "updated_at"
    )


def promote_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply admin promotions and return the updated users table."""
    return jobs.promote_admins(
        _read_account_requests(spark, data_dir),
        create_seeded_store(spark, data_dir, "users"),
    )


def set_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each user's latest balance change and return the old and new balances."""
    changes = jobs.set_balances(
        _read_account_requests(spark, data_dir),
        create_seeded_store(spark, data_dir, "credits"),
    )
    return changes.select("user_id", "old_balance", "credits_balance", "request_id")


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cascading user deletes and return the remaining rows of the four tables."""
    id_columns = {
        "users": ("id", "id"),
        "api_keys": ("id", "user_id"),
        "credits": ("user_id", "user_id"),
        "usage_logs": ("id", "user_id"),
    }
    store = create_seeded_store(spark, data_dir, *id_columns)
    jobs.delete_users(_read_account_requests(spark, data_dir), store)
    return union_by_name(
        store.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{row_id_column} AS row_id",
            f"{user_id_column} AS user_id",
        )
        for name, (row_id_column, user_id_column) in id_columns.items()
    )


def replay_account_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all account requests in timestamp order and return the resulting accounts."""
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES)
    original_ids = store.read("users").selectExpr("id", "id AS old_user_id")
    jobs.replay_requests(_read_account_requests(spark, data_dir), store)
    return (
        store.read("users")
        .join(original_ids, "id", "left")
        .join(store.read("credits").withColumnRenamed("user_id", "id"), "id", "left")
        .select("email", "name", "is_admin", "old_user_id", "credits_balance")
    )


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's email and balance."""
    return accounts.balance_report(*read_tables(spark, data_dir, "users", "credits"))


def keys_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested API key records."""
    return accounts.keys_for_users(
        read_table(spark, data_dir, "api_keys"), _read_account_requests(spark, data_dir)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and signups that violate the account schema's relational constraints."""
    return accounts.audit_constraints(
        Accounts(*read_tables(spark, data_dir, *ACCOUNT_TABLES)),
        read_table(spark, data_dir, "usage_logs"),
        _read_account_requests(spark, data_dir),
    )
