"""Apply batches of account requests to the users, API keys and credits tables.

Requests are aggregated to one row per user before being joined to an account table, which avoids
join skew from users with many requests. Duplicate deliveries of a request are applied only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators.dedup import first_per_key
from recordhub.operators.joins import lookup_join
from recordhub.operators.ordering import number_rows

# Initial credit balance, maximum name or email length, and expected API key hash length.
OPENING_CREDITS = 100
MAX_TEXT_LENGTH = 255
KEY_HASH_LENGTH = 64

TIME_ORDER = ("ts", "request_id")

IS_VALID_SIGNUP = (
    f"(length(user_name) <= {MAX_TEXT_LENGTH} AND length(user_email) <= {MAX_TEXT_LENGTH} "
    "AND api_key_hash IS NOT NULL) IS TRUE"
)


class Accounts(NamedTuple):
    """The three tables that store account state."""

    users: DataFrame
    api_keys: DataFrame
    credits: DataFrame


ACCOUNT_TABLES = Accounts._fields


def filter_by_request_type(requests: DataFrame, *request_types: str) -> DataFrame:
    return requests.filter(F.col("request_type").isin(*request_types))


def signups(requests: DataFrame) -> DataFrame:
    columns = ("request_id", "ts", "user_name", "user_email", "api_key_hash")
    return filter_by_request_type(requests, "signup").select(*columns)


def process_signups(
    requests: DataFrame, accounts: Accounts, order_by: Sequence[str] = TIME_ORDER
) -> tuple[DataFrame, Accounts]:
    """Validate signups and accept the first valid one per unused email, sorted by ``order_by``.

    Returns the results (request_id, user_email, status, user_id) and the account rows to insert.
    """
    signup_requests = signups(requests)
    existing_emails = accounts.users.selectExpr("email AS user_email")
    first_signups = first_per_key(
        signup_requests.filter(IS_VALID_SIGNUP), ["user_email"], order_by
    )
    accepted_signups = assign_ids(
        first_signups.join(existing_emails, "user_email", "left_anti"),
        accounts,
        order_by,
    )
    results = (
        signup_requests.selectExpr(
            "request_id", "user_email", f"{IS_VALID_SIGNUP} AS is_valid"
        )
        .distinct()
        .join(accepted_signups.select("request_id", "user_id"), "request_id", "left")
        .selectExpr(
            "request_id",
            "user_email",
            "CASE WHEN NOT is_valid THEN 'invalid_request' WHEN user_id IS NULL "
            "THEN 'duplicate_email' ELSE 'ok' END AS status",
            "user_id",
        )
    )
    return results, new_account_rows(accepted_signups)


def assign_ids(
    accepted_signups: DataFrame, accounts: Accounts, order_by: Sequence[str]
) -> DataFrame:
    """Assign a sequential ``user_id`` and ``key_id`` to accepted signups, sorted by ``order_by``.

    User IDs start above the maximum across all three tables, so new users cannot inherit a deleted
    user's orphaned keys or credits.
    """
    existing_ids = (
        accounts.users.selectExpr("id AS user_id", "0L AS key_id")
        .union(accounts.api_keys.select("user_id", "id"))
        .union(accounts.credits.selectExpr("user_id", "0L"))
    )
    max_user_id, max_key_id = existing_ids.agg(
        F.max("user_id"), F.max("key_id")
    ).first()
    numbered = number_rows(accepted_signups, order_by, "_n", first=1)
    id_columns = {
        "user_id": F.col("_n") + (max_user_id or 0),
        "key_id": F.col("_n") + (max_key_id or 0),
    }
    return numbered.withColumns(id_columns).drop("_n")


def new_account_rows(accepted_signups: DataFrame) -> Accounts:
    return Accounts(
        accepted_signups.selectExpr(
            "user_id AS id",
            "user_name AS name",
            "user_email AS email",
            "false AS is_admin",
            "ts AS created_at",
        ),
        accepted_signups.selectExpr(
            "key_id AS id", "user_id", "api_key_hash AS api_key", "ts AS created_at"
        ),
        accepted_signups.selectExpr(
            "user_id", f"{OPENING_CREDITS}L AS credits_balance", "ts AS updated_at"
        ),
    )


def resolve_topups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return top-ups with their ``user_id`` and ``status``: ok, invalid_request or unknown_user."""
    topups = filter_by_request_type(requests, "topup").select(
        "request_id", "ts", "user_email", "amount"
    )
    user_lookup = users.selectExpr("email AS user_email", "id AS user_id")
    return lookup_join(topups.distinct(), user_lookup, "user_email").selectExpr(
        *topups.columns,
        "user_id",
        "CASE WHEN user_email IS NULL OR amount IS NULL THEN 'invalid_request' "
        "WHEN user_id IS NULL THEN 'unknown_user' ELSE 'ok' END AS status",
    )


def topup_entries(resolved_topups: DataFrame) -> DataFrame:
    """Convert the valid top-ups from ``resolve_topups`` to ledger entries."""
    valid_topups = resolved_topups.filter("status = 'ok'")
    return valid_topups.selectExpr(
        "request_id", "ts", "user_id", "false AS is_charge", "amount"
    )


def apply_topups(credits: DataFrame, resolved_topups: DataFrame) -> DataFrame:
    """Upsert top-ups into the credits table, adding ``n_topups``, ``added`` and ``row_created``."""
    topup_totals = (
        resolved_topups.filter("status = 'ok'")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(amount) AS added"),
            F.expr("max(ts) AS ts"),
        )
    )
    existing = credits.withColumn("existed", F.lit(True))
    return existing.join(topup_totals, "user_id", "full").selectExpr(
        "user_id",
        "coalesce(credits_balance + added, credits_balance, added) AS credits_balance",
        "coalesce(ts, updated_at) AS updated_at",
        "coalesce(n, 0) AS n_topups",
        "coalesce(added, 0) AS added",
        "existed IS NULL AS row_created",
    )


def promote(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply admin promotions and return the users (with ``promoted``) and unmatched requests."""
    promotions = filter_by_request_type(requests, "promote").select(
        "request_id", "ts", "user_email"
    )
    requested_emails = promotions.selectExpr(
        "user_email AS email", "true AS named"
    ).distinct()
    updated = users.join(requested_emails, "email", "left").select(
        *users.columns, "named"
    )
    changes = {
        "is_admin": F.expr("is_admin OR named IS NOT NULL"),
        "promoted": F.expr("NOT is_admin AND named IS NOT NULL"),
    }
    existing_emails = users.selectExpr("email AS user_email")
    unmatched = lookup_join(
        promotions, existing_emails, "user_email", "left_anti"
    ).select(*promotions.columns)
    return updated.withColumns(changes).drop("named"), unmatched.distinct()


def set_balances(credits: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply each user's latest balance overwrite, adding ``old_balance`` and ``request_id``.

    Requests for users without a credit row are ignored.
    """
    latest_changes = (
        filter_by_request_type(requests, "set_balance")
        .filter("amount IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("max(struct(ts, request_id, amount)) AS change"))
    )
    return credits.join(latest_changes, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(change.amount, credits_balance) AS credits_balance",
        "coalesce(change.ts, updated_at) AS updated_at",
        "credits_balance AS old_balance",
        "change.request_id",
    )


def delete_users(
    users: DataFrame, dependent_tables: Mapping[str, DataFrame], requests: DataFrame
) -> dict[str, DataFrame]:
    """Delete the requested users, cascade to dependent tables, and return the tables by name."""
    requested_ids = (
        filter_by_request_type(requests, "delete")
        .selectExpr("user_id AS id")
        .distinct()
    )
    deleted_ids = requested_ids.join(users, "id", "left_semi").selectExpr(
        "id AS user_id"
    )
    return {
        "users": users.join(requested_ids, "id", "left_anti").select(*users.columns),
        **{
            name: lookup_join(table, deleted_ids, "user_id", "left_anti").select(
                *table.columns
            )
            for name, table in dependent_tables.items()
        },
    }


def keys_for_users(api_keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the API key records for users referenced by ``list_keys`` requests."""
    requested_ids = (
        filter_by_request_type(requests, "list_keys").select("user_id").distinct()
    )
    return lookup_join(api_keys, requested_ids, "user_id", "left_semi").select(
        *api_keys.columns
    )


def balance_report(users: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each user's stored balance and available credits."""
    balances = credits.selectExpr("user_id AS id", "credits_balance", "true AS has_row")
    return users.join(balances, "id", "left").selectExpr(
        "id AS user_id",
        "email",
        "credits_balance",
        "has_row IS NOT NULL AS has_credit_row",
        "coalesce(credits_balance, 0) AS available_credits",
    )


def audit_constraints(
    accounts: Accounts, usage_logs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row (table_name, row_id, rule_name) per relational constraint violation."""
    user_ids = accounts.users.selectExpr("id AS user_id")

    def find_orphaned_rows(
        table_name: str, table: DataFrame, id_column: str
    ) -> DataFrame:
        with_user_id = table.filter("user_id IS NOT NULL")
        return lookup_join(with_user_id, user_ids, "user_id", "left_anti").selectExpr(
            f"'{table_name}' AS table_name",
            f"{id_column} AS row_id",
            "'unknown_user' AS rule_name",
        )

    return (
        _audit_signups(accounts, requests)
        .union(find_orphaned_rows("api_keys", accounts.api_keys, "id"))
        .union(find_orphaned_rows("credits", accounts.credits, "user_id"))
        .union(find_orphaned_rows("usage_logs", usage_logs, "id"))
    )


def _audit_signups(accounts: Accounts, requests: DataFrame) -> DataFrame:
    rules = {
        "id_repeated": "count > 1",
        "name_null": "user_name IS NULL",
        "email_null": "user_email IS NULL",
        "key_null": "api_key_hash IS NULL",
        "name_too_long": f"length(user_name) > {MAX_TEXT_LENGTH}",
        "email_too_long": f"length(user_email) > {MAX_TEXT_LENGTH}",
        "key_length": f"length(api_key_hash) != {KEY_HASH_LENGTH}",
        "email_taken": "user_email_shared",
        "key_taken": "api_key_hash_shared",
    }
    signup_requests = signups(requests)
    audited = deduplicated = signup_requests.groupBy(*signup_requests.columns).count()
    existing_values = {
        "user_email": accounts.users.select("email"),
        "api_key_hash": accounts.api_keys.select("api_key"),
    }
    for column, existing in existing_values.items():
        value_counts = (
            deduplicated.select(column).union(existing).groupBy(column).count()
        )
        duplicates = value_counts.filter("count > 1").selectExpr(
            column, f"true AS {column}_shared"
        )
        audited = lookup_join(audited, duplicates, column)
    violations_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return audited.selectExpr(
        "'account_requests' AS table_name",
        "request_id AS row_id",
        f"explode(array_compact(array({violations_sql}))) AS rule_name",
    )
