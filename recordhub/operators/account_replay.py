"""Compute the final account state after applying all request types in chronological order.

Requests are not processed sequentially. A request's ``user_id`` can only refer to an existing user,
so each email has at most two accounts: the existing one, until its first deletion, and the one
created by the next valid signup. A balance is the last overwrite plus any later top-ups. This only
takes min, max and sum aggregations, which Spark pre-aggregates even for heavily skewed accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators.accounts import (
    IS_VALID_SIGNUP,
    OPENING_CREDITS,
    TIME_ORDER,
    Accounts,
    assign_ids,
    new_account_rows,
    filter_by_request_type,
    signups,
)
from recordhub.operators.dedup import first_per_key
from recordhub.operators.joins import lookup_join
from recordhub.scratch import checkpoint

_EVENT_ORDER_KEY = "struct(ts, request_id)"


def replay(requests: DataFrame, accounts: Accounts) -> Accounts:
    """Apply all signups, top-ups, promotions, balance changes and deletions to the accounts."""
    existing_users = checkpoint(_summarize_existing_users(requests, accounts))
    accepted_signups = _find_accepted_signups(requests, accounts, existing_users)
    new_users = accepted_signups.selectExpr(
        "user_id",
        "user_name AS name",
        "user_email",
        "false AS is_admin",
        "ts AS created_at",
        "true AS has_row",
        f"{OPENING_CREDITS}L AS credits_balance",
        "ts AS updated_at",
        f"{_EVENT_ORDER_KEY} AS opened_at",
    )
    retained_users = existing_users.filter("deleted_at IS NULL")
    active_users = checkpoint(
        _apply_account_updates(
            requests, retained_users.unionByName(new_users, allowMissingColumns=True)
        )
    )

    deleted_ids = existing_users.filter("deleted_at IS NOT NULL").select("user_id")
    retained_keys = lookup_join(accounts.api_keys, deleted_ids, "user_id", "left_anti")
    orphaned_credits = accounts.credits.join(existing_users, "user_id", "left_anti")
    return Accounts(
        active_users.selectExpr(
            "user_id AS id", "name", "user_email AS email", "is_admin", "created_at"
        ),
        new_account_rows(accepted_signups).api_keys.unionByName(retained_keys),
        active_users.filter("has_row")
        .select(*accounts.credits.columns)
        .unionByName(orphaned_credits),
    )


def _summarize_existing_users(requests: DataFrame, accounts: Accounts) -> DataFrame:
    """Return each existing user with their credits, first deletion and last balance overwrite."""
    overwrite_sql = f"struct({_EVENT_ORDER_KEY} AS at, amount)"
    changes_by_user = (
        filter_by_request_type(requests, "delete", "set_balance")
        .filter("request_type = 'delete' OR amount IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr(
                f"min({_EVENT_ORDER_KEY}) FILTER (WHERE request_type = 'delete') AS deleted_at"
            ),
            F.expr(
                f"max({overwrite_sql}) FILTER (WHERE request_type = 'set_balance') AS last_set"
            ),
        )
    )
    return (
        accounts.users.withColumnsRenamed({"id": "user_id", "email": "user_email"})
        .join(accounts.credits.withColumn("has_row", F.lit(True)), "user_id", "left")
        .join(changes_by_user, "user_id", "left")
    )


def _find_accepted_signups(
    requests: DataFrame, accounts: Accounts, existing_users: DataFrame
) -> DataFrame:
    """Return the first valid signup per email submitted while that email was not in use."""
    existing_emails = existing_users.selectExpr(
        "user_email", "true AS was_held", "deleted_at"
    )
    valid_signups = signups(requests).filter(IS_VALID_SIGNUP)
    eligible_signups = lookup_join(valid_signups, existing_emails, "user_email").filter(
        f"was_held IS NULL OR {_EVENT_ORDER_KEY} > deleted_at"
    )
    first_signups = first_per_key(
        eligible_signups.select(*valid_signups.columns), ["user_email"], TIME_ORDER
    )
    return assign_ids(first_signups, accounts, TIME_ORDER)


def _apply_account_updates(requests: DataFrame, active_users: DataFrame) -> DataFrame:
    """Apply each active account's top-ups, promotions and last balance overwrite."""
    events = filter_by_request_type(requests, "topup", "promote").selectExpr(
        "user_email",
        f"{_EVENT_ORDER_KEY} AS at",
        "request_type = 'promote' AS promotes",
        "if(request_type = 'topup', amount, NULL) AS amount",
    )
    cutoffs = active_users.selectExpr(
        "user_email", "user_id", "opened_at", "last_set.at AS set_at"
    )
    updates_by_user = (
        lookup_join(events.distinct(), cutoffs, "user_email", "inner")
        .filter("opened_at IS NULL OR at > opened_at")
        .groupBy("user_id")
        .agg(
            F.expr("any(promotes) AS promoted"),
            F.expr("min(at) FILTER (WHERE amount IS NOT NULL) AS first_topup"),
            F.expr("max(at.ts) FILTER (WHERE amount IS NOT NULL) AS last_topup_ts"),
            F.expr("sum(amount) AS added"),
            F.expr("sum(amount) FILTER (WHERE at > set_at) AS added_after_set"),
        )
    )
    # Overwrites require a credit row. If none existed at the last overwrite, none existed earlier.
    applied_overwrite = F.expr(
        "if(has_row OR first_topup < last_set.at, last_set, NULL)"
    )
    balance_sql = (
        "coalesce(applied_set.amount + coalesce(added_after_set, 0), "
        "credits_balance + added, credits_balance, added)"
    )
    return (
        active_users.join(updates_by_user, "user_id", "left")
        .withColumn("applied_set", applied_overwrite)
        .withColumns(
            {
                "is_admin": F.expr("is_admin OR promoted IS TRUE"),
                "has_row": F.expr("has_row IS TRUE OR added IS NOT NULL"),
                "credits_balance": F.expr(balance_sql),
                "updated_at": F.expr(
                    "coalesce(greatest(applied_set.at.ts, last_topup_ts), updated_at)"
                ),
            }
        )
        .select(*active_users.columns)
    )
