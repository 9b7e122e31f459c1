"""Account maintenance: each job applies a table of requests to the account store in one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators import account_replay, accounts
from recordhub.operators.accounts import ACCOUNT_TABLES, Accounts
from recordhub.operators.joins import filter_new_rows
from recordhub.scratch import checkpoint
from recordhub.sinks.store import TableStore

USER_OWNED_TABLES = ("api_keys", "credits", "usage_logs")


def read_accounts(store: TableStore) -> Accounts:
    return Accounts(*map(store.read, ACCOUNT_TABLES))


def filter_new_requests(
    batch: DataFrame, store: TableStore, table_name: str
) -> DataFrame:
    """Return the batch's distinct requests that are not yet recorded in ``table_name``."""
    batch = checkpoint(batch)
    if table_name not in store:
        return batch
    # IDs increase over time, so this range filter lets the scan skip nearly all the table's files.
    id_range = batch.select(F.min("request_id"), F.max("request_id")).first()
    existing = store.read(table_name).filter(F.col("request_id").between(*id_range))
    return checkpoint(filter_new_rows(batch, existing, "request_id"))


def register_users(requests: DataFrame, store: TableStore) -> DataFrame:
    """Create accounts for accepted signups in all three tables. Returns every signup decision."""
    decisions, new_accounts = accounts.process_signups(requests, read_accounts(store))
    store.commit(append=new_accounts._asdict())
    return decisions


def top_up_credits(requests: DataFrame, store: TableStore) -> DataFrame:
    """Apply valid top-ups and append the rest to ``rejected_topups``. Returns balance changes."""
    credits = store.read("credits")
    resolved_topups = checkpoint(accounts.resolve_topups(requests, store.read("users")))
    changes = checkpoint(accounts.apply_topups(credits, resolved_topups))
    store.commit(
        replace={"credits": changes.select(*credits.columns)},
        append={"rejected_topups": resolved_topups.filter("status != 'ok'")},
    )
    return changes


def promote_admins(requests: DataFrame, store: TableStore) -> DataFrame:
    """Promote users by email and log non-matches to ``unmatched_promotions``. Returns the users."""
    users, unmatched = accounts.promote(store.read("users"), requests)
    users = checkpoint(users)
    store.commit(
        replace={"users": users.drop("promoted")},
        append={"unmatched_promotions": unmatched},
    )
    return users


def set_balances(requests: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite balances with each user's latest change. Returns the old and new balances."""
    credits = store.read("credits")
    changes = checkpoint(accounts.set_balances(credits, requests))
    store.commit(replace={"credits": changes.select(*credits.columns)})
    return changes


def delete_users(requests: DataFrame, store: TableStore) -> None:
    """Delete users, cascading to their API keys, credits and usage logs."""
    child_tables = {
        name: store.read(name) for name in USER_OWNED_TABLES if name in store
    }
    store.commit(
        replace=accounts.delete_users(store.read("users"), child_tables, requests)
    )


def replay_requests(requests: DataFrame, store: TableStore) -> None:
    """Apply account requests of all types in timestamp order."""
    initial_accounts = read_accounts(store)
    tables = account_replay.replay(requests, initial_accounts)._asdict()
    if "usage_logs" in store:
        logs = {"usage_logs": store.read("usage_logs")}
        tables["usage_logs"] = accounts.delete_users(
            initial_accounts.users, logs, requests
        )["usage_logs"]
    store.commit(replace=tables)
