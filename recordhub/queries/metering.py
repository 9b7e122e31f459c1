"""Queries that attribute, price, bill and serve API gateway requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordhub.functions.identity import INGESTED_AT, KEY_COLUMNS
from recordhub.operators import requests
from recordhub.operators.accounts import ACCOUNT_TABLES, Accounts
from recordhub.operators.joins import lookup_join
from recordhub.plans import metering
from recordhub.queries.workspace import create_seeded_store
from recordhub.sources.tables import read_table, read_tables


def attribute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each request to a user, or report why attribution failed."""
    api_requests, api_keys, users = read_tables(
        spark, data_dir, "api_requests", "api_keys", "users"
    )
    attributed = requests.attribute(
        api_requests.select("request_id", "api_key"), api_keys, users
    )
    return attributed.select("request_id", "status", "key_id", "user_id", "email")


def price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective limit, offset and cost of each search and lookup."""
    priced = requests.price(read_table(spark, data_dir, "api_requests"))
    columns = ("request_id", "is_valid", "effective_limit", "effective_offset", "cost")
    return priced.select(*columns).distinct()


def credit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge and top-up with its status and resulting balance."""
    ledger = metering.build_credit_ledger(
        *read_tables(spark, data_dir, "api_requests", "account_requests"),
        Accounts(*read_tables(spark, data_dir, *ACCOUNT_TABLES)),
    )
    kind_expr = "if(is_charge, 'charge', 'topup') AS kind"
    return ledger.selectExpr(
        kind_expr, "request_id", "user_id", "amount", "status", "balance_after"
    )


def metered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve search requests and return each request's status and result page summary."""
    api_requests, master = read_tables(
        spark, data_dir, "api_requests", "master_records"
    )
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES)
    results = metering.serve_searches(api_requests, master, store)
    return results.drop("endpoint", "balance_after", "page_id")


def metered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve lookup requests and return each request's status and matched identity."""
    api_requests, master = read_tables(
        spark, data_dir, "api_requests", "master_records"
    )
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES)
    outcomes = metering.serve_lookups(api_requests, master, store)
    results = lookup_join(outcomes, store.read(metering.PAGES), "page_id")
    identity_columns = (f"record.{name}" for name in (*KEY_COLUMNS, INGESTED_AT))
    return results.select(
        "request_id", "user_id", "status", "credits_used", *identity_columns
    )


def serve_mixed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve searches, lookups and top-ups in time order and return each API request's outcome."""
    table_names = ("api_requests", "master_records", "account_requests")
    api_requests, master, account_requests = read_tables(spark, data_dir, *table_names)
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES, "usage_logs")
    results = metering.serve_requests(
        api_requests, master, store, account_requests=account_requests
    )
    return results.drop("page_id")


def settle_and_log_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the period's API requests and top-ups and return the new usage log rows."""
    tables = read_tables(
        spark, data_dir, "api_requests", "account_requests", "master_records"
    )
    store = create_seeded_store(spark, data_dir, *ACCOUNT_TABLES, "usage_logs")
    return metering.settle_period(*tables, store).drop("id")
