"""Authenticate, validate and price API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.functions.calls import (
    DEFAULT_LIMIT,
    LOOKUP,
    SEARCH,
    STANDARD_PRICING_PLAN,
    Tariff,
    key_hash,
)
from recordhub.operators.accounts import Accounts
from recordhub.operators.dedup import first_per_key
from recordhub.operators.joins import distinct_lookup_join, lookup_join


def filter_by_endpoint(requests: DataFrame, *endpoints: str) -> DataFrame:
    return requests.filter(F.col("endpoint").isin(*endpoints))


def hash_api_keys(requests: DataFrame) -> DataFrame:
    """Replace the plaintext ``api_key`` with ``key_hash`` so secrets are not shuffled or stored."""
    return requests.withColumn("key_hash", key_hash("api_key")).drop("api_key")


def get_key_owners(api_keys: DataFrame, users: DataFrame) -> DataFrame:
    """Return (key_hash, key_id, user_id, email) for API keys whose user still exists.

    Hashes are not guaranteed to be unique across signups. Duplicates resolve to the oldest key.
    """
    keys = api_keys.selectExpr("api_key AS key_hash", "id AS key_id", "user_id")
    keys_with_owners = lookup_join(
        keys, users.selectExpr("id AS user_id", "email"), "user_id", "inner"
    )
    return first_per_key(keys_with_owners, ["key_hash"], order=["key_id"])


def filter_keys_in_batch(api_keys: DataFrame, hashed_requests: DataFrame) -> DataFrame:
    """Return the API keys used by a small batch from ``hash_api_keys``.

    The ``api_keys`` table is scanned but not shuffled.
    """
    batch_hashes = hashed_requests.select("key_hash").distinct()
    return api_keys.join(batch_hashes, F.expr("api_key = key_hash"), "left_semi")


def attribute(requests: DataFrame, api_keys: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate requests and add the API key's owner and an authentication ``status``.

    The status is ``ok``, ``missing_key`` or ``invalid_key``; the owner is null unless it is ``ok``.
    """
    status = F.expr(
        "CASE WHEN key_hash IS NULL THEN 'missing_key' WHEN user_id IS NULL THEN 'invalid_key' "
        "ELSE 'ok' END"
    )
    owners = get_key_owners(api_keys, users)
    requests_with_owners = distinct_lookup_join(
        hash_api_keys(requests), owners, "key_hash", "request_id"
    )
    return requests_with_owners.withColumn("status", status).drop("key_hash")


def price(
    requests: DataFrame, pricing_plan: Tariff = STANDARD_PRICING_PLAN
) -> DataFrame:
    """Return searches and lookups with ``is_valid``, effective limit and offset, and ``cost``.

    Lookups are always valid and priced as one record. For invalid searches, the effective limit,
    effective offset and cost are null.
    """
    is_search = F.col("endpoint") == SEARCH
    limit = F.when(is_search, F.coalesce("page_limit", F.lit(DEFAULT_LIMIT))).otherwise(
        1
    )
    offset = F.when(is_search, F.coalesce("page_offset", F.lit(0))).otherwise(0)
    is_valid = (limit >= 1) & (offset >= 0)
    return filter_by_endpoint(requests, SEARCH, LOOKUP).withColumns(
        {
            "is_valid": is_valid,
            "effective_limit": F.when(is_valid, pricing_plan.clamp(limit)),
            "effective_offset": F.when(is_valid, offset),
            "cost": F.when(is_valid, pricing_plan.cost(limit)),
        }
    )


def normalize_searches(priced_requests: DataFrame) -> DataFrame:
    """Filter priced requests to valid searches, filling in defaults and clamping page limits."""
    return (
        filter_by_endpoint(priced_requests, SEARCH)
        .filter("is_valid")
        .fillna("", ["name_like", "email_like"])
        .withColumns(
            {
                "page_limit": F.col("effective_limit"),
                "page_offset": F.col("effective_offset"),
            }
        )
    )


def authenticate_and_price(
    requests: DataFrame,
    accounts: Accounts,
    pricing_plan: Tariff = STANDARD_PRICING_PLAN,
) -> DataFrame:
    """Authenticate and price each distinct search and lookup. Status ``ok`` means billable."""
    attributed = attribute(
        filter_by_endpoint(requests, SEARCH, LOOKUP), accounts.api_keys, accounts.users
    )
    status = F.expr("if(status = 'ok' AND NOT is_valid, 'invalid_request', status)")
    return price(attributed.drop("key_id", "email"), pricing_plan).withColumn(
        "status", status
    )


def charges(priced_requests: DataFrame) -> DataFrame:
    """Convert billable requests to ledger entries."""
    return priced_requests.filter("status = 'ok'").selectExpr(
        "request_id", "ts", "user_id", "true AS is_charge", "cost AS amount"
    )
