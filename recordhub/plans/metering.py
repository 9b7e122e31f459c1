"""Serve batches of requests: authenticate, validate, charge, respond and log.

Pricing does not depend on the results, so the ledger is settled first and only paid requests query
the master table. Responses, updated balances and log rows are published in a single commit, so
users are never charged for a response that was not stored.

Runs are idempotent: each appends its outcomes to ``request_results`` and skips requests already
recorded there. Redelivered requests are not charged again, and earlier responses remain available.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.functions.calls import (
    FILTER_COLUMNS,
    LOOKUP,
    SEARCH,
    STANDARD_PRICING_PLAN,
    Tariff,
)
from recordhub.functions.identity import KEY, KEY_COLUMNS
from recordhub.operators import ledger, matching, paging, search
from recordhub.operators import requests as request_rules
from recordhub.operators.accounts import Accounts, resolve_topups, topup_entries
from recordhub.operators.joins import lookup_join
from recordhub.operators.ordering import number_rows
from recordhub.operators.requests import filter_by_endpoint
from recordhub.operators.shaping import union_by_name
from recordhub.plans.accounts import read_accounts, filter_new_requests
from recordhub.scratch import checkpoint, stage
from recordhub.sinks.store import TableStore

RESULTS = "request_results"
PAGES = "served_pages"
TOPUPS = "topup_results"

# On timestamp ties, top-ups are applied before charges.
LEDGER_ORDER = ("ts", "is_charge", "request_id")

_OUTCOME_COLUMNS = (
    "request_id",
    "endpoint",
    "user_id",
    "status",
    "credits_used",
    "balance_after",
)
_ANSWER_COLUMNS = (
    "total_records",
    "records_returned",
    "first_key",
    "last_key",
    "page_id",
)


@dataclass(frozen=True)
class _Settlement:
    """New ledger ``entries`` with their ``status`` and ``credits_used``, and all new ``topups``."""

    entries: DataFrame
    topups: DataFrame | None

    def paid(self, endpoint: str) -> DataFrame:
        return filter_by_endpoint(self.entries, endpoint).filter("status = 'ok'")

    @property
    def refused(self) -> DataFrame:
        return self.entries.filter("status != 'ok'")


def build_credit_ledger(
    requests: DataFrame,
    account_requests: DataFrame,
    accounts: Accounts,
    tariff: Tariff = STANDARD_PRICING_PLAN,
) -> DataFrame:
    """Return all charges and top-ups with ``status`` and ``balance_after``, without committing."""
    billing_inputs = requests.select(
        "request_id", "ts", "api_key", "endpoint", "page_limit", "page_offset"
    )
    charges = request_rules.charges(
        request_rules.authenticate_and_price(billing_inputs, accounts, tariff)
    )
    entries = charges.unionByName(
        topup_entries(resolve_topups(account_requests, accounts.users))
    )
    return ledger.settle(entries, accounts.credits, LEDGER_ORDER)


def serve_requests(
    requests: DataFrame,
    master: DataFrame,
    store: TableStore,
    tariff: Tariff = STANDARD_PRICING_PLAN,
    account_requests: DataFrame | None = None,
    endpoints: Sequence[str] = (SEARCH, LOOKUP),
    lookup_ties: Sequence[str] = (),
) -> DataFrame:
    """Serve searches and lookups, applying charges and top-ups to shared balances in time order.

    Lookups with no match are still charged and logged. Identical requests in a run share one page
    in ``served_pages``, keyed by the lowest request ID; ``read_served_records`` joins it back to
    each request. Returns the ``request_results`` for these endpoints, including earlier runs.
    """
    settlement = _settle(requests, endpoints, store, tariff, account_requests)
    responses = []
    if SEARCH in endpoints:
        responses.append(_answer_searches(settlement.paid(SEARCH), master))
    if LOOKUP in endpoints:
        responses.append(_answer_lookups(settlement.paid(LOOKUP), master, lookup_ties))
    served, pages = map(union_by_name, zip(*responses))
    _commit(store, settlement, checkpoint(served), {PAGES: pages})
    return filter_by_endpoint(store.read(RESULTS), *endpoints)


def serve_searches(
    requests: DataFrame,
    master: DataFrame,
    store: TableStore,
    tariff: Tariff = STANDARD_PRICING_PLAN,
) -> DataFrame:
    """Run ``serve_requests`` for searches only."""
    return serve_requests(requests, master, store, tariff, endpoints=[SEARCH])


def serve_lookups(
    requests: DataFrame,
    master: DataFrame,
    store: TableStore,
    tariff: Tariff = STANDARD_PRICING_PLAN,
) -> DataFrame:
    """Run ``serve_requests`` for lookups only, breaking timestamp ties by the identity columns."""
    return serve_requests(
        requests, master, store, tariff, endpoints=[LOOKUP], lookup_ties=KEY_COLUMNS
    )


def read_served_records(store: TableStore) -> DataFrame:
    """Return the records served for each request as (request_id, row_no, record)."""
    # Page size is bounded, so each page fits in one row that any number of requests can join to.
    pages = store.read(PAGES).groupBy("page_id")
    page_arrays = pages.agg(F.expr("collect_list(struct(row_no, record)) AS page"))
    responses = lookup_join(store.read(RESULTS), page_arrays, "page_id", "inner")
    return responses.selectExpr("request_id", "inline(page)")


def settle_period(
    requests: DataFrame,
    account_requests: DataFrame,
    master: DataFrame,
    store: TableStore,
    tariff: Tariff = STANDARD_PRICING_PLAN,
) -> DataFrame:
    """Bill requests like ``serve_requests``, but count matches without fetching the records.

    Unpaid calls are also appended to ``refused_requests``. Returns the new usage log rows, with
    their ``request_id``.
    """
    settlement = _settle(requests, (SEARCH, LOOKUP), store, tariff, account_requests)
    searches = request_rules.normalize_searches(settlement.paid(SEARCH))
    searches = lookup_join(
        searches, matching.count_matches(searches, master), FILTER_COLUMNS
    )
    lookups = settlement.paid(LOOKUP)
    matched_keys = lookup_join(
        master.select(KEY), lookups.select(KEY).distinct(), KEY, "left_semi"
    )
    lookups = _join_lookup_hits(lookups, matched_keys.distinct())

    served = checkpoint(searches.unionByName(lookups))
    refused = settlement.refused.select(
        "request_id", "ts", "endpoint", "user_id", "status"
    )
    return _commit(store, settlement, served, {"refused_requests": refused})


def _settle(
    requests: DataFrame,
    endpoints: Sequence[str],
    store: TableStore,
    tariff: Tariff,
    account_requests: DataFrame | None,
) -> _Settlement:
    accounts = read_accounts(store)
    priced_requests = request_rules.authenticate_and_price(
        filter_by_endpoint(requests, *endpoints), accounts, tariff
    )
    priced_requests = filter_new_requests(priced_requests, store, RESULTS)
    entries = priced_requests.filter("status = 'ok'").selectExpr(
        "* EXCEPT (status)", "true AS is_charge", "cost AS amount"
    )
    topups = None
    if account_requests is not None:
        topups = filter_new_requests(
            resolve_topups(account_requests, accounts.users), store, TOPUPS
        )
        entries = entries.unionByName(topup_entries(topups), allowMissingColumns=True)
    only_lookups = topups is None and SEARCH not in endpoints
    settle = ledger.settle_equal_charges if only_lookups else ledger.settle
    entries = (
        settle(entries, accounts.credits, LEDGER_ORDER)
        .unionByName(priced_requests.filter("status != 'ok'"), allowMissingColumns=True)
        .withColumn(
            "credits_used", F.expr("if(status = 'ok' AND is_charge, amount, 0)")
        )
    )
    return _Settlement(checkpoint(entries), topups)


def _answer_searches(
    paid_requests: DataFrame, master: DataFrame
) -> tuple[DataFrame, DataFrame]:
    paid_requests = request_rules.normalize_searches(paid_requests)
    page_id = F.min("request_id").alias("page_id")
    results = paging.run_searches(
        paid_requests, master, labels=[page_id], outer_columns=[KEY]
    )
    pages = results.rows.select("page_id", "row_no", "record")
    key_ranges = results.outer_rows.groupBy("page_id").agg(
        F.min(f"record.{KEY}").alias("first_key"),
        F.max(f"record.{KEY}").alias("last_key"),
    )
    responses = results.searches.join(key_ranges, "page_id", "left")
    return lookup_join(paid_requests, responses, paging.SEARCH_COLUMNS), pages


def _answer_lookups(
    paid_requests: DataFrame, master: DataFrame, tie_breakers: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    requested_keys = paid_requests.groupBy(KEY).agg(
        F.min("request_id").alias("page_id")
    )
    latest_records = search.get_latest_records(master, requested_keys, tie_breakers)
    records = latest_records.select(
        KEY, search.to_record_struct(search.get_page_sort_columns(master))
    )
    matches = checkpoint(records.join(requested_keys, KEY))
    hits = matches.selectExpr(
        KEY, f"{KEY} AS first_key", f"{KEY} AS last_key", "page_id"
    )
    return _join_lookup_hits(paid_requests, hits), matches.selectExpr(
        "page_id", "1 AS row_no", "record"
    )


def _join_lookup_hits(lookups: DataFrame, hits: DataFrame) -> DataFrame:
    return lookup_join(
        lookups, hits.selectExpr("*", "1L AS total_records"), KEY
    ).withColumns(
        {
            "status": F.expr("if(total_records = 1, 'ok', 'not_found')"),
            "total_records": F.expr("coalesce(total_records, 0)"),
        }
    )


def _page_size() -> Column:
    return F.expr(
        "least(greatest(total_records - effective_offset, 0), effective_limit)"
    )


def _query_params() -> Column:
    search_params = F.expr(
        "struct(effective_limit AS `limit`, effective_offset AS `offset`, "
        "nullif(name_like, '') AS name_like, nullif(email_like, '') AS email_like)"
    )
    json_options = {"ignoreNullFields": "true"}
    search_json = F.to_json(search_params, json_options)
    lookup_json = F.to_json(F.struct(F.col(KEY).alias("key")), json_options)
    return F.when(F.col("endpoint") == SEARCH, search_json).otherwise(lookup_json)


def _commit(
    store: TableStore,
    settlement: _Settlement,
    served: DataFrame,
    appends: dict[str, DataFrame],
) -> DataFrame:
    """Commit request results, updated balances and usage logs. Returns the new log rows."""
    served = served.withColumn("records_returned", _page_size())
    results = union_by_name([served, settlement.refused]).select(
        *_OUTCOME_COLUMNS, *(name for name in _ANSWER_COLUMNS if name in served.columns)
    )
    last_id = (
        store.read("usage_logs").agg(F.max("id")).first()[0]
        if "usage_logs" in store
        else 0
    )
    calls = served.select(
        "request_id",
        "user_id",
        "endpoint",
        _query_params().alias("query_params"),
        "records_returned",
        "credits_used",
        "response_time_ms",
        F.col("ts").alias("created_at"),
    )
    new_logs = number_rows(
        calls, ["created_at", "request_id"], "id", first=(last_id or 0) + 1
    )
    new_logs = new_logs.select("id", *calls.columns)
    appends = {**appends, RESULTS: results, "usage_logs": new_logs.drop("request_id")}
    if settlement.topups is not None:
        appends[TOPUPS] = settlement.topups
    store.commit(
        update={
            "credits": ledger.get_updated_credits(
                store.read("credits"), settlement.entries
            )
        },
        append=appends,
        by_day_of={"usage_logs": "created_at"},
    )
    return new_logs
