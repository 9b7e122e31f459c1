"""Streaming jobs that update accounts from incoming requests.

Each micro-batch is processed in ``request_id`` order, regardless of timestamps. Decisions and their
effects are committed atomically, so a processed request is never applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from recordhub.functions.calls import STANDARD_PRICING_PLAN, Tariff
from recordhub.operators import accounts, ledger
from recordhub.operators import requests as request_rules
from recordhub.operators.joins import lookup_join
from recordhub.plans.accounts import read_accounts, filter_new_requests
from recordhub.scratch import checkpoint
from recordhub.sinks.store import TableStore

ARRIVAL_ORDER = ("request_id",)


def meter_requests(
    requests: DataFrame, store: TableStore, tariff: Tariff = STANDARD_PRICING_PLAN
) -> DataStreamWriter:
    """Accept or reject each charge, append it to ``charges`` and update ``credits``.

    Balances are stored in the credits table rather than in per-user streaming state. This lets
    other jobs read them and spreads a high-volume user's settlement across many tasks, where a
    stateful operator would use one. Each micro-batch sorts and writes only its own users' balances.
    """

    def meter_batch(batch_df: DataFrame, batch_id: int) -> None:
        account_tables = read_accounts(store.refresh())
        keys_df = request_rules.filter_keys_in_batch(
            account_tables.api_keys, request_rules.hash_api_keys(batch_df)
        )
        priced_df = request_rules.authenticate_and_price(
            batch_df, account_tables._replace(api_keys=keys_df), tariff
        )
        new_charges_df = filter_new_requests(
            request_rules.charges(priced_df), store, "charges"
        )
        user_ids_df = new_charges_df.select("user_id").distinct()
        credits_df = checkpoint(
            lookup_join(account_tables.credits, user_ids_df, "user_id", "left_semi")
        )
        settled_df = checkpoint(
            ledger.settle(new_charges_df, credits_df, ARRIVAL_ORDER)
        )
        charge_results_df = settled_df.selectExpr(
            "request_id", "ts", "user_id", "amount AS cost", "status", "balance_after"
        )
        store.commit(
            update={"credits": ledger.get_updated_credits(credits_df, settled_df)},
            append={"charges": charge_results_df},
        )

    return requests.writeStream.foreachBatch(meter_batch)


def register_signups(requests: DataFrame, store: TableStore) -> DataStreamWriter:
    """Validate each signup, append the result to ``signups`` and create the accepted accounts."""

    def register_batch(batch_df: DataFrame, batch_id: int) -> None:
        account_tables = read_accounts(store.refresh())
        new_signups_df = filter_new_requests(batch_df.distinct(), store, "signups")
        decisions_df, new_accounts = accounts.process_signups(
            new_signups_df, account_tables, ARRIVAL_ORDER
        )
        store.commit(append={"signups": decisions_df, **new_accounts._asdict()})

    return accounts.filter_by_request_type(requests, "signup").writeStream.foreachBatch(
        register_batch
    )
