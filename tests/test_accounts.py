"""Tests for the state that the account and metering jobs write to the table store."""

import json
from collections import Counter

import pytest

from recordhub.functions.calls import Tariff
from recordhub.plans import accounts, metering
from recordhub.queries import accounts as account_queries
from recordhub.queries import master_sql, metering_sql
from recordhub.queries.workspace import create_seeded_store
from recordhub.sources.tables import read_table, read_tables
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    bag,
    to_dicts,
    run_sql,
    read_table_rows,
    write_tables,
)

TABLES = ("users", "api_keys", "credits", "usage_logs")


@pytest.fixture
def odd_dir(spark, tmp_path):
    return write_tables(tmp_path, **generate_edge_case_tables(seed=2))


@pytest.fixture
def store(spark, odd_dir):
    return create_seeded_store(spark, odd_dir, *TABLES)


def read_balances(store):
    return {
        row["user_id"]: row["credits_balance"]
        for row in to_dicts(store.read("credits"))
    }


def replay_sequentially(data_dir):
    credits = {
        row["user_id"]: row["credits_balance"]
        for row in read_table_rows(data_dir, "credits")
    }
    active_accounts = {
        user["email"]: user
        | ({"balance": credits[user["id"]]} if user["id"] in credits else {})
        for user in read_table_rows(data_dir, "users")
    }
    requests = {
        (r["ts"], r["request_id"]): r
        for r in read_table_rows(data_dir, "account_requests")
    }
    for _, request in sorted(requests.items()):
        email = request["user_email"]
        name = request["user_name"]
        amount = request["amount"]
        id_matches = [
            a
            for a in active_accounts.values()
            if a["id"] is not None and a["id"] == request["user_id"]
        ]
        match request["request_type"]:
            case "signup" if None not in (email, name, request["api_key_hash"]):
                if max(len(email), len(name)) <= 255:
                    account = {
                        "id": None,
                        "email": email,
                        "name": name,
                        "is_admin": False,
                    }
                    active_accounts.setdefault(email, account | {"balance": 100})
            case "topup" if email in active_accounts and amount is not None:
                active_accounts[email]["balance"] = (
                    active_accounts[email].get("balance") or 0
                ) + amount
            case "promote" if email in active_accounts:
                active_accounts[email]["is_admin"] = True
            case "set_balance" if (
                id_matches and amount is not None and "balance" in id_matches[0]
            ):
                id_matches[0]["balance"] = amount
            case "delete" if id_matches:
                del active_accounts[id_matches[0]["email"]]
    return [
        (e, a["name"], a["is_admin"], a["id"], a.get("balance"))
        for e, a in active_accounts.items()
    ]


def test_replay_matches_reference_on_sample_data(spark, data_dir):
    assert_rows(
        account_queries.replay_account_requests(spark, data_dir),
        replay_sequentially(data_dir),
    )


@pytest.mark.parametrize("seed", range(5))
def test_replay_matches_reference_on_edge_cases(spark, tmp_path, seed):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed))
    assert_rows(
        account_queries.replay_account_requests(spark, folder),
        replay_sequentially(folder),
    )


@pytest.mark.parametrize("job", [accounts.register_users, accounts.replay_requests])
def test_account_changes_are_atomic_across_tables(spark, odd_dir, store, job):
    def read_user_ids():
        columns = {"users": "id", "api_keys": "user_id", "credits": "user_id"}
        return [
            {row[column] for row in to_dicts(store.read(name))}
            for name, column in columns.items()
        ]

    ids_before = read_user_ids()
    version = store.version
    job(read_table(spark, odd_dir, "account_requests"), store)
    users, keys, credits = (
        after - before for after, before in zip(read_user_ids(), ids_before)
    )
    assert users == keys == credits - ids_before[0]
    assert min(users) > max(set.union(*ids_before) - {None})
    logged_user_ids = {row["user_id"] for row in to_dicts(store.read("usage_logs"))}
    assert (ids_before[0] - read_user_ids()[0]).isdisjoint(
        set.union(logged_user_ids, *read_user_ids())
    )
    assert max(bag(store.read("api_keys").select("id")).values()) == 1
    assert max(bag(store.read("users").select("email")).values()) == 1
    assert store.version == version + 1


@pytest.mark.parametrize(
    "job",
    [
        accounts.register_users,
        accounts.promote_admins,
        accounts.set_balances,
        accounts.delete_users,
    ],
)
def test_account_jobs_are_idempotent(spark, odd_dir, store, job):
    snapshots = [[bag(store.read(name)) for name in TABLES]]
    for _ in range(2):
        job(read_table(spark, odd_dir, "account_requests"), store)
        snapshots.append([bag(store.read(name)) for name in TABLES])
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_every_top_up_is_applied_or_rejected(spark, odd_dir, store):
    requests_df = read_table(spark, odd_dir, "account_requests")
    changes = to_dicts(accounts.top_up_credits(requests_df, store))
    rejected = bag(store.read("rejected_topups").select("status"))
    assert read_balances(store) == {
        row["user_id"]: row["credits_balance"] for row in changes
    }
    assert rejected.keys() == {("invalid_request",), ("unknown_user",)}
    applied_count = sum(row["n_topups"] for row in changes)
    assert (
        applied_count + rejected.total()
        == requests_df.filter("request_type = 'topup'").distinct().count()
    )


@pytest.mark.parametrize("serve", [metering.serve_searches, metering.serve_lookups])
def test_charges_reconcile_with_balances_and_usage_log(spark, odd_dir, store, serve):
    expected_balances = read_balances(store)
    initial_log = to_dicts(store.read("usage_logs"))
    tables = read_tables(spark, odd_dir, "api_requests", "master_records")
    charged_df = serve(*tables, store, Tariff(rate=3, max_limit=200)).filter(
        "credits_used > 0"
    )

    log = sorted(to_dicts(store.read("usage_logs")), key=lambda row: row["id"])
    assert log[: len(initial_log)] == initial_log and len(
        {row["id"] for row in log}
    ) == len(log)
    logged_charges = [
        (row["user_id"], row["credits_used"]) for row in log[len(initial_log) :]
    ]
    assert_rows(charged_df.select("user_id", "credits_used"), logged_charges)
    assert {3} <= {cost for _, cost in logged_charges} <= {3, 6}
    for user_id, cost in logged_charges:
        expected_balances[user_id] -= cost
    assert read_balances(store) == expected_balances


def test_served_requests_map_to_correct_result_pages(spark, odd_dir, store):
    metering.serve_searches(
        *read_tables(spark, odd_dir, "api_requests", "master_records"), store
    )
    expected_sql = f"""
        SELECT DISTINCT request_id, row_no, p.canonical_key, ingest_timestamp
        FROM api_requests r JOIN ({metering_sql.METERED_SEARCH}) USING (request_id)
        JOIN ({metering_sql.PRICE_REQUESTS}) USING (request_id)
        JOIN ({master_sql.SEARCH_RESULT_PAGES}) p
          ON p.name_like = coalesce(r.name_like, '') AND p.email_like = coalesce(r.email_like, '')
         AND p.page_limit = effective_limit AND p.page_offset = effective_offset
        WHERE status = 'ok'"""
    served_df = metering.read_served_records(store)
    page_rows_df = served_df.select(
        "request_id", "row_no", "record.canonical_key", "record.ingest_timestamp"
    )
    assert_rows(page_rows_df, run_sql(odd_dir, expected_sql))
    master_df = read_table(spark, odd_dir, "master_records")
    assert (
        bag(served_df.select("record.*").select(*master_df.columns)).keys()
        <= bag(master_df).keys()
    )


def test_settlement_writes_closing_balances_and_refused_requests(spark, odd_dir, store):
    expected_balances = read_balances(store)
    tables = read_tables(
        spark, odd_dir, "api_requests", "account_requests", "master_records"
    )
    logged = to_dicts(metering.settle_period(*tables, store))

    for entry in to_dicts(run_sql(odd_dir, metering_sql.CREDIT_LEDGER)):
        if entry["status"] == "ok":
            delta = entry["amount"] if entry["kind"] == "topup" else -entry["amount"]
            expected_balances[entry["user_id"]] = (
                expected_balances.get(entry["user_id"]) or 0
            ) + delta
    assert read_balances(store) == expected_balances
    processed_ids = Counter(
        (r["request_id"],) for r in logged + to_dicts(store.read("refused_requests"))
    )
    assert processed_ids == bag(
        run_sql(odd_dir, metering_sql.PRICE_REQUESTS).select(["request_id"])
    )
    assert all(None not in json.loads(row["query_params"]).values() for row in logged)


def test_incremental_runs_charge_only_new_requests_and_preserve_results(
    spark, odd_dir, store
):
    requests_df, master_df, topups_df = read_tables(
        spark, odd_dir, "api_requests", "master_records", "account_requests"
    )

    def serve_and_snapshot(condition, master_df):
        metering.serve_requests(
            requests_df.filter(condition), master_df, store, account_requests=topups_df
        )
        pages_df = metering.read_served_records(store).select(
            "request_id", "row_no", "record.name"
        )
        return [
            *map(
                bag, [store.read(metering.RESULTS), store.read("usage_logs"), pages_df]
            )
        ]

    first_run = serve_and_snapshot("request_id < 120", master_df)
    evolved_df = master_df.selectExpr("*", "'gold' AS tier")
    second_run = serve_and_snapshot("true", evolved_df)
    closing_balances = read_balances(store)
    assert all(
        Counter() < before < after for before, after in zip(first_run, second_run)
    )
    assert max(bag(row[:1] for row in second_run[0].elements()).values()) == 1
    assert bag(store.read(metering.PAGES).select("record.tier")).keys() == {
        (None,),
        ("gold",),
    }
    assert (
        serve_and_snapshot("true", evolved_df) == second_run
        and read_balances(store) == closing_balances
    )
    assert any("/_day=2025-" in path for path in store.read("usage_logs").inputFiles())
