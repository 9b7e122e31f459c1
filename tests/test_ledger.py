import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from recordhub.operators import ledger, ordering
from tests.support import LARGE_DATA_CONF, assert_rows, bag, create_df, settings

ENTRY_SCHEMA = "user_id BIGINT, place BIGINT, is_charge BOOLEAN, amount BIGINT"
CREDIT_SCHEMA = "user_id BIGINT, credits_balance BIGINT"

# Scenario name -> (opening balance, charge amounts, top-up amounts, top-up probability).
HIGH_VOLUME_USER_CASES = {
    "starved": (50, [1, 2, 3, 10], [5, 25, -4], 0.05),
    "solvent": (10**12, [1, 10], [100], 0.3),
    "always_the_same_charge": (9_007, [10], [3], 0.01),
    "in_and_out_of_debt": (-20, [1, 7, 10], [-300, 310, -15, 40], 0.2),
    "paying_off_a_debt": (-3_000, [2, 5], [6], 0.5),
    "deep_in_debt": (-(10**8), [1], [5], 0.5),
    "long_without_a_balance": (None, [1, 4], [900], 0.001),
    "high_rate": (400_123, [500, 1_500, 5_000], [777, -90], 0.3),
    "only_top_ups": (None, [1], [-1, 2], 1.0),
}


def apply_entries_sequentially(entries, balances):
    balances = dict(balances)
    for user_id, position, is_charge, amount in sorted(entries):
        balance, status = balances.get(user_id), "ok"
        if not is_charge:
            balance = (balance or 0) + amount
        elif balance is None:
            status = "no_credit_row"
        elif balance < amount:
            status = "insufficient_credits"
        else:
            balance -= amount
        balances[user_id] = balance
        yield user_id, position, is_charge, amount, status, balance


def test_rejected_charge_does_not_block_later_smaller_charges(spark):
    entries_df = create_df(
        spark,
        [(1, n, True, cost) for n, cost in enumerate([60, 60, 30, 10])],
        ENTRY_SCHEMA,
    )
    settled_df = ledger.settle(
        entries_df, create_df(spark, [(1, 100)], CREDIT_SCHEMA), ["place"]
    )
    expected = [("ok", 40), ("insufficient_credits", 40), ("ok", 10), ("ok", 0)]
    assert [
        tuple(row[-2:]) for row in settled_df.orderBy("place").collect()
    ] == expected


@pytest.mark.parametrize("kind", HIGH_VOLUME_USER_CASES)
def test_settlement_is_exact_for_users_spanning_partitions(spark, kind):
    opening_balance, charges, topups, topup_probability = HIGH_VOLUME_USER_CASES[kind]
    rng, entries = random.Random(kind), []
    for position in range(6_000):
        user_id = rng.choice([3, 3, 3, 4, 4, rng.randrange(30)])
        is_charge = rng.random() >= topup_probability
        entries.append(
            (user_id, position, is_charge, rng.choice(charges if is_charge else topups))
        )
    balances = [
        (user_id, opening_balance if user_id in (3, 4) else user_id)
        for user_id in range(0, 40, 2)
    ]
    balances.append((3, opening_balance))

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    with settings(
        spark,
        LARGE_DATA_CONF | small_batch_conf | {"spark.sql.shuffle.partitions": "16"},
    ):
        inputs = create_df(spark, entries, ENTRY_SCHEMA), create_df(
            spark, balances, CREDIT_SCHEMA
        )
        settled_df = ledger.settle(*inputs, ["place"])
        assert_rows(settled_df, apply_entries_sequentially(entries, balances))
        assert (
            max(bag(settled_df.selectExpr("spark_partition_id()")).values())
            < len(entries) / 8
        )


entry_lists = st.lists(
    st.tuples(st.just(True), st.integers(1, 10))
    | st.tuples(st.just(False), st.integers(-25, 25)),
    max_size=60,
)


def balance_after_partial_payments(balance, entries):
    for is_charge, amount in entries:
        balance += -min(amount, max(balance, 0)) if is_charge else amount
    return balance


@given(entry_lists, st.integers(-80, 80), st.integers(0, 80))
def test_summary_matches_sequential_partial_payments(entries, min_balance, offset):
    summary = ledger._PartialPaymentSummary.of(entries).given_at_least(min_balance)
    assert summary.closing(min_balance + offset) == balance_after_partial_payments(
        min_balance + offset, entries
    )


@given(entry_lists, st.integers(-80, 80))
def test_closing_balance_is_within_max_charge_of_lower_bound(entries, opening_balance):
    assert (
        0
        <= ledger._compute_closing_balance(opening_balance, entries)
        - balance_after_partial_payments(opening_balance, entries)
        < 10
    )


@pytest.mark.parametrize("topup", [1, 100])
def test_summary_compacts_long_history_to_at_most_one_bill(topup):
    entries = [(True, 10), (False, topup)] * 10_000
    assert len(ledger._PartialPaymentSummary.of(entries).given_at_least(0).bills) <= 1


@given(entry_lists, st.integers(-80, 80), st.integers(-80, 80))
def test_truncated_summary_is_exact_within_valid_range(
    entries, estimated_balance, opening_balance
):
    summary = ledger._PartialPaymentSummary.of(entries).near(estimated_balance, reach=1)
    assert summary.holds_for(estimated_balance)
    assert not summary.holds_for(opening_balance) or summary.closing(
        opening_balance
    ) == balance_after_partial_payments(opening_balance, entries)


@pytest.mark.parametrize("opening", [-(10**8), -20_000, 0])
def test_partition_summary_size_is_bounded_regardless_of_debt(opening):
    entries = [(False, 5), (True, 1)] * 10_000
    assert len(ledger._PartialPaymentSummary.of(entries).near(opening).bills) <= 64


def test_settlement_is_exact_when_large_balance_turns_negative(spark):
    transactions = [
        (False, 10**6),
        (False, -(10**6) - 9_000),
        *[(False, 5), (True, 1)] * 3_000,
    ]
    entries = [
        (1, position, *transaction) for position, transaction in enumerate(transactions)
    ]
    with settings(spark, LARGE_DATA_CONF):
        inputs = create_df(spark, entries, ENTRY_SCHEMA), create_df(
            spark, [], CREDIT_SCHEMA
        )
        assert_rows(
            ledger.settle(*inputs, ["place"]), apply_entries_sequentially(entries, [])
        )


def test_settle_equal_charges_matches_sequential_settlement(spark):
    entries = [
        (position % 7 if position % 2 else 3, position, True, 3)
        for position in range(600)
    ]
    balances = [(0, -4), (1, 0), (2, None), (3, 500), (4, 9), (5, 10**9)]
    with settings(spark, LARGE_DATA_CONF):
        inputs = create_df(spark, entries, ENTRY_SCHEMA), create_df(
            spark, balances, CREDIT_SCHEMA
        )
        assert_rows(
            ledger.settle_equal_charges(*inputs, ["place"]),
            apply_entries_sequentially(entries, balances),
        )


def test_only_applied_entries_update_credits_table(spark):
    initial_ts, first_ts, second_ts = (datetime(2025, 4, day) for day in (1, 2, 3))
    credits_df = create_df(
        spark,
        [(1, 5, initial_ts), (2, None, initial_ts), (3, None, initial_ts)],
        f"{CREDIT_SCHEMA}, updated_at TIMESTAMP_NTZ",
    )
    entries = [
        (1, 1, True, 3, first_ts),
        (1, 2, True, 3, second_ts),
        (2, 3, True, 1, first_ts),
    ]
    entries += [(3, 4, False, -2, first_ts), (4, 5, False, 0, second_ts)]
    settled_df = ledger.settle(
        create_df(spark, entries, f"{ENTRY_SCHEMA}, ts TIMESTAMP_NTZ"),
        credits_df,
        ["place"],
    )
    expected = [(1, 2, first_ts), (3, -2, first_ts), (4, 0, second_ts)]
    assert_rows(ledger.get_updated_credits(credits_df, settled_df), expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    with settings(spark, LARGE_DATA_CONF):
        numbered_df = ordering.number_rows(
            create_df(spark, zip(values), "v INT"), ["v"], "n", first=7
        )
        assert_rows(numbered_df.select("n", "v"), enumerate(sorted(values), 7))


def test_prefix_sum_handles_hot_key_spanning_partitions(spark):
    rows = [("hot" if n % 5 else f"g{n % 35}", n, n % 4) for n in range(500)]
    expected = [(g, n, v, sum(w for h, _, w in rows[:n] if h == g)) for g, n, v in rows]
    with settings(spark, LARGE_DATA_CONF):
        df = create_df(spark, rows, "g STRING, n INT, v INT")
        assert_rows(
            ordering.add_exclusive_prefix_sum(df, ["g"], ["n"], "v", "before"), expected
        )
