"""Parallel credit ledger settlement that applies each user's charges and top-ups in order.

A charge that exceeds the balance is rejected and has no effect, so the balance is not a running
sum and cannot be computed with a window function. Replaying each user in one task would work, but
a single bot account can hold a third of all entries.

Entries are instead sorted into evenly sized partitions (slices) regardless of user, and each slice
is replayed in its own task. This requires each slice's opening balance. Usually the previous slice
alone determines it, because the user's history starts there. For a slice in the *middle* of one
user's history, two more parallel passes compute it exactly:

1. Assume charges are partially paid, down to zero, instead of rejected. The true balance is never
   below this *lower bound* and exceeds it by less than the largest charge. Unlike rejections,
   partial payments can be aggregated, so a small summary gives a slice's effect on any lower bound
   near an estimate. The few slices whose estimate was too far off are recomputed.
2. This leaves a few candidate opening balances per slice. The slice is replayed for each one, and
   propagating the true balance then takes one lookup per slice.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordhub.operators.joins import lookup_join
from recordhub.operators.ordering import (
    PARTITION_ID,
    get_partition_count,
    sort_into_partitions,
    add_exclusive_prefix_sum,
)

Balance = int | None

# Maximum number of aggregated charges a slice reports on each side of its estimated balance.
_NEARBY_CHARGES = 32

_RUN_SCHEMA = (
    "first_user BIGINT, last_user BIGINT, closing BIGINT, "
    "funds BIGINT, peak BIGINT, dearest BIGINT, step BIGINT"
)


def settle(entries: DataFrame, credits: DataFrame, order: Sequence[str]) -> DataFrame:
    """Apply entries (user_id, is_charge, amount) to the balances in ``credits``.

    Entries apply in ascending ``order``, which must be unique per user. A charge must be at least
    1; a top-up may be any amount and always applies. Adds ``status`` (``ok``,
    ``insufficient_credits`` or ``no_credit_row``) and ``balance_after`` (null if no balance yet).
    """
    slices = sort_into_partitions(
        _with_opening_balances(entries, credits), ["user_id", "_is_entry", *order]
    )
    carryovers = (
        _compute_carryover_balances(slices) if get_partition_count(slices) > 1 else {}
    )

    def replay_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, slice_batches in _group_by_slice(batches):
            user, balance = carryovers.get(slice_id, (None, None))
            for batch in slice_batches:
                users = batch["user_id"].to_numpy()
                applied, balances = _replay_batch(
                    batch, balance if users[0] == user else None
                )
                user, balance = users[-1], balances[-1].as_py()
                batch = batch.append_column("_applied", applied)
                yield batch.append_column("balance_after", balances)

    schema = StructType(
        [*slices.schema, *StructType.fromDDL("_applied BOOLEAN, balance_after LONG")]
    )
    return _select_outcomes(slices.mapInArrow(replay_slices, schema), entries)


def settle_equal_charges(
    charges: DataFrame, credits: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Settle entries that are all charges of the same amount, using only Spark expressions.

    Once one charge is rejected, all later ones are too, so a running sum is sufficient.
    """
    net_amount = F.expr("if(is_charge, -amount, amount)")
    signed = _with_opening_balances(charges, credits).withColumn("_net", net_amount)
    summed = add_exclusive_prefix_sum(
        signed, ["user_id"], ["_is_entry", *order], "_net", "_before"
    )
    opening_balances = credits.selectExpr("user_id", "credits_balance AS _opening")
    remainder_sql = "if(_opening < 0, _opening, _opening % amount)"
    replayed = lookup_join(summed, opening_balances, "user_id").selectExpr(
        "*",
        "_before >= amount AS _applied",
        f"if(_before >= amount, _before - amount, {remainder_sql}) AS balance_after",
    )
    return _select_outcomes(replayed, charges)


def get_updated_credits(credits: DataFrame, settled: DataFrame) -> DataFrame:
    """Return updated credit rows for users with applied entries, timestamped by the latest one."""
    changes = (
        settled.where("status = 'ok'")
        .groupBy("user_id")
        .agg(
            F.expr("sum(if(is_charge, -amount, amount)) AS change"),
            F.expr("max(ts) AS ts"),
        )
    )
    return changes.join(credits, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(credits_balance, 0) + change AS credits_balance",
        "ts AS updated_at",
    )


def _with_opening_balances(entries: DataFrame, credits: DataFrame) -> DataFrame:
    """Add each opening balance as a top-up that sorts before the user's other entries."""
    opening_balances = credits.where("credits_balance IS NOT NULL").selectExpr(
        "user_id",
        "false AS is_charge",
        "credits_balance AS amount",
        "false AS _is_entry",
    )
    flagged_entries = entries.withColumn("_is_entry", F.lit(True))
    return flagged_entries.unionByName(opening_balances, allowMissingColumns=True)


def _select_outcomes(replayed: DataFrame, entries: DataFrame) -> DataFrame:
    status = F.expr(
        "CASE WHEN _applied THEN 'ok' WHEN balance_after IS NULL THEN 'no_credit_row' "
        "ELSE 'insufficient_credits' END AS status"
    )
    return replayed.where("_is_entry").select(*entries.columns, status, "balance_after")


def _replay_batch(
    batch: pa.RecordBatch, opening_balance: Balance
) -> tuple[pa.Array, pa.Array]:
    """Return each entry's applied flag and new balance, given the first user's opening balance.

    Balances are a running sum until a user's first rejection. Only the rest is replayed row by row.
    """
    users = batch["user_id"].to_numpy()
    amounts = batch["amount"].to_numpy()
    is_charge = np.array(batch["is_charge"])
    user_starts = np.searchsorted(users, users)

    def cumsum_by_user(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values)
        return sums - (sums - values)[user_starts]

    has_carryover = (user_starts == 0) & (opening_balance is not None)
    has_balance = has_carryover | (cumsum_by_user(~is_charge) > 0)
    balances = cumsum_by_user(np.where(is_charge, -amounts * has_balance, amounts))
    balances += has_carryover * (opening_balance or 0)
    rejections = cumsum_by_user(is_charge & has_balance & (balances < 0))
    replay_rows = np.flatnonzero(rejections)
    restarts = np.diff(user_starts[replay_rows], prepend=-1) != 0
    prior_balances = iter((balances + amounts)[replay_rows[restarts]].tolist())

    balance, results = 0, []
    for restart, is_debit, amount in zip(
        restarts.tolist(),
        is_charge[replay_rows].tolist(),
        amounts[replay_rows].tolist(),
    ):
        balance = _apply_entry(
            next(prior_balances) if restart else balance, is_debit, amount
        )
        results.append(balance)
    balances[replay_rows] = results
    applied = has_balance.copy()
    applied[replay_rows] = ~restarts & (
        ~is_charge[replay_rows] | (np.diff(results, prepend=0) != 0)
    )
    return pa.array(applied), pa.array(balances, mask=~has_balance)


def _apply_entry(balance: Balance, is_charge: bool, amount: int) -> Balance:
    if not is_charge:
        return (balance or 0) + amount
    return balance - amount if balance is not None and balance >= amount else balance


def _compute_closing_balance(
    balance: Balance, entries: Iterable[tuple[bool, int]]
) -> Balance:
    for is_charge, amount in entries:
        balance = _apply_entry(balance, is_charge, amount)
    return balance


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, int]]:
    for batch in batches:
        is_charge = batch["is_charge"].to_numpy(zero_copy_only=False)
        yield from zip(is_charge.tolist(), batch["amount"].to_numpy().tolist())


def _group_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    return groupby(filter(len, batches), lambda batch: batch[PARTITION_ID][0].as_py())


def _summarize_slices(
    slices: DataFrame, summary_fn, schema: str, only: Iterable[int] = ()
) -> dict[int, Row]:
    """Run ``summary_fn(number, batches)`` in each slice's task and collect one row per slice."""
    spark_schema = StructType.fromDDL(f"number INT, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, slice_batches in _group_by_slice(batches):
            values = (slice_id, *summary_fn(slice_id, slice_batches))
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    df = slices.select(PARTITION_ID, "user_id", "is_charge", "amount")
    if slice_ids := ", ".join(map(str, only)):
        df = df.where(f"{PARTITION_ID} IN ({slice_ids})")
    return {
        row.number: row
        for row in sorted(df.mapInArrow(summarize, spark_schema).collect())
    }


def _summarize_last_user(number: int, batches: Iterator[pa.RecordBatch]) -> tuple:
    """Return a slice's first user and summary statistics for its last user's entries.

    ``closing`` is valid if that user's history starts in this slice. ``funds`` is the sum of the
    top-ups and ``peak`` its running maximum. ``dearest`` and ``step`` are the charges' max and GCD.
    """
    first_user = last_user = None
    for batch in batches:
        users = batch["user_id"].to_numpy()
        first_user = int(users[0]) if first_user is None else first_user
        if users[-1] != last_user:
            last_user = int(users[-1])
            closing = None
            funds = 0
            peak = 0
            max_charge = 0
            charge_gcd = 0
        user_entries = batch.slice(np.searchsorted(users, last_user))
        amounts = user_entries["amount"].to_numpy()
        is_charge = np.array(user_entries["is_charge"])
        running_funds = funds + np.where(is_charge, 0, amounts).cumsum()
        closing = _replay_batch(user_entries, closing)[1][-1].as_py()
        funds = int(running_funds[-1])
        peak = max(peak, int(running_funds.max()))
        max_charge = int(amounts[is_charge].max(initial=max_charge))
        charge_gcd = int(np.gcd.reduce(amounts[is_charge], initial=charge_gcd))
    return first_user, last_user, closing, funds, peak, max_charge, charge_gcd


def _compute_carryover_balances(slices: DataFrame) -> dict[int, tuple[int, Balance]]:
    """Map each slice to the previous slice's last user and that user's closing balance."""
    stats = list(_summarize_slices(slices, _summarize_last_user, _RUN_SCHEMA).values())
    continued = [
        row
        for row, next_row in zip(stats, stats[1:])
        if next_row.first_user == row.last_user
    ]
    histories = [
        list(history) for _, history in groupby(continued, lambda row: row.last_user)
    ]
    closing_balances = {row.number: row.closing for row in stats}
    if long_histories := [history for history in histories if len(history) > 1]:
        closing_balances |= _compute_middle_closing_balances(slices, long_histories)
    return {
        next_row.number: (row.last_user, closing_balances[row.number])
        for row, next_row in zip(stats, stats[1:])
    }


def _compute_middle_closing_balances(
    slices: DataFrame, histories: list[list[Row]]
) -> dict[int, Balance]:
    """Compute closing balances for middle slices; that of a history's first slice is known."""
    lower_bounds = _compute_opening_lower_bounds(slices, histories)
    candidates = {}
    for first_slice, *middle_slices in histories:
        max_charge = max(1, *(row.dearest for row in middle_slices))
        step = math.gcd(*(row.step for row in middle_slices)) or 1
        funds = first_slice.closing or 0
        for row in middle_slices:
            # Charges are multiples of step, so top-ups alone determine the balance modulo step.
            low = lower_bounds[row.number]
            candidates[row.number] = range(
                low + (funds - low) % step, low + max_charge, step
            )
            funds += row.funds

    def replay_candidates(number: int, batches: Iterator[pa.RecordBatch]) -> tuple:
        balances = [None, *candidates[number]]
        for batch in batches:
            entries = list(_iter_entries([batch]))
            updated = {
                balance: _compute_closing_balance(balance, entries)
                for balance in set(balances)
            }
            balances = [updated[balance] for balance in balances]
        return (balances,)

    results = _summarize_slices(
        slices, replay_candidates, "closings ARRAY<BIGINT>", only=candidates
    )
    closing_balances = {}
    for first_slice, *middle_slices in histories:
        balance = first_slice.closing
        for row in middle_slices:
            by_opening = dict(
                zip([None, *candidates[row.number]], results[row.number].closings)
            )
            closing_balances[row.number] = balance = by_opening[balance]
    return closing_balances


def _compute_opening_lower_bounds(
    slices: DataFrame, histories: list[list[Row]]
) -> dict[int, int]:
    """Compute each middle slice's opening balance, assuming charges can be partially paid."""
    # Worst case: the whole balance was spent when funds peaked, and negative top-ups followed.
    worst_case = {}
    for first_slice, *middle_slices in histories:
        funds = first_slice.closing or 0
        peak = max(funds, 0)
        for row in middle_slices:
            worst_case[row.number] = funds - peak
            funds, peak = funds + row.funds, max(peak, funds + row.peak)

    def collect_summaries(
        estimates: dict[int, int],
    ) -> dict[int, _PartialPaymentSummary]:
        def summarize_payments(number: int, batches: Iterator[pa.RecordBatch]) -> tuple:
            summary = _PartialPaymentSummary.of(_iter_entries(batches)).given_at_least(
                worst_case[number]
            )
            return astuple(summary.near(estimates[number]))

        schema = "funds BIGINT, bills ARRAY<ARRAY<BIGINT>>, low BIGINT, high BIGINT"
        rows = _summarize_slices(slices, summarize_payments, schema, only=estimates)
        return {
            slice_id: _PartialPaymentSummary(*row[1:]) for slice_id, row in rows.items()
        }

    # Each iteration makes at least the first unresolved slice of every history exact.
    summaries, bounds, estimates = {}, {}, worst_case
    while estimates:
        summaries |= collect_summaries(estimates)
        for first_slice, *middle_slices in histories:
            bound = first_slice.closing or 0
            for row in middle_slices:
                bounds[row.number], bound = bound, summaries[row.number].closing(bound)
        estimates = {
            n: bound for n, bound in bounds.items() if not summaries[n].holds_for(bound)
        }
    return bounds


@dataclass(frozen=True)
class _PartialPaymentSummary:
    """The effect of a sequence of entries on a balance when charges can be partially paid.

    Add ``funds``, then apply the (floor, amount) charges in ``bills`` in order, each only to the
    balance above its floor. A charge starts with floor 0. Later entries shift that floor, and
    charges whose floors meet are merged. Valid for opening balances from ``low`` to ``high``.
    """

    funds: int
    bills: Sequence[Sequence[int]]
    low: int = -(2**63)
    high: int = 2**63 - 1

    @classmethod
    def of(cls, entries: Iterable[tuple[bool, int]]) -> _PartialPaymentSummary:
        # Two stacks, split at zero. Top-ups shift all floors and charges only those above zero,
        # so floors are stored relative to the running totals instead of being updated individually.
        below, above, funds, spent = [], [], 0, 0
        for is_charge, amount in entries:
            if not is_charge:
                funds += amount
                continue
            while below and below[-1][0] + funds >= 0:
                floor, owed = below.pop()
                above.append((floor + spent, owed))
            while above and above[-1][0] + funds - spent < 0:
                floor, owed = above.pop()
                below.append((floor - spent, owed))
            spent, owed = spent + amount, amount
            while above and above[-1][0] + funds - spent <= 0:
                owed += above.pop()[1]
            above.append((spent - funds, owed))
        charges = [(floor + funds, owed) for floor, owed in below]
        return cls(
            funds,
            charges + [(floor + funds - spent, owed) for floor, owed in above[::-1]],
        )

    def given_at_least(self, min_opening_balance: int) -> _PartialPaymentSummary:
        """Net the charges fully covered by the minimum opening balance against ``funds``."""
        funds, n_paid = self.funds, 0
        for floor, owed in self.bills:
            if min_opening_balance + funds - owed < floor:
                break
            funds, n_paid = funds - owed, n_paid + 1
        return _PartialPaymentSummary(funds, self.bills[n_paid:])

    def near(
        self, opening_balance: int, reach: int = _NEARBY_CHARGES
    ) -> _PartialPaymentSummary:
        """Keep only the charges around the first one that ``opening_balance`` cannot cover."""
        totals = [0, *accumulate(amount for _, amount in self.bills)]
        thresholds = [
            floor + total - self.funds
            for (floor, _), total in zip(self.bills, totals[1:])
        ]
        first_unpaid = bisect_right(thresholds, opening_balance)
        start = max(first_unpaid - reach, 0)
        stop = first_unpaid + reach
        low = thresholds[start - 1] if start else self.low
        high = (
            thresholds[stop] - self.bills[stop][1]
            if stop < len(thresholds)
            else self.high
        )
        return _PartialPaymentSummary(
            self.funds - totals[start], self.bills[start:stop], low, high
        )

    def holds_for(self, opening_balance: int) -> bool:
        return self.low <= opening_balance <= self.high

    def closing(self, opening_balance: int) -> int:
        balance = opening_balance + self.funds
        for floor, owed in self.bills:
            balance -= min(owed, max(balance - floor, 0))
        return balance
