"""Mix sources to target weights by systematic sampling, using only Spark SQL functions.

Within a source, a prefix sum gives each document an interval as long as its expected copy count.
The intervals are shifted by one random offset, and a document is sampled once per integer in its
interval. Each count is thus the expected value rounded up or down, and rounding errors cancel
instead of accumulating.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.llm.batches import attach, nest_row, unnest_row
from recordhub.operators.joins import lookup_join
from recordhub.operators.ordering import number_rows, add_exclusive_prefix_sum
from recordhub.scratch import stage

type Weigh = Callable[[DataFrame], DataFrame]

# Decimal sums are exact, so the sample does not depend on partition boundaries.
_DECIMAL_TYPE = "DECIMAL(20, 15)"


def weights_by_name(weights: Mapping[str | None, float], default: float = 0.0) -> Weigh:
    """Return a function that weights sources by name. Unlisted sources get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    cases = [
        F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
    ]
    return lambda df: df.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))


def cyclic_weights(weights: Sequence[float]) -> Weigh:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.isnull("source"))
        weight = F.lit([float(w) for w in weights])[
            (F.col("number") % len(weights)).cast("int")
        ]
        return number_rows(flagged_df, ["unnamed", "source"], "number").withColumn(
            "weight", weight
        )

    return assign_weights


def word_count(text: Column | str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_targets(
    sized_df: DataFrame, weight_fn: Weigh, share: float, max_copies: int
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, allocating ``share`` of the total size.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by
    weight. Each iteration collects only two sums to the driver, so any number of sources is fine.
    """
    sources_df = stage(
        weight_fn(
            stage(sized_df.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
    )
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_size, uncapped_weight = sources_df.agg(
            F.sum("source_size") * float(share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_size / uncapped_weight <= size_per_weight:
            break
        size_per_weight = remaining_size / uncapped_weight
    target = F.least(cap, weight * size_per_weight)
    return sources_df.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weight_fn: Weigh,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (sampled size) columns.

    Sizes default to word counts; pass ``size`` to plan without shuffling the texts. Documents are
    sorted by size within a source, so it misses its target by less than its largest document.
    Ties are broken by a hash of ``doc_id`` and then of the whole row, so results are deterministic.

    A null source is treated as its own source. A document of size 0, such as a null text, is
    sampled at its source's rate, and a source of size 0 is not sampled. Duplicate rows and rows
    with a null id are sampled as separate documents. Texts are never truncated, output columns
    overwrite existing ones, and empty input gives empty output.
    """
    size = word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))
    plan_df = _assign_copy_counts(
        stage(_with_size(docs, size, seed)), weight_fn, share, max_copies, seed
    )
    plan_cols = {
        name: F.col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unnest_row(plan_df, **plan_cols, taken=F.expr("copies * size"))


def mix_sources(
    docs: DataFrame,
    weight_fn: Weigh,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_mix`` assigns, without sorting texts."""
    sized_df = _with_size(docs, word_count(), seed)
    staged_df = stage(sized_df.withColumn("line", F.monotonically_increasing_id()))
    plan_df = _assign_copy_counts(
        staged_df.drop("row"), weight_fn, share, max_copies, seed
    )
    sampled_df = attach(
        staged_df,
        plan_df.filter("copies > 0").select("line", "copies"),
        "line",
        "inner",
    )
    return unnest_row(
        sampled_df.selectExpr("row", "explode(array_repeat(true, copies))")
    )


def _with_size(docs: DataFrame, size: Column, seed: int) -> DataFrame:
    id_hash = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    nested_df = nest_row(docs, "source", size.alias("size"), id_hash)
    return nested_df.withColumn("content", F.hash(F.col("row").cast("string")))


def _assign_copy_counts(
    sized_df: DataFrame, weight_fn: Weigh, share: float, max_copies: int, seed: int
) -> DataFrame:
    # Wrap the source in an array for a null-safe join key that keeps null distinct from any name.
    stratum = F.array("source").alias("stratum")
    targets_df = compute_source_targets(sized_df, weight_fn, share, max_copies).select(
        stratum,
        "source_size",
        "target",
        F.expr(
            f"cast(coalesce(try_divide(target, source_size), 0) AS {_DECIMAL_TYPE}) AS expected"
        ),
        _hash_to_uniform(seed, "source").alias("shift"),
    )
    joined_df = lookup_join(sized_df.select("*", stratum), targets_df, "stratum")
    cumulative_df = add_exclusive_prefix_sum(
        joined_df, ["stratum"], ["size", "draw", "content"], "expected", "before"
    )
    copy_count = F.expr("floor(shift + before + expected) - floor(shift + before)")
    return cumulative_df.withColumn("copies", copy_count.cast("int"))


def _hash_to_uniform(seed: int, key: str) -> Column:
    modulus = 10**15
    return (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(modulus)) / modulus).cast(
        _DECIMAL_TYPE
    )
