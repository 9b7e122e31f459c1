"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions.text import quoted

_HOT_KEY_FRACTION = 0.01
_SALTS_PER_PARTITION = 8


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``facts`` to a ``lookup`` table that has few rows per key.

    Spark broadcasts the lookup side if its measured size is small. Otherwise adaptive query
    execution (AQE) splits skewed fact partitions across tasks, but only if both sides come directly
    from a shuffle. A lookup side just aggregated by the join key would skip its shuffle, so the key
    is wrapped in a no-op expression. A split that adds a downstream shuffle also requires
    ``spark.sql.adaptive.forceOptimizeSkewedJoin``, which ``build_session`` enables.
    """
    keys = [on] if isinstance(on, str) else list(on)
    reshuffled = lookup.withColumn(keys[0], F.expr(f"greatest({keys[0]}, {keys[0]})"))
    return facts.join(reshuffled, keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Run a salted ``lookup_join`` on materialized facts known to be heavily skewed.

    An extra scan finds every key with over 1% of the facts. Those rows are salted by ``row_id``
    across all partitions, and only their few lookup rows are replicated for each salt.
    """
    [hot_keys] = (
        facts.filter(F.isnotnull(key)).freqItems([key], _HOT_KEY_FRACTION).first()
    )
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.when(
        F.col(key).isin(hot_keys), _SALTS_PER_PARTITION * n_partitions
    ).otherwise(1)
    salted = facts.withColumn("_salt", F.pmod(F.hash(row_id), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup_join(salted, replicated, [key, "_salt"], how).drop("_salt")


def distinct_lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Deduplicate materialized facts and left join them to ``lookup``, shuffling them only once.

    The join's shuffle co-locates duplicates, which are dropped in its sort. AQE cannot split such
    a join, so the facts are first counted in a few hash buckets per partition. Keys in a bucket
    with n times the mean row count are spread over n salts by ``row_id``, which at worst roughly
    doubles the lookup side.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = _SALTS_PER_PARTITION * n_partitions

    def hash_bucket(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_buckets))

    def measure_skew(column: str) -> list[int]:
        counts = dict(facts.groupBy(hash_bucket(column)).count().collect())
        mean = sum(counts.values()) // n_buckets + 1
        return [max(counts.get(bucket, 0) // mean, 1) for bucket in range(n_buckets)]

    # Identical rows get the same salt, so deduplicate heavily repeated rows before the shuffle.
    if hot_buckets := [
        i for i, skew in enumerate(measure_skew(row_id)) if skew >= _SALTS_PER_PARTITION
    ]:
        in_hot_bucket = hash_bucket(row_id).isin(hot_buckets)
        facts = facts.filter(~in_hot_bucket).union(
            facts.filter(in_hot_bucket).distinct()
        )

    n_salts = F.expr(f"array({', '.join(map(str, measure_skew(key)))})")[
        hash_bucket(key)
    ]
    value_columns = [quoted(name) for name in facts.columns if name != key]
    dedup_window = Window.partitionBy(key, "_salt", *value_columns).orderBy(row_id)
    deduplicated = (
        facts.withColumn("_salt", F.pmod(F.hash(row_id), n_salts))
        .repartition(key, "_salt")
        .withColumn("_copy", F.row_number().over(dedup_window))
        .filter("_copy = 1")
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup_join(deduplicated, replicated, [key, "_salt"]).drop("_salt", "_copy")


def filter_new_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return rows of a uniquely keyed ``batch`` whose key is not in the much larger ``target``.

    A direct anti join would shuffle the whole target. Semi-joining it to the batch's keys first
    lets Spark broadcast a small batch and only scan the target.
    """
    existing_keys = lookup_join(
        target.select(key), batch.select(key), key, "left_semi"
    ).distinct()
    return batch.join(existing_keys, key, "left_anti").select(*batch.columns)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scanned table across all cores before expensive per-row work.

    Spark creates one split per core for a small file, but each row group is still read by one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )
