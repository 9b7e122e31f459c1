"""Data profiling reports for feeds and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.functions.identity import INGESTED_AT, KEY
from recordhub.functions.text import quoted
from recordhub.operators.quality import get_text_columns

# A theta sketch of 2^14 hashes has a standard error of 0.8%, and is exact below that size.
_SKETCH_BITS = 14


def profile_columns(master: DataFrame) -> DataFrame:
    """Compute row, empty and exact distinct counts and max length per string column and load."""
    columns = [quoted(name) for name in get_text_columns(master)]
    return (
        master.unpivot(INGESTED_AT, columns, "column_name", "value")
        .groupBy(INGESTED_AT, "column_name", "value")
        .count()
        .groupBy(INGESTED_AT, "column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value = '', count, 0)) AS n_empty"),
            F.expr("count_if(value != '') AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
        )
    )


def compute_source_overlap(keyed_records: DataFrame) -> DataFrame:
    """Compute the shared identity count and Jaccard index for each pair of overlapping sources.

    Keys are first counted by the set of sources they appear in. Pairs are then generated per
    distinct set rather than per key, so that step scales with the number of sources, not rows.
    """
    source_set_counts = (
        keyed_records.groupBy(KEY)
        .agg(F.expr("sort_array(collect_set(source_name)) AS sources"))
        .groupBy("sources")
        .count()
    )
    # Include self-pairs to get each source's distinct key count in the same pass.
    pair_counts = (
        source_set_counts.selectExpr("*", "posexplode(sources) AS (place, source_a)")
        .selectExpr(
            "*", "explode(slice(sources, place + 1, size(sources))) AS source_b"
        )
        .groupBy("source_a", "source_b")
        .agg(F.expr("sum(count) AS shared_keys"))
    )
    source_key_count = F.expr("max(if(source_a = source_b, shared_keys, NULL))")
    return (
        pair_counts.select(
            "source_a",
            "source_b",
            source_key_count.over(Window.partitionBy("source_a")).alias("keys_a"),
            source_key_count.over(Window.partitionBy("source_b")).alias("keys_b"),
            "shared_keys",
        )
        .filter("source_a != source_b")
        .withColumn("overlap", F.expr("shared_keys / (keys_a + keys_b - shared_keys)"))
    )


def estimate_distinct_identities(keyed_records: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct identity counts, per source and overall.

    Only sketches are shuffled. A theta sketch retains the smallest hashes, so estimates are
    unaffected by row order or duplicate rows.
    """
    per_source = keyed_records.groupBy("source_name").agg(
        F.expr("count(*) AS n_rows"),
        F.theta_sketch_agg(KEY, _SKETCH_BITS).alias("sketch"),
    )
    total = per_source.agg(
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    metrics = ("n_rows", "theta_sketch_estimate(sketch) AS approx_people")
    return per_source.selectExpr("'source' AS row_kind", "source_name", *metrics).union(
        total.selectExpr("'total'", "''", *metrics)
    )


def find_split_identities(master: DataFrame) -> DataFrame:
    """Find people with the same name, email and phone who appear under multiple keys.

    This happens when the date of birth differs, is missing, or is not in a source file's schema.
    """
    return (
        master.filter("name != '' AND email != ''")
        .groupBy("name", "email", "phone")
        .agg(
            F.count_distinct(KEY).alias("n_keys"),
            F.min(KEY).alias("first_key"),
            F.expr("count(DISTINCT nullif(dob, '')) AS n_dobs"),
            F.expr("any(dob = '') AS lacks_dob"),
        )
        .filter("n_keys > 1")
    )
