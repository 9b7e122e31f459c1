"""Test physical plan properties that affect performance on large tables."""

from itertools import product

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from recordhub.operators import joins, paging, search
from recordhub.queries import feeds, files, master, metering, usage
from recordhub.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, bag, create_df, settings, write_tables


def get_physical_plan(df, execute=False):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        if execute:
            df.collect()
        return (
            df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        )


@pytest.fixture
def all_plans(spark, data_dir, monkeypatch):
    """Return a function that runs a query and captures its write, checkpoint and result plans."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint

    def with_plan_capture(action, get_df):
        def wrapper(self, *args):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return action(self, *args)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(original_parquet, lambda writer: writer._df),
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(original_checkpoint, lambda df: df)
    )
    return lambda query: "\n".join([get_physical_plan(query(spark, data_dir)), *plans])


def test_metered_lookup_avoids_python_udfs(all_plans):
    plans = all_plans(metering.metered_lookup)
    assert (
        "rangepartitioning" in plans and "Arrow" not in plans and "Python" not in plans
    )


def test_metered_search_writes_records_once(spark, tmp_path, monkeypatch):
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        written_columns.append(writer._df.columns)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    metering.metered_search(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed=3))
    )
    assert [columns for columns in written_columns if "record" in columns] == [
        ["page_id", "row_no", "record"]
    ]


def test_search_requests_shuffle_records_only_for_sorting(
    spark, all_plans, monkeypatch
):
    monkeypatch.setattr(paging, "WINDOW_ROWS", 1_000)
    with settings(spark, LARGE_DATA_CONF):
        plans = all_plans(metering.serve_mixed_requests)
    assert "hashpartitioning(record_no" not in plans
    [sort_exchange] = plans.split("Exchange rangepartitioning(record#")[1:]
    shuffle_input = sort_exchange.splitlines()[1]
    assert "Project [record#" in shuffle_input or "Project [struct(" in shuffle_input


def test_predicate_pushdown_and_column_pruning(spark, data_dir):
    master_df = read_table(spark, data_dir, "master_records")
    filter_plan = get_physical_plan(
        search.filter_records(master_df, {"dob": "x", "name_like": "ra"})
    )
    assert "EqualTo(dob,x)" in filter_plan and "StringContains(name,ra)" in filter_plan
    assert "EqualTo(canonical_key,k)" in get_physical_plan(
        search.get_record(master_df, "k")
    )
    assert "notes" not in get_physical_plan(feeds.dedup_contacts(spark, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        feeds.clean_text,
        feeds.sanitize_text,
        feeds.require_fields,
        feeds.flatten_nested,
        feeds.harmonize_profiles,
        feeds.key_contacts,
        feeds.union_sources,
        usage.billing_audit,
    ],
)
def test_column_transforms_avoid_shuffles_and_python_udfs(all_plans, query):
    plan = all_plans(query)
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "query",
    [
        feeds.source_overlap,
        feeds.identity_clusters,
        master.similar_name_pairs,
        master.search_page,
        master.search_result_pages,
        usage.credit_runway,
        usage.rate_limit_breaches,
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(all_plans, query):
    plan = all_plans(query)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_count_matches_does_not_explode_rows(all_plans):
    plan = all_plans(master.count_matches).split("AdaptiveSparkPlan")[1]
    assert "MapInArrow" in plan and "Generate" not in plan


def test_json_repair_uses_one_python_worker_per_task(all_plans):
    downstream, _, upstream = all_plans(files.repair_json_lines).partition(
        "ArrowEvalPython"
    )
    assert "MapInArrow" in downstream and upstream and "MapInArrow" not in upstream


def test_top_k_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        usage.recent_usage(spark, data_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        master.search_page(spark, data_dir)
    )
    assert "100, Partial" in get_physical_plan(usage.top_search_terms(spark, data_dir))


def test_plaintext_api_keys_are_never_shuffled(spark, data_dir):
    plan = get_physical_plan(metering.attribute_requests(spark, data_dir))
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("api_key" in line for line in shuffles)


def test_requests_are_shuffled_once_for_api_key_join(spark, data_dir):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(metering.attribute_requests(spark, data_dir))
    downstream, requests_scan, _ = plan.partition("api_requests.parquet")
    assert (
        requests_scan
        and downstream.count("Exchange") == downstream.count("Sort [") == 1
    )


@pytest.mark.parametrize(
    ("row_id", "key"),
    [
        ("id", "if(id % 3 = 0, 0, id)"),
        ("id", "if(id % 3 = 0, NULL, id)"),
        ("if(id % 3 = 0, 0, id)", "if(id % 3 = 0, 0, id)"),
    ],
    ids=["hot key", "null key", "flood of copies"],
)
def test_distinct_lookup_join_avoids_partition_skew(spark, monkeypatch, row_id, key):
    repartitioned_dfs = []
    original_repartition = DataFrame.repartition

    def repartition_spy(df, *columns):
        repartitioned_dfs.append(original_repartition(df, *columns))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(DataFrame, "repartition", repartition_spy)
    facts_df = spark.range(30_000).selectExpr(f"{row_id} AS id", f"{key} AS k")
    lookup_df = spark.range(20_000).selectExpr("id AS k", "-id AS v")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = joins.distinct_lookup_join(facts_df, lookup_df, "k", "id")
        assert bag(joined_df) == bag(facts_df.distinct().join(lookup_df, "k", "left"))
        assert (
            max(bag(repartitioned_dfs[0].selectExpr("spark_partition_id()")).values())
            < 30_000 / 4
        )


@pytest.mark.parametrize("n_copies", [0, 1, 3])
def test_distinct_lookup_join_removes_only_exact_duplicates(spark, n_copies):
    rows = list(product([None, 1, 2], [None, "", "a"], [None, "x"]))
    facts_df = create_df(spark, rows * n_copies, "id BIGINT, k STRING, `n.b` STRING")
    lookup_df = create_df(spark, [("a", 1), (None, 2)], "k STRING, v INT")
    with settings(spark, LARGE_DATA_CONF):
        row_counts = bag(joins.distinct_lookup_join(facts_df, lookup_df, "k", "id"))
    assert row_counts == {
        (k, n, text, 1 if k == "a" else None): 1 for n, k, text in rows * n_copies
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_splits_hot_key_with_aggregated_lookup(spark, how):
    facts_df = spark.range(0, 120_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id))"
    )
    lookup_df = spark.range(120_000).selectExpr("id + 0 AS k").groupBy("k").count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        joined_df = joins.lookup_join(facts_df, lookup_df, "k", how).checkpoint()
    partition_sizes = bag(joined_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 120_000 and max(partition_sizes.values()) < 12_000


def test_salted_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS k"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS k", "-id AS v")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = joins.salted_join(facts_df, lookup_df, "k", "id").checkpoint()
    assert bag(joined_df) == bag(facts_df.join(lookup_df, "k", "left"))
    assert max(bag(joined_df.selectExpr("spark_partition_id()")).values()) < 30_000 / 6
