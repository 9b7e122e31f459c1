"""Tests for conditions that only arise at scale: results too large to broadcast, and task failures."""

import random

import pytest
from pyspark import TaskContext

from recordhub.llm import batches, mixing, queries
from recordhub.llm.near_duplicates import drop_near_duplicates
from recordhub.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    generate_near_duplicates,
    reference_clusters,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_rows, create_df, settings

TEXTS = generate_near_duplicates(random.Random(3))


@pytest.fixture
def docs(spark):
    rows = [(i, text, [None, "a", "b"][i % 3]) for i, text in enumerate(TEXTS)]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id INT, text STRING, source STRING")
    )


def inject_adverse_conditions(monkeypatch):
    """Disable broadcasting of intermediate results and fail the first attempt of each Python task."""
    original_batch = batches._batch

    def fail_first_attempt(columns, schema):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")
        return original_batch(columns, schema)

    monkeypatch.setattr(batches, "_batch", fail_first_attempt)
    monkeypatch.setattr(batches, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, 4], ids=["filter_full", "filter_leaky"])
def test_shuffle_join_matches_plain_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(batches, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(batches, "FILTER_WORDS", words)
    wide_df = create_df(
        spark,
        [(key, "x") for key in [None, 7, *range(-500, 500)]],
        "id INT, text STRING",
    )
    lookup_df = create_df(
        spark, [(key, 1) for key in [None, 0, *range(-350, 350, 7)]], "id LONG, n INT"
    )
    expected_df = wide_df.join(lookup_df, "id", how)
    with settings(spark, LARGE_DATA_CONF):
        joined_df = batches.attach(wide_df, lookup_df, "id", how, rescan=True)
        assert joined_df.dtypes == expected_df.dtypes
        assert_rows(joined_df, expected_df)


def test_unmatched_rows_are_filtered_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(batches, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(batches, "FILTER_WORDS", 256)
    monkeypatch.setattr(batches, "lookup_join", lambda df, *_: df)
    shuffled_df = batches.attach(
        spark.range(100_000), spark.range(1_000), "id", "inner"
    )
    assert 1_000 <= shuffled_df.count() < 3_000


def test_near_duplicates_match_brute_force_under_adverse_conditions(docs, monkeypatch):
    inject_adverse_conditions(monkeypatch)
    canonical_ids = set(reference_clusters(list(enumerate(TEXTS)), 5, 80).values())
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert_rows(
        deduplicated_rows,
        [row for row in docs.collect() if row.doc_id in canonical_ids],
    )


def mixed(docs):
    return mixing.mix_sources(docs, mixing.cyclic_weights([1, 2, 3]))


@pytest.mark.parametrize(
    "operator", [remove_repeated_passages, mixed, queries.packing_plan]
)
def test_results_are_unchanged_under_adverse_conditions(docs, monkeypatch, operator):
    expected = operator(docs).collect()
    inject_adverse_conditions(monkeypatch)
    assert_rows(operator(docs).collect(), expected)
