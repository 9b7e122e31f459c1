import math
import random
from collections import Counter, defaultdict

import pytest

from recordhub.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import (
    LARGE_DATA_CONF,
    bag,
    to_dicts,
    create_df,
    settings,
    read_table_rows,
)

SCHEMA = "doc_id LONG, text STRING, source STRING"
CYCLIC_WEIGHTS = mixing.cyclic_weights([1, 2, 3])


def reference_target_sizes(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if size_per_weight * weight > 3 * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_mix(plan_rows, docs):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc in docs:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    assert Counter((row["doc_id"], row["size"]) for row in plan_rows) == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    for source, target in reference_target_sizes(source_sizes).items():
        rows, sampling_rate = rows_by_source[source], target / (
            source_sizes[source] or 1
        )
        for row in rows:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(sampling_rate)
                <= row["copies"]
                <= math.ceil(sampling_rate)
                <= 3
            )
            assert row["taken"] == row["copies"] * row["size"]
        assert abs(sum(row["copies"] for row in rows) - sampling_rate * len(rows)) < 1
        assert abs(sum(row["taken"] for row in rows) - target) <= max(
            row["size"] for row in rows
        )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 40 + [
        "",
        "",
        "b",
        "Z",
        "Z",
        "Z",
        "é",
        "￿",
        "😀",
        "😀",
        None,
        None,
    ]
    rows = [(i, "w " * rng.randrange(40), rng.choice(sources)) for i in range(1_500)]
    rows += [(None, text, "hot") for text in EDGE_CASE_TEXTS] + [(7, "x y", "b")] * 5
    return create_df(spark, [*rows, (-1, None, "no words"), (-2, "w", "tiny")], SCHEMA)


def test_sources_meet_targets_regardless_of_partitioning(spark, docs):
    plan_rows = to_dicts(mixing.plan_mix(docs, CYCLIC_WEIGHTS))
    assert_valid_mix(plan_rows, to_dicts(docs))
    with settings(spark, LARGE_DATA_CONF):
        assert bag(mixing.plan_mix(docs.repartition(5), CYCLIC_WEIGHTS)) == bag(
            plan_rows
        )


def test_mix_upsamples_whole_rows_by_source_weight(docs):
    docs = with_conflicting_columns(docs)
    mixed_df = mixing.mix_sources(
        docs, mixing.weights_by_name({"b": 1, None: 2}), max_copies=2
    )
    assert mixed_df.columns == docs.columns
    assert bag(mixed_df.collect()) == bag(
        docs.filter("source = 'b' OR source IS NULL").collect() * 2
    )


def test_empty_input_returns_no_rows(docs):
    assert mixing.mix_sources(docs.limit(0), CYCLIC_WEIGHTS).count() == 0


def test_query_plans_mix_for_every_document(spark, data_dir):
    assert_valid_mix(
        to_dicts(queries.source_mix(spark, data_dir)),
        read_table_rows(data_dir, "documents"),
    )
