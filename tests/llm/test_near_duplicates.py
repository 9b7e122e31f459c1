import random

import numpy as np
import pyarrow as pa
import pytest

from recordhub.llm import queries
from recordhub.llm.banding import SimilarityConfig
from recordhub.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    min_max_signatures,
)
from recordhub.llm.words import shingle_sets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    generate_near_duplicates,
    reference_clusters,
    generate_words,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, read_table_rows


def expected_rows(rows, width, threshold_pct):
    clusters = reference_clusters(rows, width, threshold_pct)
    return [
        (i, len(shingle_set(text, width)), clusters[i], clusters[i] == i)
        for i, text in rows
    ]


def test_min_and_max_hashes_both_estimate_jaccard_index():
    rng = random.Random(3)
    word_lists = [generate_words(rng, 100, 10**9) for _ in range(200)]
    texts = pa.array(
        [
            " ".join(window)
            for words in word_lists
            for window in (words[:80], words[20:])
        ]
    )
    signatures = min_max_signatures(shingle_sets(texts, 1), 64)
    matches = signatures[::2] == signatures[1::2]
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.6, 0.6], abs=0.015
    )
    assert matches.mean(axis=1).var() < 1.2 * 0.6 * 0.4 / 128


@pytest.mark.parametrize(
    ("width", "percent", "block_docs"), [(3, 85, 8), (5, 80, 1024)]
)
def test_clusters_match_brute_force(spark, width, percent, block_docs):
    texts = generate_near_duplicates(random.Random(width))
    config = SimilarityConfig(width, percent / 100, block_docs=block_docs)
    clusters_df = find_near_duplicates(documents(spark, texts), config)
    assert_rows(clusters_df, expected_rows(list(enumerate(texts)), width, percent))


def test_similarity_threshold_is_exact():
    assert SimilarityConfig(3, 0.85).reached(17, 17, 20)
    assert not SimilarityConfig(3, 0.85).reached(16_999, 16_999, 20_000)


def test_keeps_one_row_per_cluster(spark):
    retained_rows = [
        (1, "a b"),
        (4, "c"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    duplicate_rows = [
        (1, "a b"),
        (2, "A  b"),
        (3, "a b"),
        (3, "a b"),
        (4, "d"),
        (5, None),
        (8, "d"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, duplicate_rows + retained_rows, DOCUMENT_SCHEMA)
    )
    result_df = drop_near_duplicates(docs)
    assert result_df.columns == docs.columns
    assert_rows(
        [row[:3] for row in result_df.collect()],
        [(*row, "mine") for row in retained_rows],
    )


def test_query_assigns_every_document_to_a_cluster(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_classes(spark, data_dir), expected_rows(rows, 3, 85)
    )
