from collections import defaultdict

import numpy as np
import pytest

from recordhub.llm import neighbours, queries
from recordhub.llm.clustering import fit_balanced_centroids
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_rows,
    to_dicts,
    create_df,
    get_sample_data_dir,
    read_table_rows,
)

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate each query's ranks, ordering and scores, and return recall@k."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(to_dicts(result_df), key=lambda row: row["rank"]):
        rows_by_query[row["query_id"]].append(row)
    assert set(rows_by_query) == set(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        neighbour_ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            set(neighbour_ids)
        ) == k
        assert [row["score"] for row in rows] == pytest.approx(
            scores[neighbour_ids], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        hits += len(set(neighbour_ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(query_ids)


def test_clusters_are_balanced():
    points = np.exp(np.arange(12.0))[:, None]
    centroids = fit_balanced_centroids(points, 3, np.random.default_rng(0))
    assert sorted(centroids.ravel()) == pytest.approx(points.reshape(3, 4).mean(axis=1))


def test_search_handles_varying_norms_and_skewed_data(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(30, 12))[rng.integers(30, size=3_000)]
    vectors = (vectors + rng.normal(0, 0.3, vectors.shape)) * rng.lognormal(
        0, 0.4, (3_000, 1)
    )
    vectors[::3] = 3 * vectors[0]
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = neighbours.build_index(vectors_df, shard_vectors=200)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.centroids.homes.sum() == 3_000 < index.postings.count()
    assert index.centroids.shards.max() >= 5
    ratio, measured_recall = neighbours.tune_ratio(index, queries_df, 10, sample=150)
    result_df = neighbours.search(index, queries_df, 10, ratio)
    assert (
        measured_recall >= 0.97
        and validate_and_compute_recall(result_df, vectors, range(0, 3_000, 10), 10)
        >= 0.93
    )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    rows += [(11, [2.0, 1.0]), (12, [2.0, -1.0])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    assert_rows(
        neighbours.search(neighbours.build_index(vectors_df), vectors_df, 5, 1.0),
        [(10, 1, 11, 2), (10, 2, 12, 2), (11, 1, 12, 3), (11, 2, 10, 2)]
        + [(12, 1, 11, 3), (12, 2, 10, 2)],
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    index = neighbours.build_index(empty_df)
    ratio, _ = neighbours.tune_ratio(index, empty_df, 5)
    assert neighbours.search(index, empty_df, 5, ratio).count() == 0


def test_exact_search_compares_all_block_pairs(spark):
    vectors = np.random.default_rng(12).normal(size=(300, 6))
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result_df = neighbours.exact_search(
        neighbours.build_index(vectors_df), vectors_df, 5, block_vectors=70
    )
    assert validate_and_compute_recall(result_df, vectors, range(300), 5) == 1


def test_reported_recall_covers_all_returned_rows(spark, tmp_path):
    vectors = np.random.default_rng(13).normal(size=(12_000, 8))
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.nearest_neighbours(spark, str(tmp_path))
    [(recall,)] = result_df.select("measured_recall").distinct().collect()
    assert recall == pytest.approx(
        validate_and_compute_recall(result_df, vectors, range(0, 12_000, 20), 20),
        abs=1e-9,
    )


def test_query_meets_recall_target(spark):
    rows = sorted(
        read_table_rows(get_sample_data_dir("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.nearest_neighbours(spark, get_sample_data_dir("sf0.1"))
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(rows), 20), 20)
        >= 0.95
    )
