"""Approximate maximum inner product search (MIPS) over balanced posting lists.

Each vector is assigned to its nearest centroid, and boundary vectors are replicated across several
lists. A query traverses the centroid graph and is routed to the lists whose centroid distance is
within a given ratio of the nearest. Only the centroids are held in memory; posting lists and queries
are co-partitioned by a shuffle (Chen et al., "SPANN", NeurIPS 2021).

MIPS is reduced to nearest-neighbour search on the unit sphere: indexed vectors are scaled by a
common factor and padded to unit norm with an extra coordinate, and queries are L2-normalized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordhub.llm.batches import (
    Columns,
    mark_group_starts,
    map_batches,
    broadcast_model,
)
from recordhub.llm.clustering import fit_balanced_centroids
from recordhub.llm.words import sizes_to_parent_indices, sizes_to_local_indices
from recordhub.scratch import stage

SAMPLE_VALUES = 4_000_000
MAX_LISTS = 16_384
REPLICAS = 4
SHARD_VECTORS = 4_096
TUNING_QUERIES = 256

_BOUNDARY_RATIO = 1.25
_EDGES, _BEAM = 24, 16
_MAX_MATRIX_CELLS = 1 << 21
_PAIR_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"


@dataclass(frozen=True)
class Centroids:
    """Nearest-neighbour graph of the posting list centroids.

    For each list, ``homes`` is its number of primary (replica 0) vectors and ``shards`` its number
    of shards.
    """

    points: np.ndarray
    scale: float
    edges: np.ndarray | None = None
    homes: np.ndarray | None = None
    shards: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> Centroids:
        scale = float(np.linalg.norm(sample, axis=1).max())
        points = _unit(
            fit_balanced_centroids(
                _lift_to_unit_sphere(sample, scale), num_lists, np.random.default_rng(0)
            )
        )
        neighbours = [
            _top_k_indices(points[rows] @ points.T, _EDGES)
            for rows in _iter_row_slices(*[len(points)] * 2)
        ]
        # An edge to the next centroid keeps the graph connected.
        edges = np.column_stack(
            [np.vstack(neighbours), np.roll(np.arange(len(points)), -1)]
        )
        return cls(points, scale, edges)

    def file(self, vectors: np.ndarray, replicas: int) -> tuple[np.ndarray, ...]:
        """Assign vectors to lists and return each posting's row index, list id and replica number.

        Replica 0 is the vector's nearest list. A replica is skipped if its centroid is closer to an
        already selected centroid than to the vector.
        """
        similarities = _lift_to_unit_sphere(vectors, self.scale) @ self.points.T
        list_ids = _top_k_indices(similarities, replicas)
        distances = 1 - np.take_along_axis(similarities, list_ids, axis=1)
        selected = distances <= _BOUNDARY_RATIO * distances[:, :1]
        selected[:, 0] = True
        centroid_distances = 1 - self.points[list_ids] @ self.points[list_ids].mT
        for i in range(1, list_ids.shape[1]):
            selected[:, i] &= ~(
                selected[:, :i]
                & (centroid_distances[:, i, :i] <= distances[:, i, None])
            ).any(axis=1)
        row_idx, replica = np.nonzero(selected)
        return row_idx, list_ids[selected], replica

    def route(self, query: np.ndarray, ratio: float, min_candidates: int) -> np.ndarray:
        """Return the ids of the lists within ``ratio`` times the distance to the nearest centroid.

        The search radius is widened as needed to cover at least ``min_candidates`` vectors.
        """
        point = np.append(_unit(query), 0)
        list_ids = np.arange(0, len(self.points), math.isqrt(len(self.points)))
        distances = 1 - self.points[list_ids] @ point
        visited = np.zeros(len(list_ids), bool)
        while True:
            order = np.argsort(distances)
            sorted_distances = np.append(distances[order], np.inf)
            min_radius = sorted_distances[
                np.searchsorted(np.cumsum(self.homes[list_ids[order]]), min_candidates)
            ]
            radius = max(ratio * max(sorted_distances[0], 1e-6), min_radius)
            frontier = ~visited & (
                distances <= max(radius, sorted_distances[:_BEAM][-1])
            )
            if not frontier.any():
                return list_ids[distances <= radius]
            new_ids = np.setdiff1d(self.edges[list_ids[frontier]], list_ids)
            list_ids = np.r_[list_ids, new_ids]
            distances = np.r_[distances, 1 - self.points[new_ids] @ point]
            visited = np.r_[visited | frontier, np.zeros(len(new_ids), bool)]


@dataclass(frozen=True)
class VectorIndex:
    """Inverted index of all valid vectors, staged in ``postings`` as (list, replica, id, vector)."""

    centroids: Centroids
    postings: DataFrame
    dimensions: int


def build_index(
    vectors: DataFrame,
    replicas: int = REPLICAS,
    sample_values: int = SAMPLE_VALUES,
    shard_vectors: int = SHARD_VECTORS,
) -> VectorIndex:
    """Index (vec_id, embedding) rows, fitting centroids on a sample of ``sample_values`` scalars.

    A vector is excluded if it or its id is null, if it is all zeros, if it contains a null or
    non-finite value, or if its dimension is not the most common one. Lists with more than
    ``shard_vectors`` postings, such as those skewed by a very common vector, are sharded across
    tasks. Other columns are ignored. Empty input gives an index that returns no results.
    """
    valid_vectors = stage(_filter_valid_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("size")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "size"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dimensions)
    sample = _draw(valid_vectors, max(1, sample_values // dimensions), num_vectors)
    points = (
        _to_matrix(sample["vector"], dimensions) if num_vectors else np.ones((1, 1))
    )
    centroids = Centroids.fit(
        np.unique(points, axis=0), min(MAX_LISTS, math.isqrt(num_vectors) + 1)
    )
    centroids_bc = broadcast_model(vectors.sparkSession, centroids)

    def assign_to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in _iter_row_slices(
                len(batch), len(centroids_bc.value.points) + replicas * dimensions
            ):
                chunk = batch[rows]
                row_idx, *assignment = centroids_bc.value.file(
                    _to_matrix(chunk["vector"], dimensions), replicas
                )
                yield *assignment, *chunk.take(row_idx).columns

    postings = stage(
        map_batches(
            valid_vectors,
            assign_to_lists,
            f"list INT, replica INT, {_columns(valid_vectors)}",
        )
    )
    primary_counts, shard_counts = np.zeros((2, len(centroids.points)), np.int64)
    list_sizes = postings.groupBy("list").agg(
        F.expr("count_if(replica = 0)"), F.count("*")
    )
    for list_id, num_primary, num_postings in list_sizes.collect():
        primary_counts[list_id], shard_counts[list_id] = num_primary, -(
            -num_postings // shard_vectors
        )
    return VectorIndex(
        replace(centroids, homes=primary_counts, shards=shard_counts),
        postings,
        dimensions,
    )


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as (query_id, rank, vec_id, score).

    ``score`` is the double-precision inner product of the original vectors, with ties broken by the
    smaller id. A query never matches its own id, and returns fewer than ``k`` rows only if the index
    has too few vectors. Invalid queries return no rows. Rows that share an id are deduplicated,
    keeping the highest score.
    """
    spark = queries.sparkSession
    dimensions = index.dimensions
    centroids_bc = broadcast_model(spark, index.centroids)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centroids = centroids_bc.value
        for batch in batches:
            for rows in _iter_row_slices(
                len(batch), dimensions * max(1, centroids.shards.sum())
            ):
                points = _to_matrix(batch[rows]["vector"], dimensions)
                routes = [
                    centroids.route(point, ratio, _min_candidates(k))
                    for point in points
                ]
                list_ids = np.concatenate(routes)
                num_shards = centroids.shards[list_ids]
                query_idx = np.repeat(
                    sizes_to_parent_indices(list(map(len, routes))), num_shards
                )
                yield np.repeat(list_ids, num_shards), sizes_to_local_indices(
                    num_shards
                ), *batch[rows].take(query_idx).columns

    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == dimensions
    )
    probes = map_batches(
        valid_queries, route_queries, f"list INT, shard INT, {_columns(valid_queries)}"
    )
    num_shards = F.lit(index.centroids.shards.astype(np.int32))[F.col("list")]
    postings = index.postings.select(
        "list", F.pmod(F.hash("id"), num_shards), "id", "vector"
    )
    return _scan_shards(probes, postings, dimensions, k)


def exact_search(
    index: VectorIndex, queries: DataFrame, k: int, block_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """Brute-force version of ``search`` that compares every query block with every vector block."""

    def assign_block(num_rows: int) -> Column:
        return F.pmod(F.hash("id"), F.lit(num_rows // block_vectors + 1))

    def explode_blocks(num_rows: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_rows // block_vectors)))

    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == index.dimensions
    )
    num_queries = valid_queries.count()
    num_vectors = int(index.centroids.homes.sum())
    probes = valid_queries.select(
        assign_block(num_queries), explode_blocks(num_vectors), "id", "vector"
    )
    postings = index.postings.filter("replica = 0")
    postings = postings.select(
        explode_blocks(num_queries), assign_block(num_vectors), "id", "vector"
    )
    return _scan_shards(
        probes.toDF("list", "shard", "id", "vector"), postings, index.dimensions, k
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.join(
        approximate.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def tune_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    sample: int = TUNING_QUERIES,
) -> tuple[float, float]:
    """Return the smallest pruning ratio that reaches ``target_recall``, and its sample recall.

    Ground truth comes from comparing ``sample`` queries with every indexed vector in one pass. A
    true neighbour counts as a hit if the query is routed to any list that contains it. The ratio is
    fitted to this sample, so evaluate search quality with ``measure_recall`` instead.
    """
    spark = queries.sparkSession
    dimensions = index.dimensions
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("vector") == dimensions
    )
    sampled_queries = _draw(valid_queries, sample, valid_queries.count())
    queries_bc = broadcast_model(spark, sampled_queries)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _find_nearest(queries_bc.value, batch, dimensions, k)

    exact = _rank_top_k(
        map_batches(index.postings.filter("replica = 0"), score_batches, _PAIR_SCHEMA),
        k,
    )
    neighbour_postings = index.postings.selectExpr("id AS vec_id", "list").join(
        F.broadcast(exact), "vec_id"
    )
    ground_truth = (
        neighbour_postings.groupBy("query_id", "vec_id")
        .agg(F.collect_set("list"))
        .collect()
    )
    points = dict(
        zip(
            sampled_queries["id"].to_pylist(),
            _to_matrix(sampled_queries["vector"], dimensions),
        )
    )

    def estimate_recall(slack: float) -> float:
        route = index.centroids.route
        probed_lists = {
            query_id: set(route(p, 1 + slack, _min_candidates(k)))
            for query_id, p in points.items()
        }
        hits = [
            not probed_lists[query_id].isdisjoint(list_ids)
            for query_id, _, list_ids in ground_truth
        ]
        return float(np.mean(hits or [True]))

    low, high = 1e-7, 1e7
    while high > 1.05 * low:
        mid = math.sqrt(low * high)
        low, high = (low, mid) if estimate_recall(mid) >= target_recall else (mid, high)
    return 1 + high, estimate_recall(high)


def _scan_shards(
    probes: DataFrame, postings: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches in the shards it probes.

    Both inputs have the columns (list, shard, id, vector), in that order.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Buffer each shard's postings, which sort first, then stream its queries against them."""
        buffered, current_shard = [], None
        for batch in batches:
            group_starts = np.flatnonzero(
                mark_group_starts(batch, ["list", "shard", "asks"])
            )
            for group in (
                batch[start:stop]
                for start, stop in pairwise([*group_starts, len(batch)])
            ):
                if current_shard != (
                    current_shard := (group["list"][0], group["shard"][0])
                ):
                    buffered = []
                if not group["asks"][0].as_py():
                    buffered.append(group)
                elif buffered:
                    yield from _find_nearest(
                        group, pa.concat_batches(buffered), dimensions, k
                    )

    combined = probes.withColumn("asks", F.lit(1)).union(
        postings.withColumn("asks", F.lit(0))
    )
    partitioned = combined.repartition("list", "shard").sortWithinPartitions(
        "list", "shard", "asks"
    )
    return _rank_top_k(map_batches(partitioned, scan_partition, _PAIR_SCHEMA), k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.schema["embedding"].dataType.elementType.typeName() == "float"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # NaN sorts above infinity, so these bounds exclude it too.
    return vectors.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    ).filter(
        """id IS NOT NULL AND size(array_compact(vector)) = size(vector)
        AND array_min(vector) > double('-inf') AND array_max(vector) < double('inf')
        AND (array_min(vector) != 0 OR array_max(vector) != 0)"""
    )


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _draw(vectors: DataFrame, limit: int, total_rows: int) -> pa.RecordBatch:
    """Deterministically sample close to, and at most, ``limit`` rows by a hash of their ids."""
    sample_key = F.xxhash64("id") / 2.0**64 + 0.5
    sampled = (
        vectors.filter(sample_key * total_rows <= 2 * limit + 50)
        .orderBy(sample_key, "vector")
        .limit(limit)
    )
    table = sampled.toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _min_candidates(k: int) -> int:
    return 4 * (k + 1)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def _lift_to_unit_sphere(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors / (scale or 1)
    extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return _unit(np.column_stack([scaled, extra_coordinate]))


def _iter_row_slices(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Return row slices that bound the size of a matrix with ``num_columns`` columns."""
    step = max(1, _MAX_MATRIX_CELLS // int(num_columns))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest values, largest first."""
    k = min(k, values.shape[1])
    top_idx = np.argpartition(-values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_idx, np.argsort(-np.take_along_axis(values, top_idx, 1), axis=1), 1
    )


def _find_nearest(
    queries: pa.RecordBatch, postings: pa.RecordBatch, dimensions: int, k: int
) -> Iterator[Columns]:
    """Yield each query's top ``k`` matches within a batch of postings.

    A matrix product selects the candidates. Its rounding error depends on the position in the
    matrix, so candidates are rescored with a fixed summation order, which gives a pair the same
    score in every list.
    """
    ids = postings["id"].to_numpy()
    vectors = _to_matrix(postings["vector"], dimensions)
    limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
    tolerance = 1e-12 * np.linalg.norm(vectors, axis=1).max()
    for rows in _iter_row_slices(len(queries), len(ids)):
        chunk = queries[rows]
        query_ids = chunk["id"].to_numpy()
        points = _to_matrix(chunk["vector"], dimensions)
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(not_self, points @ vectors.T, -np.inf)
        threshold = np.partition(approx_scores, -limit)[
            :, -limit
        ] - tolerance * np.linalg.norm(points, axis=1)
        query_idx, match_idx = np.nonzero(
            not_self & (approx_scores >= threshold[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(points.T, vectors.T):
            scores += query_coords[query_idx] * vector_coords[match_idx]
        top_idx = np.lexsort([ids[match_idx], -scores, query_idx])[
            sizes_to_local_indices(np.bincount(query_idx)) < limit
        ]
        yield query_ids[query_idx[top_idx]], ids[match_idx[top_idx]], scores[top_idx]


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
