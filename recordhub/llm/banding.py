"""Cluster similar documents with LSH banding, without materializing candidate pairs.

Documents that share a band are candidates. Overlapping buckets are merged into a *group*, so each
text is shuffled about once instead of once per band. A task compares the full shingle sets in one
size-bounded *block* of a group and emits only a spanning forest of the similarity edges.

Most groups fit in one block. An oversized group, such as millions of near-duplicates or pages with
the same boilerplate, is first hash-partitioned into blocks twice, which connects most of it in
linear time. Members that share too few shingles with other components are then pruned by an exact
bound, and only the rest are compared across blocks. No edge between candidates is missed, and
every edge is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.llm.batches import (
    Columns,
    attach,
    mark_group_starts,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from recordhub.llm.words import (
    RaggedArray,
    mix64,
    sizes_to_parent_indices,
    shingle_sets,
)
from recordhub.operators.components import connected_components
from recordhub.operators.joins import lookup_join
from recordhub.scratch import stage

SKETCH_SCHEMA = "n_shingles LONG, digest BINARY, bands ARRAY<LONG>"

# A document's weight is its shingle count. This minimum bounds the number of documents per block.
_MIN_DOC_WEIGHT = 1024
_RARE_SHINGLE_THRESHOLD = 12
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no band; it drops
    steeply for more similar pairs. A block holds ``block_docs`` short documents or fewer long ones.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_docs: int = 1024

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def band_rows(self) -> int:
        """Maximum rows per band (1 to 16) with a collision probability >= 25% at the threshold."""
        return max(
            [1, *(rows for rows in range(1, 17) if self.threshold**rows >= 0.25)]
        )

    def bands(self, rows_per_band: int) -> int:
        band_miss_rate = 1 - self.threshold**rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def reached(self, intersection_size, size_a, size_b):
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            intersection_size * (numerator + denominator)
            >= (size_a + size_b) * numerator
        )


def sketch(sets: RaggedArray, signatures: np.ndarray, rows_per_band: int) -> Columns:
    """Compute the ``SKETCH_SCHEMA`` columns: each set's size, digest and band keys."""
    num_bands = signatures.shape[1] // rows_per_band
    keys = np.tile(
        mix64(np.arange(1, num_bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for row in range(rows_per_band):
        keys = mix64(
            keys ^ signatures[:, row : num_bands * rows_per_band : rows_per_band]
        )
    band_keys = RaggedArray(
        keys.ravel().view(np.int64), num_bands * np.arange(len(keys) + 1)
    )
    return (
        sets.sizes,
        list(map(xxhash.xxh3_128_digest, sets.lists())),
        band_keys.to_arrow(),
    )


def cluster_similar_docs(
    docs: DataFrame, sketch_col: Column, config: SimilarityConfig
) -> DataFrame:
    """Cluster similar documents, returning (doc_id, n_shingles, component_id) per input row.

    ``sketch_col`` computes a row's ``SKETCH_SCHEMA`` struct. ``component_id`` is the smallest id in
    the connected component. Texts without words never match. Rows with a null id never match and
    get a null component. Rows that share an id are treated as one document, which matches anything
    that any of its texts matches.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stage(
        docs.select("doc_id", sketch_col.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = stage(_find_exact_duplicates(valid_sketches))
    join_keys = ["digest", "doc_id"]
    unique_sketches = attach(
        valid_sketches, duplicates.distinct(), join_keys, "left_anti", "96", rescan=True
    )

    members = _build_candidate_groups(unique_sketches, config)
    members = stage(attach(docs, members, "doc_id", "inner", "80"))
    edges = duplicates.select("doc_id", "first").toDF("a", "b")
    edges = edges.union(stage(_find_similarity_edges(_assign_blocks(members), config)))
    components = _classes(edges)

    oversized = members.filter("blocks > 1")
    if not oversized.isEmpty():
        tiles = _build_block_pairs(
            _filter_linkable_members(_with_component_id(oversized, components), config),
            config,
        )
        if not (extra_edges := stage(_find_similarity_edges(tiles, config))).isEmpty():
            components = _classes(components.toDF("a", "b").union(extra_edges))
    return _with_component_id(sketches.select("doc_id", "n_shingles"), components)


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a smaller id. ``first`` is the smallest such id."""
    first_ids = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
        .drop("last")
    )
    doc_digests = sketches.select("digest", "doc_id")
    return lookup_join(doc_digests, first_ids, "digest", "inner").filter(
        "doc_id > first"
    )


def _build_candidate_groups(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Merge whole LSH buckets into groups, returning (group, doc_id, n_shingles, blocks, hub).

    A bucket's pivot is its smallest id, and a document's parent is its smallest pivot. Following
    parent pointers twice merges the buckets of a near-duplicate cluster without chaining the whole
    corpus together. The ``hub`` is the member with the most bucket collisions, and therefore the
    most likely original.
    """
    doc_bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    buckets = (
        doc_bands.groupBy("band")
        .agg(F.min("doc_id").alias("group"), F.count("*").alias("mates"))
        .filter("mates > 1")
    )
    member_keys = ["group", "doc_id"]
    collision_count = F.sum("mates").alias("mates")
    members = stage(
        attach(doc_bands, buckets, "band", "inner")
        .groupBy(member_keys)
        .agg(collision_count)
    )
    parents = members.groupBy("doc_id").agg(F.min("group")).toDF("group", "leader")
    for _ in range(2):
        members = lookup_join(members, parents, "group").withColumn(
            "group", F.col("leader")
        )
        members = members.drop("leader")
    sizes = sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    members = stage(
        members.groupBy(member_keys).agg(collision_count).join(sizes, "doc_id")
    )
    groups = members.groupBy("group").agg(
        _block_count(config).alias("blocks"),
        F.expr("min((-mates, doc_id)).doc_id AS hub"),
    )
    return lookup_join(members.drop("mates"), groups, "group")


def _block_count(config: SimilarityConfig, condition: str = "true") -> Column:
    total_weight = f"sum(if({condition}, greatest(n_shingles, {_MIN_DOC_WEIGHT}), 0))"
    return F.expr(f"ceil({total_weight} / {_MIN_DOC_WEIGHT * config.block_docs})")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign members to blocks.

    Oversized groups are hash-partitioned twice, with the hub replicated to every block.
    """
    tiles_expr = """CASE
        WHEN blocks = 1 THEN array(0L)
        WHEN doc_id = hub THEN sequence(0L, 2 * blocks - 1)
        ELSE array(pmod(xxhash64(doc_id, 1), blocks), blocks + pmod(xxhash64(doc_id, 2), blocks))
    END"""
    return members.selectExpr(
        "group", f"explode({tiles_expr}) AS tile", "doc_id", "text"
    )


def _filter_linkable_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the members that could still match a document in another component of their group.

    Only shingles that occur in multiple components can contribute to such a match, and the other
    document is at least as large as the smallest member. Together these bound the similarity.
    """

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, config.shingle_words)
        return (
            sets.sizes,
            RaggedArray(sets.values.view(np.int64), sets.offsets).to_arrow(),
        )

    shingles_col = map_texts(
        compute_shingles, "size INT, shingles ARRAY<LONG>", "text"
    ).alias("set")
    doc_shingles = members.select(
        "group", "doc_id", "component_id", shingles_col
    ).selectExpr("group", "doc_id", "component_id", "set.size", "set.shingles")
    doc_shingles = doc_shingles.withColumn("shingle", F.explode("shingles"))
    shared_shingles = (
        doc_shingles.groupBy("group", "shingle")
        .agg(
            F.expr("min(component_id) < max(component_id) AS bridges"),
            F.min("size").alias("low"),
        )
        .filter("bridges")
    )
    candidates = (
        lookup_join(doc_shingles, shared_shingles, ["shingle", "group"], "inner")
        .groupBy("group", "doc_id", "size")
        .agg(F.count("*").alias("shared"), F.min("low").alias("low"))
        .filter(
            config.reached(F.col("shared"), F.col("size"), F.greatest("shared", "low"))
        )
    )
    join_keys = ["doc_id", "group"]
    return attach(members, candidates.select(join_keys), join_keys, "left_semi")


def _build_block_pairs(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair blocks to compare each member outside a group's largest component with all members."""
    largest_components = (
        members.groupBy("group", "component_id")
        .count()
        .groupBy("group")
        .agg(F.expr("max((count, component_id)).component_id AS largest"))
    )
    flagged = attach(members, largest_components, "group").selectExpr(
        "*", "component_id != largest AS outside"
    )
    block_counts = flagged.groupBy("group").agg(
        _block_count(config, "outside").alias("outer_blocks"),
        _block_count(config, "NOT outside").alias("inner_blocks"),
    )
    hash_expr = "xxhash64(doc_id, 3)"
    block_expr = f"if(outside, pmod({hash_expr}, outer_blocks), outer_blocks + pmod({hash_expr}, inner_blocks))"
    partners_expr = "sequence(0L, outer_blocks + if(outside, inner_blocks, 0) - 1)"
    tile_expr = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return (
        attach(flagged, block_counts.filter("outer_blocks > 0"), "group", "inner")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr("group", f"{tile_expr} AS tile", "doc_id", "text")
    )


def _find_similarity_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges (a, b) from each document to the root of its component within each tile."""
    keys = ["group", "tile"]

    def compute_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, keys):
            ids = batch["doc_id"].to_numpy()
            texts = batch["text"]
            roots = np.empty_like(ids)
            for start, stop in pairwise(
                [*np.flatnonzero(mark_group_starts(batch, keys)), len(ids)]
            ):
                sets = shingle_sets(texts[start:stop], config.shingle_words)
                adjacency = config.reached(
                    _compute_intersection_sizes(sets), sets.sizes[:, None], sets.sizes
                )
                roots[start:stop] = ids[
                    start + _find_component_roots(adjacency | adjacency.T)
                ]
            yield ids[ids != roots], roots[ids != roots]

    sorted_tiles = (
        tiles.repartition(*keys).distinct().sortWithinPartitions(*keys, "doc_id")
    )
    return map_batches(sorted_tiles, compute_edges, "a LONG, b LONG")


def _compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return a matrix whose upper triangle holds the pairwise intersection sizes.

    Rare shingles are counted directly, and common ones by matrix multiplication.
    """
    num_sets = len(sets.sizes)
    order = np.argsort(sets.values, kind="stable")
    shingles = sets.values[order]
    set_indices = sizes_to_parent_indices(sets.sizes)[order]
    doc_freqs = np.diff(
        np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1], True])
    )
    intersections = np.zeros((num_sets, num_sets), np.int64)

    is_rare = np.repeat(
        (doc_freqs > 1) & (doc_freqs <= _RARE_SHINGLE_THRESHOLD), doc_freqs
    )
    rare_shingles = shingles[is_rare]
    rows = set_indices[is_rare]
    for offset in range(1, min(num_sets, _RARE_SHINGLE_THRESHOLD)):
        matches = np.flatnonzero(rare_shingles[offset:] == rare_shingles[:-offset])
        np.add.at(
            intersections.ravel(), rows[matches] * num_sets + rows[matches + offset], 1
        )

    is_common = doc_freqs > _RARE_SHINGLE_THRESHOLD
    columns = sizes_to_parent_indices(doc_freqs[is_common])
    rows = set_indices[np.repeat(is_common, doc_freqs)]
    for first_column in range(0, is_common.sum(), _COLUMNS_PER_BATCH):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_BATCH]
        )
        incidence = np.zeros(
            (num_sets, columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each node of a symmetric adjacency matrix to the smallest index in its component."""
    roots = np.arange(len(adjacency))
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _classes(edges: DataFrame) -> DataFrame:
    components = stage(connected_components(edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = lookup_join(components, min_ids, "component")
    return stage(labelled.selectExpr("node AS doc_id", "component_id"))


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = attach(df, components, "doc_id")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
