"""Connected components by randomized contraction.

In each iteration, tasks compute the components of their own edge blocks. Every node takes as its
leader the lowest-hash node that any block connects it to, and nodes with the same leader are
contracted into one. This removes a constant fraction of the nodes regardless of topology, so long
chains need only O(log n) iterations, and a high-degree node is just a key to pre-aggregate
(Bögeholz et al., "In-Database Connected Component Analysis", ICDE 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators.joins import lookup_join
from recordhub.scratch import stage

BLOCK_EDGES = 500_000


def connected_components(
    edges: DataFrame, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Return (node, component) for each node in edges (a, b). A component's ID is a member node."""
    # A checkpoint would inherit the joins' size estimate, whose digit count multiplies every pass.
    edges = stage(_normalize_edges(edges))
    leader_maps = []
    while n_edges := edges.count():
        blocks = edges.coalesce(math.ceil(n_edges / edges_per_block))
        leader_maps.append(
            stage(_elect_leaders(blocks, edges_per_block, seed=len(leader_maps)))
        )
        for side in "ab":
            edges = lookup_join(
                edges, leader_maps[-1].toDF(side, f"{side}_leader"), side, "inner"
            )
        edges = stage(
            _normalize_edges(edges.selectExpr("a_leader AS a", "b_leader AS b"))
        )

    labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leaders in reversed(leader_maps):
        labels = lookup_join(
            leaders, labels.toDF("leader", "component"), "leader"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, edges_per_block: int, seed: int) -> DataFrame:
    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_component_roots, _coalesce_batches(batches, edges_per_block))

    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {side}) AS {side}_draw" for side in "ab")
    )
    return (
        hashed.mapInArrow(
            contract_blocks, f"node {node_type}, draw LONG, root {node_type}"
        )
        .groupBy("node")
        .agg(F.expr("min((draw, root)).root AS leader"))
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > size:
            combined = pa.concat_batches(buffer)
            yield combined[:size]
            buffer = [combined[size:]]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_component_roots(block: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-hash node it is connected to within the block."""
    endpoints = pa.concat_arrays([block["a"], block["b"]])
    endpoint_hashes = np.concatenate([block["a_draw"], block["b_draw"]])
    hash_order = np.argsort(endpoint_hashes)
    nodes = endpoints.take(hash_order).dictionary_encode()
    codes = np.empty(len(endpoints), np.int64)
    codes[hash_order] = nodes.indices.to_numpy()
    node_hashes = np.empty(len(nodes.dictionary), np.int64)
    node_hashes[codes] = endpoint_hashes

    a, b = codes.reshape(2, -1)
    root = np.arange(len(node_hashes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    columns = [
        nodes.dictionary,
        pa.array(node_hashes[root]),
        nodes.dictionary.take(root),
    ]
    return pa.record_batch(columns, ["node", "draw", "root"])
