"""Near-duplicate removal by min-max hashing.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations per
signature and slightly lowers the variance, because one element cannot be both (Ji et al., "Min-Max
Hash for Jaccard Similarity", ICDM 2013).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.llm.banding import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    cluster_similar_docs,
    sketch,
)
from recordhub.llm.batches import Columns, attach, nest_row, map_texts, unnest_row
from recordhub.llm.words import RaggedArray, mix64, shingle_sets


def min_max_signatures(sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return one signature per set: its minima, then its maxima, under 32-bit affine permutations."""
    multipliers, shifts = (
        mix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).view("(2,)<u4").T
    )
    non_empty = sets.sizes > 0
    values = sets.values.astype(np.uint32)
    starts = sets.offsets[:-1][non_empty]
    signatures = np.zeros((2, num_permutations, len(non_empty)), np.uint32)
    permuted = np.empty_like(values)
    for i in range(num_permutations):
        np.multiply(values, multipliers[i] | 1, out=permuted)
        permuted += shifts[i]
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, -1).T


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept) per input row.

    Candidate pairs are verified on their full shingle sets. ``component_id`` is the smallest id in
    the connected component, and that document is marked ``kept``. Null, empty and blank texts never
    match. Rows with a null id never match and are always kept. Rows that share an id count as one
    document, which can match on any of its texts. Long texts are not truncated, other columns are
    ignored, and empty input gives an empty result.
    """
    band_rows = similarity.band_rows
    num_permutations = -(-similarity.bands(band_rows) // 2) * band_rows

    def compute_sketches(texts: pa.Array) -> Columns:
        shingles = shingle_sets(texts, similarity.shingle_words)
        return sketch(
            shingles, min_max_signatures(shingles, num_permutations), band_rows
        )

    clusters = cluster_similar_docs(
        docs, map_texts(compute_sketches, SKETCH_SCHEMA, "text"), similarity
    )
    return clusters.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null
    id are retained.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    flagged = attach(nest_row(docs, "doc_id"), duplicate_ids, "doc_id", rescan=True)
    sort_keys = F.asc_nulls_last("row.text"), F.hash(F.col("row").cast("string"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys))
    deduplicated = (
        flagged.filter("kept").withColumn("place", row_number).filter("place = 1")
    )
    return unnest_row(flagged.filter("kept IS NULL")).union(unnest_row(deduplicated))
