"""MinHash fingerprints: compact signatures for estimating the Jaccard similarity of two texts.

Each permutation is a multiply-add map of the 64-bit shingle hashes, whose high half is a universal
hash. A fingerprint stores 16 bits of each minimum as hexadecimal, so values from unrelated texts
collide with probability 1/65,536 (Li and König, "b-Bit Minwise Hashing", WWW 2010).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordhub.llm.banding import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    cluster_similar_docs,
    sketch,
)
from recordhub.llm.batches import Columns, map_texts, with_struct_fields
from recordhub.llm.words import RaggedArray, mix64, shingle_sets, shingles

PERMUTATIONS = 128
SHINGLE_WORDS = 5

_HEX_DIGITS_PER_VALUE = 4


def compute_minhash_signatures(
    shingle_hashes: RaggedArray, permutations: int = PERMUTATIONS
) -> np.ndarray:
    """Return one row of 16-bit MinHash values per shingle set, all zeros for an empty set."""
    coefficients = mix64(np.arange(1, 2 * permutations + 1, dtype=np.uint64)).reshape(
        -1, 2
    )
    non_empty = shingle_hashes.sizes > 0
    starts = shingle_hashes.offsets[:-1][non_empty]
    min_hashes = np.zeros((permutations, len(non_empty)), np.uint64)
    permuted = np.empty_like(shingle_hashes.values)
    for i, (multiplier, increment) in enumerate(coefficients):
        np.multiply(shingle_hashes.values, multiplier | 1, out=permuted)
        permuted += increment
        min_hashes[i, non_empty] = np.minimum.reduceat(permuted, starts)
    # The high bits of a minimum are mostly zero, so keep the middle bits.
    return (min_hashes.T >> 24).astype(">u2", order="C")


def _to_hex(signatures: np.ndarray) -> list[str]:
    return [signature.tobytes().hex() for signature in signatures]


def fingerprint(
    docs: DataFrame,
    compare_cols: Mapping[str, str] | None = None,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """Add a MinHash ``fingerprint`` column for ``text``, without a shuffle.

    ``compare_cols`` maps labels to other text columns to compare against: ``{"old": "old_text"}``
    also adds ``old_fingerprint`` and the estimated Jaccard similarity as ``near_old``.

    ASCII case and whitespace differences are ignored. Null, empty and blank texts get an all-zero
    fingerprint. Ids are not read, so duplicate rows and null ids need no special handling. Texts
    are never truncated, output columns overwrite existing ones, and empty input gives empty output.
    """
    compare_cols = compare_cols or {}

    def compute_fingerprints(*columns: pa.Array) -> Columns:
        texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
        signatures = compute_minhash_signatures(
            shingles(texts.dictionary, shingle_words), permutations
        )
        base, *others = np.split(signatures[texts.indices.to_numpy()], len(columns))
        results = [_to_hex(base)]
        for other in others:
            results += [_to_hex(other), (base == other).mean(axis=1)]
        return results

    fields = [
        f", `{name}_fingerprint` STRING, `near_{name}` DOUBLE" for name in compare_cols
    ]
    schema = "fingerprint STRING" + "".join(fields)
    return with_struct_fields(
        docs, map_texts(compute_fingerprints, schema, "text", *compare_cols.values())
    )


def estimate_jaccard(a: Column, b: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two stored fingerprints."""
    positions = F.sequence(F.lit(1), F.length(a), F.lit(_HEX_DIGITS_PER_VALUE))
    width = F.lit(_HEX_DIGITS_PER_VALUE)
    matches = F.filter(
        positions, lambda pos: F.substr(a, pos, width) == F.substr(b, pos, width)
    )
    return F.when(a.isNotNull() & b.isNotNull(), F.size(matches) / F.size(positions))


def match_fingerprints(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(miss_rate=1e-4),
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """Cluster near-duplicate texts, returning (doc_id, n_shingles, component_id) per input row.

    Candidate pairs come from a join on LSH bands, using the longest bands that meet the miss rate.
    A pair is kept only if its exact Jaccard similarity reaches the threshold. See
    ``cluster_similar_docs`` for edge case handling.
    """
    valid_band_sizes = [r for r in range(1, 17) if r * config.bands(r) <= permutations]
    if not valid_band_sizes:
        raise ValueError(f"{permutations} permutations are too few for {config}")

    def compute_sketches(texts: pa.Array) -> Columns:
        shingle_hashes = shingle_sets(texts, config.shingle_words)
        return sketch(
            shingle_hashes,
            compute_minhash_signatures(shingle_hashes, permutations),
            max(valid_band_sizes),
        )

    return cluster_similar_docs(
        docs, map_texts(compute_sketches, SKETCH_SCHEMA, "text"), config
    )
