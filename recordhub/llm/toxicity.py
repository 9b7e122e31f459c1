"""Score documents for toxicity after deobfuscating their text.

A few words can make a document toxic regardless of its length. Features (*cues*) are words or word
prefixes significantly associated with the toxic label. The model assumes that a feature occurs at a
fixed rate in toxic documents and at a rate proportional to length in clean ones. The log rate
ratios are summed over a document's distinct words, and logistic regression calibrates the sum into
a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.llm.batches import (
    Columns,
    attach,
    nest_row,
    map_batches,
    map_texts,
    broadcast_model,
    text_chunks,
    unnest_row,
    with_struct_fields,
)
from recordhub.llm.deobfuscation import Deobfuscator
from recordhub.llm.near_duplicates import min_max_signatures
from recordhub.llm.words import (
    RaggedArray,
    WordSpans,
    to_ragged_bytes,
    hash_bytes,
    sizes_to_parent_indices,
    sizes_to_local_indices,
    shingles,
)
from recordhub.scratch import stage

MAX_EXAMPLES = 30_000
MAX_FEATURES = 50_000

_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
_SHORTEST_STEM, _LONGEST_STEM = 4, 9
_FILTER_BITS = 22
_PRIOR = 0.1
_LONG_TEXT_FACTOR = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features (``cues``), most significant first, and logistic calibration parameters.

    ``odds`` holds each feature's rate per toxic document divided by its rate per byte of clean
    text. Length normalization is capped at ``long_text`` bytes so padding cannot mask toxicity.
    """

    restorer: Deobfuscator
    cues: np.ndarray
    odds: np.ndarray
    long_text: float
    intercept: float = -math.inf
    slope: float = 0.0

    def evidence(self, deobfuscated: pa.Array) -> np.ndarray:
        """Sum log ratios over each text's distinct words, using each word's top-ranked feature."""
        if not len(self.cues):
            return np.zeros(len(deobfuscated))
        doc_idx, word_idx, features = _extract_features(deobfuscated, among=self.cues)
        order = np.argsort(self.cues)
        rank = order.take(
            np.searchsorted(self.cues, features, sorter=order), mode="clip"
        )
        best_rank = np.full(len(doc_idx), len(self.cues))
        is_known = self.cues[rank] == features
        np.minimum.at(best_rank, word_idx[is_known], rank[is_known])
        doc_idx = doc_idx[best_rank < len(self.cues)]
        best_rank = best_rank[best_rank < len(self.cues)]
        ratios = self.odds[best_rank] / to_ragged_bytes(deobfuscated).sizes[
            doc_idx
        ].clip(max=self.long_text)
        return np.bincount(doc_idx, np.log1p(ratios), len(deobfuscated))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.slope * evidence)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (doc_id, toxic).

    The classifier trains on up to ``max_examples`` labelled documents, sampled by ID hash, and
    selects up to ``max_features`` features. Each near-duplicate cluster is weighted as one example.
    Null labels and IDs are ignored, and conflicting labels resolve to toxic. With no training
    examples, all scores are 0.
    """
    spark = docs.sparkSession
    deobfuscator = Deobfuscator.fit(docs)
    examples = _build_training_examples(docs, labels, deobfuscator, max_examples)
    model = ToxicityModel(
        deobfuscator, *_select_significant_features(examples, max_features)
    )
    model_bc = broadcast_model(spark, model)
    evidence = map_texts(
        lambda texts: [model_bc.value.evidence(texts)], "sum DOUBLE", "text"
    )["sum"]
    samples = examples.select(evidence.alias("evidence"), "toxic", "weight")
    samples = samples.groupBy(F.round("evidence", 2), "toxic").sum("weight").collect()
    return (
        replace(model, **_fit_logistic_regression(np.array(sorted(samples))))
        if samples
        else model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and, if ``with_text``, the deobfuscated text as ``restored``.

    No shuffle is required. Texts with no matching features, including null and empty texts, get the
    minimum score. Only ``text`` is read, so duplicate rows and null IDs are scored normally. Long
    texts are not truncated. Existing output columns are replaced. Empty input returns no rows.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Columns:
        deobfuscated = model_bc.value.restorer.restore(texts)
        scores = model_bc.value.probability(model_bc.value.evidence(deobfuscated))
        return [scores, deobfuscated] if with_text else [scores]

    schema = "score DOUBLE, restored STRING" if with_text else "score DOUBLE"
    return with_struct_fields(docs, map_texts(score_batch, schema, "text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return unnest_row(
        score_toxicity(nest_row(docs, "text"), model).filter(F.col("score") < threshold)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, max_examples: int
) -> DataFrame:
    """Return (text, toxic, weight) training rows with deobfuscated text."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(int(toxic) = 1)) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    deobfuscator_bc = broadcast_model(docs.sparkSession, deobfuscator)

    def preprocess_batch(texts: pa.Array) -> Columns:
        signatures = min_max_signatures(shingles(texts, 3), 8).astype(np.int64)
        offsets = signatures.shape[1] * np.arange(len(signatures) + 1)
        return (
            deobfuscator_bc.value.restore(texts),
            RaggedArray(signatures.ravel(), offsets).to_arrow(),
        )

    labelled_docs = attach(
        docs.select("doc_id", "text"), sampled_labels, "doc_id", "inner"
    )
    preprocessed = map_texts(preprocess_batch, "text STRING, marks ARRAY<LONG>", "text")
    examples = stage(with_struct_fields(labelled_docs, preprocessed))

    # Near-duplicates share most signature values, so the median collision count estimates cluster
    # size. Weights are multiples of a power of two, so sums do not depend on summation order.
    weights = (
        examples.select("doc_id", F.posexplode("marks"))
        .withColumn("holders", F.count("*").over(Window.partitionBy("pos", "col")))
        .groupBy("doc_id")
        .agg(F.expr("ceil(65536 / median(holders)) / 65536 AS weight"))
    )
    return attach(examples, weights, "doc_id").select("text", "toxic", "weight")


def _select_significant_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Select toxicity features that pass a multiple-testing correction, most significant first."""
    sum_exprs = (
        "weight * toxic",
        "weight",
        "weight * (1 - toxic) * octet_length(text)",
    )
    toxic_weight, total_weight, clean_bytes = examples.selectExpr(
        *(f"nvl(sum({s}), 0)" for s in sum_exprs)
    ).first()
    base_rate = (toxic_weight + 0.5) / (total_weight + 1)
    # By Heaps' law, the number of potential false positives grows as a root of the corpus size.
    n_hypotheses = 3 * math.sqrt(clean_bytes + 1)
    log_likelihood_ratio = f"""toxic * ln(toxic / total / {base_rate}D)
        + coalesce((total - toxic) * ln((total - toxic) / total / {1 - base_rate}D), 0)"""
    odds = f"(toxic - total * {base_rate}D) / {toxic_weight + 1}D * {clean_bytes + 1}D / (total - toxic + 0.5)"
    features = (
        map_batches(examples, _count_features, "cue LONG, toxic DOUBLE, total DOUBLE")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
        .filter(
            f"toxic > total * {(1 + 2 * base_rate) / 3}D AND {log_likelihood_ratio} > {math.log(n_hypotheses)}D"
        )
        .selectExpr("cue", f"{odds} AS odds", f"{log_likelihood_ratio} AS surprise")
        .orderBy(F.desc("surprise"), "cue")
        .limit(max_features)
        .toArrow()
    )
    length_cap = (
        _LONG_TEXT_FACTOR * (clean_bytes + 1) / (total_weight - toxic_weight + 1)
    )
    return features["cue"].to_numpy(), features["odds"].to_numpy(), length_cap


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each feature's weighted document frequency per chunk, in toxic and in all documents."""
    for chunk in text_chunks(batches, 4 << 20):
        doc_idx, word_idx, features = _extract_features(chunk["text"])
        _, unique_idx = np.unique(features + doc_idx[word_idx], return_index=True)
        doc_idx, (unique_features, inverse) = doc_idx[word_idx[unique_idx]], np.unique(
            features[unique_idx], return_inverse=True
        )
        weights = chunk["weight"].to_numpy()
        toxic_weights = weights * chunk["toxic"].to_numpy()
        yield unique_features, np.bincount(
            inverse, toxic_weights[doc_idx]
        ), np.bincount(inverse, weights[doc_idx])


def _extract_features(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Extract hashed word and prefix features from each text's distinct words.

    Returns the document index of each word, the word index of each feature, and the feature hashes.
    If ``among`` is given, an approximate membership filter drops most features that are not in it.
    """
    words = WordSpans(texts, _IS_WORD_BYTE)
    doc_idx = sizes_to_parent_indices(words.counts)
    hashes = words.hashes()
    _, unique_idx = np.unique(hashes + doc_idx.view(np.uint64), return_index=True)
    lengths = np.minimum(words.ends - words.starts, _LONGEST_STEM)[unique_idx]
    prefix_counts = np.maximum(lengths - _SHORTEST_STEM + 1, 0)
    starts = np.repeat(words.starts[unique_idx], prefix_counts)
    prefix_hashes = hash_bytes(
        words.data,
        starts,
        starts + _SHORTEST_STEM + sizes_to_local_indices(prefix_counts),
    )
    word_idx = np.r_[: len(unique_idx), sizes_to_parent_indices(prefix_counts)]
    features = np.r_[~hashes[unique_idx], prefix_hashes].view(np.int64)
    if among is not None:
        hash_filter = np.zeros(1 << _FILTER_BITS, bool)
        hash_filter[among >> 64 - _FILTER_BITS] = True
        is_candidate = hash_filter[features >> 64 - _FILTER_BITS]
        word_idx = word_idx[is_candidate]
        features = features[is_candidate]
    return doc_idx[unique_idx], word_idx, features


def _fit_logistic_regression(samples: np.ndarray) -> dict[str, float]:
    """Fit (evidence, toxic, weight) rows using Newton's method with weak L2 regularization."""
    evidence, labels, weights = samples.T
    inputs = np.column_stack([np.ones_like(evidence), evidence])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + _PRIOR * np.eye(
            2
        )
        coefs += np.linalg.solve(
            hessian, (weights * (labels - probs)) @ inputs - _PRIOR * coefs
        )
    return {"intercept": coefs[0], "slope": max(coefs[1], 0.0)}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
