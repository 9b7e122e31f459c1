"""Score texts with a log-bilinear language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words followed by one end token. Every word that occurs
at least 20 times gets its own *unit* (an id in the network's vocabulary), so the network grows with
the corpus. Rarer words are bucketed into units by *shape*: their first and last bytes. A bucket's
probability is split among its words, plus one unseen word, in proportion to count + 0.5. Word
counts cover the whole corpus and stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.llm.batches import Columns, map_batches, broadcast_model, text_chunks
from recordhub.llm.log_bilinear import (
    CONTEXT_SIZE,
    DIMENSIONS,
    START,
    Network,
    Scorer,
    Trainer,
    iter_windows,
)
from recordhub.llm.words import (
    RaggedArray,
    WordSpans,
    sizes_to_offsets,
    sizes_to_parent_indices,
)
from recordhub.operators.joins import lookup_join
from recordhub.scratch import stage

BROADCAST_WORDS = 200_000
WARM_UP_TOKENS = 1_000_000

_END, _FIRST_WORD = 1, 2
_MIN_WORD_COUNT = 20
_MAX_BROADCAST_WORD_LENGTH = 64
_MAX_WORD_SHAPES = 16_381
_CHUNK_BYTES = 4 << 20
_WARM_UP_STEP, _STEP = 512, 8_192
_ROWS_PER_BLOCK = 1_024
_COPIES_PER_SUM = 1_000

# A replica trained on this many tokens per weight row costs one byte per token to transfer.
_TOKENS_PER_ROW = 4 * (DIMENSIONS + 1)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``. The first ``own`` have dedicated units."""

    words: pa.Array
    counts: np.ndarray
    own: int
    shapes: int

    @property
    def units(self) -> int:
        return _FIRST_WORD + self.own + self.shapes

    def look_up(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (``len(self.words)`` if absent) and its unit id."""
        indices = (
            pc.index_in(words.strings(), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        unit_ids = indices + _FIRST_WORD
        rare_idx = np.flatnonzero(indices >= self.own)
        first = words.starts[rare_idx]
        last = words.ends[rare_idx] - 1
        shape = words.data[last].astype(np.int64)
        for step in range(3):
            shape = shape << 8 | words.data[np.minimum(first + step, last)]
        unit_ids[rare_idx] = _FIRST_WORD + self.own + shape % self.shapes
        return indices, unit_ids

    def streams(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            words = _tokenize(chunk)
            yield _stream(words, self.look_up(words)[1]).values


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has columns (word, n). ``tokens`` and ``distinct`` include the end token."""

    counts: DataFrame
    documents: int
    tokens: int
    distinct: int
    mass: float
    lexicon: Lexicon
    scorer: Scorer


def fit_language_model(
    docs: DataFrame,
    broadcast_words: int = BROADCAST_WORDS,
    warm_up_tokens: int = WARM_UP_TOKENS,
) -> LanguageModel:
    """Count words and train on every token of ``docs``, including duplicate and empty rows.

    The network is warmed up on a sample of ``warm_up_tokens``. Each task then trains a replica on
    its partition and the replicas are averaged, so the weights depend slightly on the partitioning.
    There is one replica per core, and more only if each gets enough text for the network's size.
    Counts are broadcast for words with dedicated units, and for rarer words up to a total of
    ``broadcast_words``; the remaining counts are looked up with a join.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count_words, "word STRING, n LONG")
    counts = stage(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_docs, n_tokens, n_distinct = counts.selectExpr(
        "coalesce(max(if(word = '', n, 0)), 0)", "coalesce(sum(n), 0)", "count(*)"
    ).first()
    counts = counts.filter("word != ''")
    lexicon = _build_lexicon(counts, n_tokens, broadcast_words)
    smoothed_counts = _compute_smoothed_counts(counts, lexicon, n_docs)
    frequencies = smoothed_counts / smoothed_counts.sum()

    warm_up_windows = _sample_windows(
        texts, lexicon, warm_up_tokens / max(n_tokens, 1), warm_up_tokens
    )
    network = Network.untrained(lexicon.units, np.random.default_rng(0))
    trainer = Trainer(
        network, frequencies, np.full(len(network.weights), 1, np.float32), 0
    )
    for window in warm_up_windows:
        trainer.step(window)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_replicas = max(n_cores, n_tokens // (_TOKENS_PER_ROW * len(network.weights)))
    network = _train(texts.coalesce(n_replicas), lexicon, frequencies, trainer)
    scorer = Scorer(network, frequencies)
    return LanguageModel(
        counts, n_docs, n_tokens, n_distinct, smoothed_counts.sum(), lexicon, scorer
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for each input row.

    ``score`` is the model's log10 probability of the text. ``base_score`` is that of a unigram
    model with add-0.5 smoothing, and ``n_known`` counts the tokens seen in training. A null or
    empty text is scored as just the end token. Duplicate rows and null ids are scored normally, and
    texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, (model.lexicon, model.scorer))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lexicon, scorer = model_bc.value
        log_counts = np.append(np.log10(lexicon.counts + 0.5), 0.0)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            words = _tokenize(chunk)
            indices, unit_ids = lexicon.look_up(words)
            stream = _stream(words, unit_ids)
            gain = np.add.reduceat(scorer.log_gains(stream.values), stream.offsets[:-1])
            common_log_sum = np.bincount(
                sizes_to_parent_indices(words.counts), log_counts[indices], len(chunk)
            )
            is_rare = indices == len(lexicon.words)
            rare_words = RaggedArray(
                words.strings().filter(is_rare),
                sizes_to_offsets(is_rare)[words.offsets],
            )
            yield chunk["doc_id"], words.counts + 1, gain / math.log(
                10
            ), common_log_sum, rare_words.to_arrow()

    schema = (
        "doc_id LONG, n_tokens LONG, gain DOUBLE, common DOUBLE, words ARRAY<STRING>"
    )
    scored_df = map_batches(docs.select("doc_id", "text"), score_partition, schema)
    scored_df = stage(scored_df.withColumn("line", F.monotonically_increasing_id()))
    rare_stats_df = (
        lookup_join(
            scored_df.selectExpr("line", "explode(words) AS word"), model.counts, "word"
        )
        .groupBy("line")
        .agg(
            F.expr("sum(log10(coalesce(n, 0) + 0.5D)) AS rare"),
            F.expr("count_if(n IS NULL) AS unknown"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_count_sum = F.expr("common + coalesce(rare, 0)") + math.log10(
        model.documents + 0.5
    )
    base_score = log_count_sum - n_tokens * math.log10(
        model.tokens + 0.5 * (model.distinct + 1)
    )
    score = log_count_sum - n_tokens * math.log10(model.mass) + F.col("gain")
    return scored_df.join(rare_stats_df, "line", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - F.expr("coalesce(unknown, 0)") - int(not model.documents)).alias(
            "n_known"
        ),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(chunk: pa.RecordBatch) -> WordSpans:
    return WordSpans(pc.ascii_lower(chunk["text"]))


def _stream(words: WordSpans, unit_ids: np.ndarray) -> RaggedArray:
    offsets = sizes_to_offsets(words.counts + CONTEXT_SIZE + 1)
    stream = np.full(offsets[-1], START, np.int32)
    stream[
        np.arange(len(unit_ids))
        + sizes_to_parent_indices(words.counts) * (CONTEXT_SIZE + 1)
        + CONTEXT_SIZE
    ] = unit_ids
    stream[offsets[1:] - 1] = _END
    return RaggedArray(stream, offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield word counts per chunk, using the empty string for the end token."""
    for chunk in text_chunks(batches, 2 * _CHUNK_BYTES):
        yield _tokenize(chunk).strings().value_counts().flatten()
        yield [""], [len(chunk)]


def _build_lexicon(counts: DataFrame, n_tokens: int, broadcast_words: int) -> Lexicon:
    """Select frequent words by a histogram cutoff, as a top-k would merge k rows per partition."""
    is_unit = F.col("n") >= _MIN_WORD_COUNT
    eligible_df = counts.filter(
        is_unit
        | F.expr(f"n > 1 AND octet_length(word) <= {_MAX_BROADCAST_WORD_LENGTH}")
    )
    count_bin = F.floor(16 * F.log2("n"))
    histogram = sorted(eligible_df.groupBy(count_bin).count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    cutoff = max(
        [
            0,
            *(
                row[0]
                for row, total in zip(histogram, totals)
                if total > broadcast_words
            ),
        ]
    )
    vocab = eligible_df.filter(is_unit | (count_bin > cutoff)).toArrow()
    vocab = vocab.sort_by("word").sort_by([("n", "descending")])
    words = vocab["word"].combine_chunks().cast(pa.large_string())
    n = vocab["n"].to_numpy()
    n_word_units = int((n >= _MIN_WORD_COUNT).sum())
    return Lexicon(words, n, n_word_units, min(_MAX_WORD_SHAPES, n_tokens // 100 | 1))


def _compute_smoothed_counts(
    counts: DataFrame, lexicon: Lexicon, n_docs: int
) -> np.ndarray:
    """Sum count + 0.5 over each unit's words. Each shape bucket includes one unseen word."""
    lexicon_bc = broadcast_model(counts.sparkSession, lexicon)

    def sum_by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(_coalesce_batches(batches), 8 * _CHUNK_BYTES):
            _, unit_ids = lexicon_bc.value.look_up(WordSpans(chunk["text"]))
            sums = np.bincount(unit_ids, chunk["n"].to_numpy() + 0.5)
            yield np.flatnonzero(sums), sums[sums > 0]

    sums = map_batches(
        counts.selectExpr("word AS text", "n"), sum_by_unit, "unit INT, mass DOUBLE"
    )
    sums = sums.groupBy("unit").agg(F.sum("mass").alias("mass")).toArrow()
    smoothed_counts = np.zeros(lexicon.units)
    smoothed_counts[sums["unit"].to_numpy()] = sums["mass"].to_numpy()
    smoothed_counts[_END] = n_docs + 0.5
    smoothed_counts[-lexicon.shapes :] += 0.5
    return smoothed_counts


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches of single words, since every lookup rebuilds the lexicon index."""
    return map(pa.concat_batches, batched(batches, 16))


def _sample_windows(
    texts: DataFrame, lexicon: Lexicon, fraction: float, max_tokens: int
) -> list[np.ndarray]:
    """Sample a ``fraction`` of the texts into shuffled windows with up to ``max_tokens`` targets."""
    lexicon_bc = broadcast_model(texts.sparkSession, lexicon)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for stream in lexicon_bc.value.streams(batches):
            yield [[window.tobytes() for window in iter_windows(stream, _WARM_UP_STEP)]]

    windows_df = map_batches(
        texts.sample(min(fraction, 1.0), seed=0), extract_windows, "units BINARY"
    )
    windows_df = windows_df.orderBy(F.xxhash64("units")).limit(
        max_tokens // _WARM_UP_STEP
    )
    return [np.frombuffer(row.units, np.int32) for row in windows_df.collect()]


def _train(
    texts: DataFrame,
    lexicon: Lexicon,
    frequencies: np.ndarray,
    warm_up_trainer: Trainer,
) -> Network:
    """Train one epoch and average the replicas, weighting input embeddings by unit counts."""
    # Larger batches sum to larger gradients, so scale the AdaGrad accumulator to avoid larger updates.
    grad_squares = warm_up_trainer.squares * (_STEP / _WARM_UP_STEP)
    state_bc = broadcast_model(
        texts.sparkSession,
        (lexicon, warm_up_trainer.network, frequencies, grad_squares),
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lexicon, *state = state_bc.value
        trainer = Trainer(*state, seed=1 + TaskContext.get().partitionId())
        unit_counts = np.zeros(lexicon.units)
        for stream in lexicon.streams(batches):
            unit_counts += np.bincount(stream, minlength=len(unit_counts))
            for window in iter_windows(stream, _STEP):
                trainer.step(window)
        if unit_counts.any():
            merge_weights = np.full(
                (len(trainer.squares), 1), unit_counts.sum(), np.float32
            )
            merge_weights[: len(unit_counts), 0] = unit_counts
            for block, start in enumerate(
                range(0, len(merge_weights), _ROWS_PER_BLOCK)
            ):
                row_slice = slice(start, start + _ROWS_PER_BLOCK)
                rows = np.hstack(
                    [
                        trainer.network.weights[row_slice] * merge_weights[row_slice],
                        merge_weights[row_slice],
                    ]
                )
                yield [block], [rows.tobytes()]

    schema = "block INT, rows BINARY"
    # Use a two-level tree aggregation so that no single task has to sum every replica.
    group_id = F.expr(f"spark_partition_id() div {_COPIES_PER_SUM}")
    blocks_df = (
        map_batches(texts, train_partition, schema)
        .withColumn("team", group_id)
        .repartition("block", "team")
    )
    blocks_df = map_batches(blocks_df, _sum_blocks, schema).repartition("block")
    weights = warm_up_trainer.network.weights.copy()
    for block, rows in map_batches(blocks_df, _sum_blocks, schema).collect():
        rows = np.frombuffer(rows, np.float32).reshape(-1, DIMENSIONS + 1)
        updated = np.flatnonzero(rows[:, -1])
        weights[block * _ROWS_PER_BLOCK + updated] = (
            rows[updated, :-1] / rows[updated, -1:]
        )
    return Network(weights, lexicon.units)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, rows in zip(batch["block"].to_pylist(), batch["rows"]):
            values = np.frombuffer(rows.as_buffer(), np.float32).astype(np.float64)
            sums[block] = sums.get(block, 0) + values
    yield list(sums), [values.astype(np.float32).tobytes() for values in sums.values()]
