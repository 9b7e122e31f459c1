"""Pack tokenized documents into fixed-size sequences with bulk-synchronous best-fit bin packing.

Pieces and gaps (the free space in open sequences) are range-sorted by size. In descending size
order, gaps are pushed onto a stack and each piece pops the top one, which is the smallest that
fits. The stack height at every size follows from two histograms of ``capacity`` bins, so each task
can match its own gaps to pieces independently. Ties between gaps or between pieces are broken by
rank. The free space is then updated and the step repeats for the unassigned pieces. This takes
about ten iterations, regardless of corpus size.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordhub.llm.batches import (
    Columns,
    nest_row,
    map_batches,
    broadcast_model,
    text_chunks,
    unnest_row,
)
from recordhub.llm.words import (
    RaggedArray,
    WordCache,
    WordSpans,
    binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    sizes_to_parent_indices,
    sizes_to_local_indices,
)
from recordhub.operators.ordering import number_rows
from recordhub.scratch import stage

CAPACITY = 2048

_ID = np.dtype("<u4")
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")
_WORDS_PER_CALL = 512
_SLOTS_PER_BATCH = 1 << 20


class _Encoder:
    """Encodes texts as token ids, caching by word if the tokenizer discards whitespace."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._endings = {ending: self._encode_text(ending) for ending in ("", ".", ",")}
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        probe = " It's  ONE\ttext,\r\n2 unQuenchable Éclairs.\v\f"
        can_cache_words = b"".join(
            self._encode_words(probe.split())
        ) == self._encode_text(probe)
        self._cache = WordCache(self._encode_words) if can_cache_words else None

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        parts = (
            [(letter, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)
        )
        return "".join(part for part, _ in parts)

    def _encode_text(self, text: str | None) -> bytes:
        ids = self._tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array(ids, _ID).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode each word, with a fast path for plain Latin words.

        Normalization and pre-tokenization dominate the runtime, but for a plain word they reduce to
        a per-character translation.
        """
        tokenize = self._tokenizer.model.tokenize
        encoded = {}
        for match in filter(None, map(_PLAIN_WORD.fullmatch, words)):
            ids = [token.id for token in tokenize(match[1].translate(self._spelling))]
            encoded[match.string] = (
                struct.pack(f"<{len(ids)}I", *ids) + self._endings[match[2]]
            )
        for batch in batched(
            [word for word in words if word not in encoded], _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, _ID).tobytes()
            byte_offsets = _ID.itemsize * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            encoded.update(
                zip(
                    batch,
                    (
                        ids[start:stop]
                        for start, stop in pairwise(byte_offsets.tolist())
                    ),
                )
            )
        return [encoded[word] for word in words]

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._cache is None:
            ids = to_ragged_bytes(
                pa.array(map(self._encode_text, texts.to_pylist()), pa.large_binary())
            )
            offsets = ids.offsets
        else:
            words = WordSpans(texts)
            encoded, indices = self._cache.look_up(words)
            ids = to_ragged_bytes(pa.array(encoded, pa.large_binary()).take(indices))
            offsets = ids.offsets[words.offsets]
        return RaggedArray(ids.values.view(_ID), offsets // _ID.itemsize)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of at most ``capacity``.

    Returns one row (doc_id, piece, start, length, ids) per piece. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. ``start`` is the piece's token offset
    in the document, and ``ids`` holds its token ids as little-endian 32-bit integers. A null or
    empty text produces only the EOS token. Duplicate rows and null ids are processed like any
    others. Other columns are ignored, and empty input gives an empty result.
    """
    encoder_bc = broadcast_model(docs.sparkSession, _Encoder(tokenizer_path))

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches, 2 << 20):
            tokens = encoder_bc.value.encode(chunk["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_token_id)
            doc_lengths = tokens.sizes + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = sizes_to_parent_indices(piece_counts)
            piece_idx = sizes_to_local_indices(piece_counts)
            lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
            piece_bytes = binary_array(ids, _ID.itemsize * sizes_to_offsets(lengths))
            yield chunk["doc_id"].take(
                doc_idx
            ), piece_idx, piece_idx * capacity, lengths, piece_bytes

    schema = "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    return map_batches(docs.select("doc_id", "text"), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Ties in length are broken by ``doc_id`` and ``piece``, nulls first, so the result is
    deterministic. Duplicate rows each get their own position. A length outside 1 to ``capacity``
    raises ``ValueError``. Output columns overwrite existing columns of the same name, and empty
    input gives an empty result.
    """
    spark = pieces.sparkSession
    staged = nest_row(
        pieces, F.expr("coalesce(length, 0) AS length"), "doc_id", "piece"
    )
    staged = stage(staged.withColumn("line", F.monotonically_increasing_id()))
    pending_counts = _histogram(staged, "length", capacity)
    next_rank = sizes_to_offsets(pending_counts)[:-1]
    gaps = spark.range(0).selectExpr("id AS sequence_id", "0 AS free")
    assignments = spark.range(0).selectExpr(
        "id AS sequence_id", "id AS turn", "id AS offset"
    )
    num_sequences = 0
    while pending_counts.any():
        gaps = gaps.filter(F.col("free") >= int(np.flatnonzero(pending_counts)[0]))
        gap_counts = _histogram(gaps, "free", capacity)
        num_new = _min_additional_sequences(pending_counts, gap_counts)
        new_sequences = spark.range(num_sequences, num_sequences + num_new).select(
            "id", F.lit(capacity)
        )
        gap_counts[capacity] += num_new
        num_sequences += num_new

        step = _PackingStep.plan(pending_counts, gap_counts, next_rank)
        ranked_gaps = number_rows(
            gaps.union(new_sequences), ["free", "sequence_id"], "rank"
        )
        step_result = stage(map_batches(ranked_gaps, step.run, _PackingStep.SCHEMA))
        gaps = step_result.select("sequence_id", "free")
        assignments = assignments.union(
            step_result.selectExpr("sequence_id", "inline(arrays_zip(turns, offsets))")
        )
        assigned_counts = step.high - step.low
        pending_counts = pending_counts - assigned_counts
        next_rank = next_rank + assigned_counts

    # Rank pieces without their token payload so that it is shuffled only once, in the final join.
    ranked_pieces = number_rows(
        staged.drop("row"), ["length", "doc_id", "piece", "line"], "turn"
    )
    positions = ranked_pieces.join(assignments, "turn").select(
        "line", "sequence_id", "offset"
    )
    packed = staged.select("line", "row").join(positions, "line")
    return unnest_row(packed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (whole, part) -> concat(whole, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _histogram(df: DataFrame, size: str, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    bucket = F.expr(f"if({size} BETWEEN 1 AND {capacity}, {size}, 0)")
    for value, count in df.groupBy(bucket).count().collect():
        counts[value] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} rows have a {size} outside 1 to {capacity}")
    return counts


def _min_additional_sequences(
    pending_counts: np.ndarray, gap_counts: np.ndarray
) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending pieces.

    Using a lower bound avoids opening unnecessary sequences. Pieces of at least a given length only
    fit into gaps at least that long, which gives a bound by both total length and piece count.
    """
    sizes = np.arange(len(pending_counts))
    capacity, lower_bound = sizes[-1], 0
    for min_length in np.flatnonzero(pending_counts):
        excess_tokens = (pending_counts[min_length:] - gap_counts[min_length:]) @ sizes[
            min_length:
        ]
        excess_pieces = pending_counts[min_length:].sum() - gap_counts[min_length:] @ (
            sizes[min_length:] // min_length
        )
        lower_bound = max(
            lower_bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_length)),
        )
    return int(lower_bound)


@dataclass(frozen=True)
class _PackingStep:
    """The plan each task needs to run one packing iteration. Every array is indexed by size.

    ``slots`` is how many times a gap can hold the longest piece that fits it, so that several short
    pieces can be assigned in one iteration. ``high`` and ``low`` are the heights of the slot stack
    before and after the pieces of each size are assigned. ``next_turn`` is the rank of the next
    unassigned piece.
    """

    SCHEMA = "sequence_id LONG, free INT, turns ARRAY<LONG>, offsets ARRAY<LONG>"

    gaps: np.ndarray
    slots: np.ndarray
    high: np.ndarray
    low: np.ndarray
    next_turn: np.ndarray

    @classmethod
    def plan(
        cls, pending_counts: np.ndarray, gap_counts: np.ndarray, next_rank: np.ndarray
    ) -> _PackingStep:
        sizes = np.arange(len(pending_counts))
        longest_fit = np.maximum.accumulate(np.where(pending_counts > 0, sizes, 0))
        slots = np.where(longest_fit > 0, sizes // np.maximum(longest_fit, 1), 0)
        surplus = np.cumsum((gap_counts * slots - pending_counts)[::-1])
        low = (surplus - np.minimum(np.minimum.accumulate(surplus), 0))[::-1]
        return cls(
            gap_counts,
            slots,
            np.append(low[1:], 0) + gap_counts * slots,
            low,
            next_rank,
        )

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunk_size = max(1, _SLOTS_PER_BATCH // int(self.slots.max()))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield self._fill(batch[start : start + chunk_size])

    def _fill(self, batch: pa.RecordBatch) -> Columns:
        free = batch["free"].to_numpy()
        gap_ranks = batch["rank"].to_numpy() - sizes_to_offsets(self.gaps)[free]
        gap_idx, slot_idx = sizes_to_parent_indices(
            self.slots[free]
        ), sizes_to_local_indices(self.slots[free])
        size = free[gap_idx]
        level = self.high[size] - 1 - slot_idx * self.gaps[size] - gap_ranks[gap_idx]
        length = self._successors(size, level)
        gap_idx, level, length = (
            values[length > 0] for values in (gap_idx, level, length)
        )

        piece_ranks = self.next_turn[length] + self.high[length] - 1 - level
        list_offsets = sizes_to_offsets(np.bincount(gap_idx, minlength=len(free)))
        cum_lengths = sizes_to_offsets(length)
        capacity = len(self.gaps) - 1
        offsets = (
            capacity
            - free[gap_idx]
            + cum_lengths[:-1]
            - cum_lengths[list_offsets[gap_idx]]
        )
        list_columns = (
            RaggedArray(values, list_offsets).to_arrow()
            for values in (piece_ranks, offsets)
        )
        return (
            batch["sequence_id"],
            free - np.diff(cum_lengths[list_offsets]),
            *list_columns,
        )

    def _successors(self, size: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Return the length of the piece assigned to each slot, or -1 if the slot is unused.

        This is the first length, in descending order, at which the stack drops to the slot's level.
        """
        length = np.empty(len(size), np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(size, prepend=-1)), len(size)]
        ):
            min_heights = np.minimum.accumulate(self.low[size[start] :: -1])
            length[start:stop] = size[start] - np.searchsorted(
                -min_heights, -level[start:stop]
            )
        return length
