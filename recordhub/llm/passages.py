"""Deduplicate passages across documents using a sparse suffix array.

Every window of ``min_words`` words selects its minimizer: the suffix whose leading words, its
*anchor*, have the smallest hash. Identical windows select the same position, so indexing about one
suffix in sixteen is enough to find them all. Suffixes whose anchor occurs in several documents are
sorted by the words after the anchor and, separately, by the words before it. Comparing adjacent
suffixes in both orders extends each match to the right and left, which identifies exactly the
windows that also occur in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordhub.llm.batches import (
    Columns,
    attach,
    nest_row,
    mark_group_starts,
    map_batches,
    map_texts,
    text_chunks,
    unnest_row,
    rebatch_by_group,
)
from recordhub.llm.words import (
    WordSpans,
    binary_array,
    to_ragged_bytes,
    hash_runs,
    mix64,
    sizes_to_parent_indices,
    sizes_to_local_indices,
)
from recordhub.operators.joins import lookup_join
from recordhub.scratch import stage

MIN_WORDS = 50
HOT_ANCHOR_THRESHOLD = 2_048

# Key each text by id and content hash to distinguish rows that share an id.
_TEXT_KEY = ["doc_id", "version"]
_RUN_KEY = ["anchor", "part"]
_CODE = np.dtype(">u4")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Returns every row with its updated ``text``, ``removed_words`` and ``spans``, the (start, end)
    code point offsets of the removed passages in the original text. Matching is case-sensitive but
    ignores differences in whitespace, and trailing whitespace is removed with each passage.
    Duplicates within a document, or between rows that share an id, are retained. Null and short
    texts are unchanged. Rows with a null id are unchanged and excluded from matching. Long texts
    are not truncated, output columns overwrite existing columns of the same name, and empty input
    gives an empty result.

    Hot anchors with more than ``crowd`` suffixes are salted across tasks, which does not affect the
    result.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    keyed_docs = nest_row(
        docs, F.col("doc_id").cast("long"), F.hash("text").alias("version")
    )
    texts = keyed_docs.filter("doc_id IS NOT NULL").select(*_TEXT_KEY, "row.text")
    ranges = _find_repeated_ranges(texts, _SuffixMatcher(min_words), crowd)
    with_ranges = attach(
        keyed_docs, ranges, _TEXT_KEY, row_bytes="64 + length(ranges)", rescan=True
    )

    schema = (
        "text STRING, removed_words LONG, spans ARRAY<STRUCT<start: LONG, end: LONG>>"
    )
    cleaned = map_texts(
        _remove_ranges, schema, F.expr("if(ranges IS NULL, NULL, row.text)"), "ranges"
    )
    return unnest_row(
        with_ranges.withColumn("cut", cleaned),
        text=F.coalesce("cut.text", "row.text"),
        removed_words=F.col("cut.removed_words"),
        spans=F.col("cut.spans"),
    )


def _find_repeated_ranges(
    texts: DataFrame, matcher: _SuffixMatcher, crowd: int
) -> DataFrame:
    """Return the word ``ranges`` to remove from each text, as sorted pairs of 32-bit integers."""
    anchors = stage(map_batches(texts, matcher.anchors, matcher.ANCHORS))
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.expr("min(doc_id) < max(doc_id) AS shared"),
            F.expr(f"ceil(count(*) / {crowd}) AS parts"),
        )
        .filter("shared")
    )
    salt_expr = "if(parts = 1, 0, 1 + pmod(xxhash64(doc_id, place), parts))"
    candidates = (
        lookup_join(anchors, shared_anchors, "anchor", "inner")
        .groupBy(_TEXT_KEY)
        .agg(F.expr(f"collect_set(shiftleft({salt_expr}, 32) + place) AS wanted"))
    )
    candidate_texts = attach(
        texts, candidates, _TEXT_KEY, "inner", "64 + 8 * size(wanted)"
    )
    contexts = map_batches(candidate_texts, matcher.contexts, matcher.CONTEXTS)
    partitioned = contexts.repartition(*_RUN_KEY).sortWithinPartitions(*_RUN_KEY)
    matches = stage(map_batches(partitioned, matcher.compare, matcher.MATCHES))

    # Each salt bucket leaves only its earliest document per window unresolved, so compare those
    # across buckets.
    first_doc_id = F.min("doc_id").over(Window.partitionBy("anchor", "window"))
    cross_bucket_matches = (
        matches.filter("window IS NOT NULL")
        .withColumn("first", first_doc_id)
        .filter("doc_id > first")
    )
    range_expr = "shiftleft(cast(start AS LONG), 32) + stop"
    hex_ranges_expr = f"transform(array_sort(collect_set({range_expr})), pair -> lpad(hex(pair), 16, '0'))"
    return (
        matches.filter("window IS NULL")
        .union(cross_bucket_matches.drop("first"))
        .groupBy(_TEXT_KEY)
        .agg(F.expr(f"unhex(array_join({hex_ranges_expr}, '')) AS ranges"))
    )


@dataclass(frozen=True)
class _SuffixMatcher:
    """Executor-side logic for finding duplicate windows of ``window`` words."""

    ANCHORS = "anchor LONG, doc_id LONG, version INT, place INT"
    CONTEXTS = f"{ANCHORS}, part INT, context BINARY"
    MATCHES = "doc_id LONG, version INT, start INT, stop INT, anchor LONG, window LONG"

    window: int

    @property
    def width(self) -> int:
        """Anchor length in words, long enough to make chance matches rare."""
        return max(1, 2 * self.window // 5)

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its anchor."""
        return self.window - self.width

    def _select(self, words: WordSpans, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each minimizer's word index, anchor hash, and left and right window extents."""
        indices = np.arange(max(0, len(hashes) - self.width + 1))
        anchors = hash_runs(hashes, indices, indices + self.width)
        rolling_min = anchors >> 32 << 32 | indices.view(np.uint64)
        covered = 1
        while step := min(covered, self.reach + 1 - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step

        window_counts = np.maximum(words.counts - self.window + 1, 0)
        starts = np.repeat(words.offsets[:-1], window_counts) + sizes_to_local_indices(
            window_counts
        )
        minimizers = rolling_min[starts].astype(np.uint32).astype(np.int64)
        first = np.flatnonzero(np.diff(minimizers, prepend=-1))
        last = np.flatnonzero(np.diff(minimizers, append=-1))
        word_idx = minimizers[first]
        return (
            word_idx,
            anchors[word_idx].view(np.int64),
            word_idx - starts[first],
            starts[last] + self.reach - word_idx,
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            words = WordSpans(chunk["text"])
            word_idx, anchors, _, _ = self._select(words, words.hashes())
            doc_idx = np.searchsorted(words.offsets, word_idx, "right") - 1
            yield anchors, *(
                chunk[key].take(doc_idx) for key in _TEXT_KEY
            ), word_idx - words.offsets[doc_idx]

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield candidate suffixes with hash codes for the words before and after the anchor.

        Codes are ordered nearest first, and are 0 at positions outside all of the suffix's windows.
        """
        steps = np.arange(self.reach)
        for chunk in text_chunks(batches):
            words = WordSpans(chunk["text"])
            hashes = words.hashes()
            codes = (hashes >> 32 | 1).astype(_CODE)
            minimizers = self._select(words, hashes)
            parent_indices = sizes_to_parent_indices(
                chunk["wanted"].value_lengths().to_numpy()
            )
            candidates = chunk["wanted"].flatten().to_numpy()
            for start in range(0, len(candidates), HOT_ANCHOR_THRESHOLD):
                doc_idx = parent_indices[start : start + HOT_ANCHOR_THRESHOLD]
                salt, position = np.divmod(
                    candidates[start : start + HOT_ANCHOR_THRESHOLD], 1 << 32
                )
                minimizer_idx = np.searchsorted(
                    minimizers[0], words.offsets[doc_idx] + position
                )
                word_idx, anchors, left, right = (
                    values[minimizer_idx, None] for values in minimizers
                )
                context_idx = np.hstack(
                    [word_idx - 1 - steps, word_idx + self.width + steps]
                )
                context = codes.take(context_idx, mode="clip")
                context[np.hstack([steps >= left, steps >= right])] = 0
                packed = binary_array(
                    context, context[0].nbytes * np.arange(len(doc_idx) + 1)
                )
                keys = (chunk[key].take(doc_idx) for key in _TEXT_KEY)
                yield anchors.ravel(), *keys, position, salt, packed

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the ranges that also occur in an earlier document of the same (anchor, part) group.

        For salted anchors, also yield the remaining windows for comparison across salt buckets.
        """
        for batch in rebatch_by_group(batches, _RUN_KEY):
            group_ids = np.cumsum(mark_group_starts(batch, _RUN_KEY))
            doc_order = np.argsort(batch["doc_id"].to_numpy(), kind="stable")
            yield from self._matches(batch.take(doc_order), group_ids[doc_order])

    def _matches(self, batch: pa.RecordBatch, run: np.ndarray) -> Iterator[Columns]:
        anchor, doc_id, version, position, salt = (
            column.to_numpy() for column in batch.columns[:5]
        )
        context = (
            to_ragged_bytes(batch["context"])
            .values.view(_CODE)
            .reshape(len(run), 2, -1)
        )
        before = _SortedSuffixes(run, context[:, 0])
        after = _SortedSuffixes(run, context[:, 1])
        start, stop = np.zeros((2, len(run)), np.int32)
        unresolved = []
        for left in range(self.reach + 1):
            right = self.reach - left
            rows = np.flatnonzero((before.lengths >= left) & (after.lengths >= right))
            window_keys = (
                before.kinds(left)[rows] * (len(run) + 1) + after.kinds(right)[rows]
            )
            _, first_idx, inverse = np.unique(
                window_keys, return_index=True, return_inverse=True
            )
            is_duplicate = doc_id[rows] > doc_id[rows[first_idx]][inverse]
            duplicate_rows = rows[is_duplicate]
            start[duplicate_rows] = position[duplicate_rows] - left
            stop[duplicate_rows] = np.maximum(
                stop[duplicate_rows], start[duplicate_rows] + self.window
            )

            rows = rows[~is_duplicate & (salt[rows] > 0)]
            window_hash = mix64(before.digest(rows, left)) + after.digest(rows, right)
            unresolved.append((rows, position[rows] - left, window_hash.view(np.int64)))

        rows = np.flatnonzero(stop)
        yield doc_id[rows], version[rows], start[rows], stop[rows], *[
            pa.nulls(len(rows))
        ] * 2
        rows, start, window_hash = map(np.concatenate, zip(*unresolved))
        yield doc_id[rows], version[rows], start, start + self.window, anchor[
            rows
        ], window_hash


class _SortedSuffixes:
    """Suffixes sorted by the words on one side of their anchor, with a longest common prefix array."""

    def __init__(self, run: np.ndarray, codes: np.ndarray) -> None:
        self._codes = codes
        self.lengths = np.count_nonzero(codes, axis=1)
        sort_keys = np.column_stack([run, codes]).astype(_CODE)
        order = np.argsort(sort_keys.view(f"S{sort_keys[0].nbytes}").ravel())
        self._rank = np.argsort(order)
        equals_previous = sort_keys[order[1:]] == sort_keys[order[:-1]]
        self._shared = (
            np.r_[0, np.logical_and.accumulate(equals_previous, axis=1).sum(axis=1)] - 1
        )

    def kinds(self, prefix_length: int) -> np.ndarray:
        """Return each suffix's equivalence class id, by group and first ``prefix_length`` words."""
        return np.cumsum(self._shared < prefix_length)[self._rank]

    def digest(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        multipliers = mix64(np.arange(1, prefix_length + 1, dtype=np.uint64))
        return self._codes[rows, :prefix_length].astype(np.uint64) @ multipliers


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> Columns:
    words = WordSpans(texts)
    cleaned_texts = [None] * len(texts)
    removed_counts = [0] * len(texts)
    spans = [[]] * len(texts)
    for doc_idx, packed in enumerate(ranges.to_pylist()):
        if packed is None:
            continue
        start, stop = np.frombuffer(packed, _CODE).reshape(-1, 2).T.astype(np.int64)
        stop = np.maximum.accumulate(stop)
        is_disjoint = start[1:] > stop[:-1]
        start = start[np.r_[True, is_disjoint]]
        stop = stop[np.r_[is_disjoint, True]]

        text_start, text_end = words.texts.offsets[doc_idx : doc_idx + 2]
        word_starts = np.append(
            words.starts[words.offsets[doc_idx] : words.offsets[doc_idx + 1]], text_end
        )
        split_offsets = word_starts[np.column_stack([start, stop]).ravel()] - text_start
        parts = [
            part.tobytes().decode()
            for part in np.split(words.data[text_start:text_end], split_offsets)
        ]
        part_ends = np.cumsum(list(map(len, parts))).tolist()
        cleaned_texts[doc_idx], removed_counts[doc_idx] = "".join(parts[::2]), int(
            (stop - start).sum()
        )
        spans[doc_idx] = list(zip(part_ends[::2], part_ends[1::2]))
    return cleaned_texts, removed_counts, spans
