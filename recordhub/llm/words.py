"""Vectorized word splitting, hashing and shingling for batches of text, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class RaggedArray:
    """Flattened variable-length lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each flattened element's parent list index, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sizes_to_local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its own list, given the list sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def to_ragged_bytes(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each string's bytes, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def binary_array(
    data: np.ndarray, offsets: np.ndarray, arrow_type=pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from ``data``, with values delimited by byte ``offsets``."""
    buffers = [
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, [None, *buffers])


class WordSpans:
    """Word boundaries in a batch of texts. A word is a run of bytes matching ``is_word_byte``."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> None:
        self.texts = to_ragged_bytes(texts)
        self.data = self.texts.values
        self._solid = is_word_byte.take(self.data)
        is_continuation = np.zeros(len(self.data) + 1, bool)
        is_continuation[1:-1] = self._solid[1:] & self._solid[:-1]
        is_continuation[self.texts.offsets] = False
        self.starts = np.flatnonzero(self._solid & ~is_continuation[:-1])
        self.ends = np.flatnonzero(self._solid & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        offsets = sizes_to_offsets(self.ends - self.starts)
        return binary_array(self.data[self._solid], offsets, pa.large_string())

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, processing eight bytes at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = ends - starts
    first_block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(
        lengths.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64) ^ first_block
    )
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending_idx] - offset
        block = (
            blocks[starts[pending_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] ^ block)
        pending_idx = pending_idx[remaining > 8]
    for i in pending_idx.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each short range of word hashes using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def shingles(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's hashed shingles of ``shingle_size`` words, after ASCII lowercasing.

    A shorter text produces a single shingle of all its words. A text with no words produces none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(words.counts, shingle_size)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    starts = np.repeat(words.offsets[:-1], shingle_counts) + sizes_to_local_indices(
        shingle_counts
    )
    hashes = hash_runs(
        words.hashes(), starts, starts + np.repeat(shingle_sizes, shingle_counts)
    )
    return RaggedArray(hashes, sizes_to_offsets(shingle_counts))


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct ``shingles`` in ascending order."""
    hashes = shingles(texts, shingle_size)
    for values in hashes.lists():
        values.sort()
    is_first = np.ones(len(hashes.values) + 1, bool)
    is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_first[hashes.offsets] = True
    return RaggedArray(
        hashes.values[is_first[:-1]], sizes_to_offsets(is_first)[hashes.offsets]
    )


class WordCache:
    """Memoize an expensive function for short words, with a soft limit of ``capacity`` entries.

    Frequent words tend to appear early, so eviction keeps the oldest ``capacity // 2`` entries.
    """

    def __init__(
        self, compute: Callable[[list[str]], list], capacity: int = 300_000
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def look_up(self, words: WordSpans) -> tuple[list, np.ndarray]:
        """Return the results for the distinct words and each input word's index into them."""
        cache = self._known
        if len(cache) > self._capacity:
            for word in list(islice(cache, self._capacity // 2, None)):
                del cache[word]
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, distinct_words))
        miss_idx = [i for i, result in enumerate(results) if result is None]
        uncached = [distinct_words[i] for i in miss_idx]
        for i, word, result in zip(
            miss_idx, uncached, self._compute(uncached), strict=True
        ):
            results[i] = result
            if len(word) <= _LONG_WORD_BYTES:
                cache[word] = result
        return results, encoded.indices.to_numpy()
