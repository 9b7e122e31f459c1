"""Deobfuscate words such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Obfuscation is modelled as a noisy channel that substitutes look-alikes for letters, inserts
separators and repeats letters. Each candidate decoding of a span is a path through a lattice, and
the Viterbi algorithm finds the most likely path under the channel model and a character n-gram
model of the corpus. Most words need no change, so a vectorised prefilter selects the spans to
decode. A second pass merges words that were split by spaces, such as ``id iot``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.llm.batches import Columns, map_batches, text_chunks
from recordhub.llm.words import WordSpans, binary_array, to_ragged_bytes

# The letters that each digit or symbol commonly stands for in leetspeak.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"

# Channel penalties, in nats, for decoding a look-alike as a letter, dropping a separator,
# collapsing a doubled character, and shortening a run of three or more.
_SWAP = 1.0
_JOIN = 0.5
_UNDOUBLE = 6.0
_SHORTEN = 0.5

# Nearly all spaces are intentional, so words are merged only if that saves at least this many nats.
_REPAIR_COST = _UNDOUBLE

# Symbol ids of the character model: a to z, then these. Non-ASCII characters share the last three.
_BREAK = 26
_DIGIT = 27
_SIGN = 28
_FOREIGN = 29
_SYMBOLS = 32
_NGRAM_ORDER = 4
_N_STATES = _SYMBOLS ** (_NGRAM_ORDER - 1)
_CACHE_SIZE = 100_000


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a")
    if not character.isascii():
        return _FOREIGN + ord(character) % 64 % 3
    return (
        _DIGIT if character.isdigit() else _SIGN if character in LOOK_ALIKES else _BREAK
    )


# The last UTF-8 byte of a character holds its code point modulo 64, which determines its symbol.
_BYTE_TO_SYMBOL = np.array(
    [_char_to_symbol(chr(byte)) for byte in range(256)], np.int32
)
_IS_LETTER = (_BYTE_TO_SYMBOL < _BREAK) | (_BYTE_TO_SYMBOL >= _FOREIGN)
_LOOK_ALIKE = _build_byte_mask("".join(LOOK_ALIKES))
_SEPARATOR = _build_byte_mask(SEPARATORS)


class Deobfuscator:
    """A Viterbi decoder backed by a character 4-gram model with Witten-Bell smoothing."""

    def __init__(self, counts: np.ndarray) -> None:
        counts = counts.reshape([_SYMBOLS] * _NGRAM_ORDER)
        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        probs_after_break = []
        for order in range(1, _NGRAM_ORDER + 1):
            observed = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
            n_types = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
            probs = (observed + n_types * probs) / (
                observed.sum(axis=-1, keepdims=True) + n_types
            )
            probs_after_break.append(probs[_BREAK])
        # Reset the context at word boundaries so that spans can be decoded independently.
        probs[:, _BREAK], probs[:, :, _BREAK] = (
            probs_after_break[2],
            probs_after_break[1],
        )
        self._costs = -np.log(probs).astype(np.float32).ravel()
        self._decoded: dict[bytes, bytes] = {}

    @classmethod
    def fit(cls, docs: DataFrame) -> Deobfuscator:
        """Fit on 4-gram counts: at most about a million rows, regardless of corpus size."""
        totals = map_batches(docs.select("text"), _count_ngrams, "gram INT, n LONG")
        totals = totals.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
        counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
        return cls(counts)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace each suspect span with its most likely decoding."""
        lower = pc.utf8_lower(texts.cast(pa.string())).fill_null("")
        return self._rewritten(
            self._rewritten(lower, _find_suspect_ranges), _find_split_words
        )

    def _rewritten(
        self, texts: pa.Array, find_spans: Callable[..., tuple[np.ndarray, ...]]
    ) -> pa.Array:
        # Append a newline to separate each text's last word from the next text's first.
        words = WordSpans(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        starts, ends = find_spans(words, self._costs)
        data = words.data.tobytes()
        parts = []
        cursor = 0
        offset_shifts = [0]
        for start, end in zip(starts.tolist(), ends.tolist()):
            parts += [data[cursor:start], self._remembered(data[start:end])]
            offset_shifts.append(offset_shifts[-1] + len(parts[-1]) - (end - start))
            cursor = end
        offsets = words.texts.offsets
        offsets = offsets + np.array(offset_shifts)[np.searchsorted(starts, offsets)]
        restored = np.frombuffer(b"".join([*parts, data[cursor:]]), np.uint8)
        return pc.binary_slice(binary_array(restored, offsets), 0, -1).cast(
            pa.large_string()
        )

    def _remembered(self, span: bytes) -> bytes:
        decoded = self._decoded.get(span) or self.decode(span.decode()).encode()
        if len(span) <= 64 and len(self._decoded) < _CACHE_SIZE:
            self._decoded[span] = decoded
        return decoded

    def cost(self, span: str) -> float:
        """Return the negative log probability of a lowercase span delimited by whitespace."""
        total, ngram = 0.0, _BREAK
        for character in span + " ":
            ngram = ngram % _N_STATES * _SYMBOLS + _char_to_symbol(character)
            total += float(self._costs[ngram])
        return total

    def decode(self, span: str) -> str:
        """Return the decoding that minimises ``cost`` plus the channel penalties."""
        costs = memoryview(self._costs)
        paths = {_BREAK: (0.0, None)}
        for arcs in build_lattice(span):
            next_paths = {}
            for output, penalty in arcs:
                symbols = list(map(_char_to_symbol, output))
                for state, (cost, backpointer) in paths.items():
                    for symbol in symbols:
                        ngram = state * _SYMBOLS + symbol
                        cost = cost + costs[ngram]
                        state = ngram % _N_STATES
                    if state not in next_paths or cost + penalty < next_paths[state][0]:
                        next_paths[state] = cost + penalty, (backpointer, output)
            paths = next_paths
        best_state = min(
            paths, key=lambda s: paths[s][0] + costs[s * _SYMBOLS + _BREAK]
        )
        backpointer, outputs = paths[best_state][1], []
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return "".join(reversed(outputs))


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (output, channel penalty) arcs for each run of identical characters."""
    for character, run in groupby(span):
        length = len(list(run))
        lengths = {1: {1: 0.0}, 2: {2: 0.0, 1: _UNDOUBLE}}.get(length)
        lengths = lengths or {length: 0.0, 2: _SHORTEN, 1: _SHORTEN}
        candidates = {character: 0.0} | dict.fromkeys(
            LOOK_ALIKES.get(character, ""), _SWAP
        )
        arcs = [
            (c * n, sub_cost + del_cost)
            for c, sub_cost in candidates.items()
            for n, del_cost in lengths.items()
        ]
        yield [*arcs, ("", _JOIN * length)] if character in SEPARATORS else arcs


def _find_suspect_ranges(
    words: WordSpans, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of words, and runs of spaced-out letters, that may be obfuscated."""
    data = np.pad(words.data, (1, 5))
    is_letter = _IS_LETTER.take(data)
    is_leet = _LOOK_ALIKE.take(data)

    idx = np.flatnonzero(is_leet)
    substituted = idx[is_letter[idx + 1] | is_letter[idx - 1] & (data[idx] != ord("!"))]
    idx = np.flatnonzero(_SEPARATOR.take(data) & (data != ord(" ")))
    split = idx[
        (is_letter[idx - 1] | is_leet[idx - 1])
        & (is_letter[idx + 1] | is_leet[idx + 1])
    ]
    split = split[is_letter[split - 1] | is_letter[split + 1]]
    eq_lead1 = data[1:] == data[:-1]
    eq_lead2 = data[2:] == data[:-2]
    idx = np.flatnonzero(
        eq_lead2[:-3] & (eq_lead1[:-4] | eq_lead2[1:-2] & eq_lead2[2:-1] & eq_lead2[3:])
    )
    repeated = idx[is_letter[idx] & (eq_lead1[idx] | (data[idx] >= 0xC0))]

    is_suspect = np.zeros(len(words.starts), bool)
    positions = np.concatenate(
        [substituted - 1, split - 1, repeated - 1, _find_doubled_letters(words, costs)]
    )
    is_suspect[np.searchsorted(words.starts, positions, "right") - 1] = True

    # Three or more single characters, however far apart, form one span if any is a letter.
    first = words.starts + 1
    is_single = words.ends - words.starts == 1 + (data[first] >= 0xC0)
    is_single &= is_letter[first] | is_leet[first]
    can_end_run = (
        is_single
        | (words.ends - words.starts == 2) & is_letter[first] & ~is_letter[first + 1]
    )
    joins_prev = np.zeros(len(first) + 1, bool)
    joins_prev[1:-1] = is_single[:-1] & can_end_run[1:]
    joins_prev[words.offsets] = False
    joins_prev[1:-1] &= joins_prev[:-2] | joins_prev[2:]
    span_ids = np.cumsum(~joins_prev[:-1])
    joins_prev[:-1] &= np.bincount(span_ids, is_letter[first])[span_ids] > 0
    is_suspect |= joins_prev[:-1] | joins_prev[1:]
    return (
        words.starts[is_suspect & ~joins_prev[:-1]],
        words.ends[is_suspect & ~joins_prev[1:]],
    )


def _find_doubled_letters(words: WordSpans, costs: np.ndarray) -> np.ndarray:
    """Return the byte positions of doubled letters that the decoder may collapse.

    Pairs close enough to share an n-gram cannot be scored independently, so they are always decoded.
    """
    positions, symbols = _characters(words.data)
    last_bytes = words.data.take(positions)
    idx = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    idx = idx[_IS_LETTER[last_bytes[idx]]]
    shares_ngram = np.diff(idx, append=len(last_bytes) + _NGRAM_ORDER) <= _NGRAM_ORDER
    return positions[
        idx[
            shares_ngram
            | (_compute_deletion_gain(costs, symbols, idx + 1, idx + 2) >= _UNDOUBLE)
        ]
    ]


def _find_split_words(
    words: WordSpans, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of word sequences that are much more likely without their spaces."""
    positions, symbols = _characters(words.data)
    edges = np.diff(words.data.take(positions) == ord(" "), prepend=False, append=False)
    starts, ends = np.flatnonzero(edges).reshape(-1, 2).T
    is_split = _compute_deletion_gain(costs, symbols, starts, ends) >= _REPAIR_COST
    starts = positions[starts[is_split]]
    ends = positions[ends[is_split] - 1] + 1

    next_word = np.searchsorted(words.starts, ends)
    is_word_gap = (np.r_[-1, words.ends][next_word] == starts) & (
        np.r_[words.starts, -1][next_word] == ends
    )
    joins_prev = np.zeros(len(words.starts) + 1, bool)
    joins_prev[next_word[is_word_gap]] = True
    return (
        words.starts[joins_prev[1:] & ~joins_prev[:-1]],
        words.ends[joins_prev[:-1] & ~joins_prev[1:]],
    )


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's last byte position, and the symbol ids padded with ``_BREAK``."""
    positions = np.flatnonzero(np.roll(data, -1) >> 6 != 2)
    symbols = _BYTE_TO_SYMBOL.take(data.take(positions))
    return positions, np.pad(symbols, _NGRAM_ORDER, constant_values=_BREAK)


def _compute_deletion_gain(
    costs: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the cost saved by deleting each run of identical characters instead of keeping one."""
    ngram_without = np.zeros(len(starts), np.int32)
    for step in range(1, _NGRAM_ORDER):
        ngram_without = ngram_without * _SYMBOLS + symbols[step:].take(starts)
    ngram_with = ngram_without * _SYMBOLS + symbols[_NGRAM_ORDER:].take(starts)
    gain = costs.take(ngram_with)
    for step in range(_NGRAM_ORDER - 1):
        symbol = symbols[_NGRAM_ORDER + step :].take(ends)
        ngram_with, ngram_without = (
            (ngram & _N_STATES - 1) * _SYMBOLS + symbol
            for ngram in (ngram_with, ngram_without)
        )
        gain += costs.take(ngram_with) - costs.take(ngram_without)
    return gain


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for chunk in text_chunks(batches):
        texts = to_ragged_bytes(pc.utf8_lower(chunk["text"]))
        data = np.insert(
            texts.values, np.repeat(texts.offsets, _NGRAM_ORDER - 1), ord(" ")
        )
        ngrams = symbols = _BYTE_TO_SYMBOL.take(data[data < 0xC0])
        for shift in range(1, _NGRAM_ORDER):
            ngrams = ngrams[:-1] * _SYMBOLS + symbols[shift:]
        counts += np.bincount(ngrams, minlength=len(counts))
    yield np.flatnonzero(counts), counts[counts > 0]
