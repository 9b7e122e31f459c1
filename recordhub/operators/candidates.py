"""Task-local index for matching record batches against many filters without a cross join.

A record can only match a filter if it contains all of the filter's literal substrings. An
Aho-Corasick automaton per column finds all literals in one pass. Each filter is then evaluated only
on the records containing its rarest literal. Filters without literals need only a length check.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordhub.functions.calls import SEARCHED_COLUMNS

# Approximate number of (filter, record) candidates evaluated at once, to bound worker memory.
_CANDIDATES_PER_BATCH = 1_000_000
_CHARACTERS_PER_BATCH = 4_000_000
_MAX_COMPILED_PATTERNS = 32_768
_PAGE_ROWS_PER_BATCH = 250_000
_RECORDS_PER_BATCH = 10_000

# Size of the bitmap marking which records in a batch contain the most frequently checked literals.
_TABLE_CELLS = 8_000_000

# The automaton uses about 60 bytes per character, so only a prefix of each literal is indexed.
_PREFIX_LENGTH = 8


class FilterMatcher:
    """Index over a filter table with ``filter_id``, ``spans``, ``pages`` and one term per column.

    A term is a struct of ``literals``, ``length`` and, if it has wildcards, ``regex``. Only
    ``match`` uses ``spans`` and ``pages``. A page requests the filter's matches at positions
    [``low``, ``high``) for a ``search``. A span gives a ``bucket`` to scan, the position of its
    ``first`` match, and the positions [``low``, ``high``) that pages can read from it.
    """

    def __init__(self, filters: pa.RecordBatch) -> None:
        self.ids = filters["filter_id"]
        terms = [filters[name] for name in SEARCHED_COLUMNS]
        self._finders = []
        filter_indices = []
        literal_ids = []
        self._n_literals = 0
        for term in terms:
            encoded = term.field("literals").flatten().dictionary_encode()
            filter_indices.append(
                term.field("literals").value_parent_indices().to_numpy()
            )
            literal_ids.append(encoded.indices.to_numpy() + self._n_literals)
            self._finders.append(_LiteralMatcher(encoded.dictionary, self._n_literals))
            self._n_literals += len(encoded.dictionary)
        stride = max(self._n_literals, 1)
        pair_keys = np.unique(
            np.concatenate(filter_indices) * stride + np.concatenate(literal_ids)
        )
        self._literals = pair_keys % stride
        self._anchored, self._sizes = np.unique(pair_keys // stride, return_counts=True)
        self._firsts = _start_offsets(self._sizes)

        self._regexes = [term.field("regex") for term in terms]
        self._has_regex = [np.array(regex.is_valid()) for regex in self._regexes]
        self._by_lengths: dict[tuple[int, ...], list[int]] = defaultdict(list)
        min_lengths = np.column_stack([term.field("length") for term in terms])
        for filter_index in np.delete(np.arange(len(filters)), self._anchored).tolist():
            self._by_lengths[tuple(min_lengths[filter_index].tolist())].append(
                filter_index
            )

        self._spans = filters["spans"].flatten()
        self._span_owners = filters["spans"].value_parent_indices().to_numpy()
        self._pages = filters["pages"].flatten()
        self._page_owners = filters["pages"].value_parent_indices().to_numpy()

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield match counts by filter and ``bucket`` as columns (filter_id, bucket, n)."""
        return chain.from_iterable(map(self._count, batches))

    def match(
        self, batches: Iterable[pa.RecordBatch], shares: Mapping[int, int], share: int
    ) -> Iterator[tuple]:
        """Yield each page's matches as columns (search, place, remaining record columns).

        Each bucket must arrive complete, in order and in its own batches. Its pages are split into
        ``shares[bucket]`` shards, one by default, and only shard ``share`` is processed.
        """
        for bucket, group in groupby(
            filter(len, batches), lambda batch: batch["bucket"][0].as_py()
        ):
            yield from self._match(
                group, *self._asked_of(bucket, share, shares.get(bucket, 1))
            )

    def _count(
        self, records: pa.RecordBatch
    ) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
        buckets = records["bucket"].dictionary_encode()
        codes = buckets.indices.to_numpy()
        stride = len(buckets.dictionary)

        def decode_counts(keys: np.ndarray, counts: np.ndarray) -> tuple:
            return (
                self.ids.take(keys // stride),
                buckets.dictionary.take(keys % stride),
                counts,
            )

        for filter_indices, length_mask in self._long_enough(records):
            matched_codes, counts = np.unique(codes[length_mask], return_counts=True)
            keys = (filter_indices[:, None] * stride + matched_codes).ravel()
            yield decode_counts(keys, np.tile(counts, len(filter_indices)))
        for filter_indices, rows in self._with_literals(records):
            filter_indices, rows = self._confirmed(records, filter_indices, rows)
            yield decode_counts(
                *np.unique(filter_indices * stride + codes[rows], return_counts=True)
            )

    def _asked_of(
        self, bucket: int, share: int, n_shards: int
    ) -> tuple[np.ndarray, ...]:
        """Return each filter's first position in a bucket and the page ranges for one shard."""
        in_bucket = np.array(self._spans.field("bucket")) == bucket
        first, end = np.zeros((2, len(self.ids)), np.int64)
        first[self._span_owners[in_bucket]] = self._spans.field("first").to_numpy()[
            in_bucket
        ]
        end[self._span_owners[in_bucket]] = self._spans.field("high").to_numpy()[
            in_bucket
        ]
        lower = first[self._page_owners]
        upper = end[self._page_owners]
        low, high = (
            self._pages.field(n).to_numpy().clip(lower, upper) for n in ("low", "high")
        )
        # Group pages that end early in the bucket, so most shards can stop matching early.
        by_end = np.argsort((high - lower) / np.maximum(upper - lower, 1), stable=True)
        sizes = (high - low)[by_end]
        excluded_pages = by_end[
            _start_offsets(sizes) * n_shards // max(sizes.sum(), 1) != share
        ]
        low[excluded_pages] = high[excluded_pages] = 0
        return first, low, high

    def _match(
        self,
        batches: Iterable[pa.RecordBatch],
        next_position: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Iterator[tuple]:
        n_pages = np.bincount(self._page_owners, minlength=len(self.ids))
        page_offsets = _start_offsets(n_pages)
        end_position = np.zeros_like(next_position)
        np.maximum.at(end_position, self._page_owners, high * (low < high))
        for records in batches:
            payload = records.drop_columns([*SEARCHED_COLUMNS, "bucket"])
            for filter_indices, rows in self._pairs(
                records, next_position < end_position
            ):
                # A filter's matches are contiguous in rows, and each page is a slice of them.
                matched, starts, counts = np.unique(
                    filter_indices, return_index=True, return_counts=True
                )
                pages = _runs(page_offsets[matched], n_pages[matched])
                start, count, first = (
                    np.repeat(values, n_pages[matched])
                    for values in (starts, counts, next_position[matched])
                )
                next_position[matched] += counts
                skipped = np.clip(low[pages] - first, 0, count)
                sizes = np.clip(high[pages] - first, 0, count) - skipped
                for chunk in _batch_by_cost(sizes, _PAGE_ROWS_PER_BATCH):
                    page_indices = np.repeat(pages[chunk], sizes[chunk])
                    positions = _runs(first[chunk] + skipped[chunk], sizes[chunk])
                    selected_rows = rows[
                        _runs(start[chunk] + skipped[chunk], sizes[chunk])
                    ]
                    yield from self._by_record(
                        page_indices, positions, selected_rows, payload
                    )

    def _by_record(
        self,
        pages: np.ndarray,
        positions: np.ndarray,
        rows: np.ndarray,
        records: pa.RecordBatch,
    ) -> Iterator[tuple]:
        """Yield page rows as columns, keeping copies of a record adjacent for compression."""
        order = np.argsort(rows, stable=True)
        for start in range(0, len(order), _RECORDS_PER_BATCH):
            chunk = order[start : start + _RECORDS_PER_BATCH]
            searches = self._pages.field("search").take(pages[chunk])
            yield searches, positions[chunk], *records.take(rows[chunk]).columns

    def _pairs(self, records: pa.RecordBatch, is_active: np.ndarray) -> Iterator[tuple]:
        """Yield the indices of active filters and their matching rows, both ascending."""
        if not is_active.any():
            return
        for filter_indices, length_mask in self._long_enough(records):
            rows = np.flatnonzero(length_mask)
            for filter_index in filter_indices[is_active[filter_indices]]:
                yield np.full(len(rows), filter_index), rows
        for filter_indices, rows in self._with_literals(records, is_active):
            yield self._confirmed(records, filter_indices, rows)

    def _long_enough(
        self, records: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield literal-free filters grouped by minimum lengths, with a mask of matching rows."""
        lengths = np.column_stack(
            [pc.utf8_length(records[name]) for name in SEARCHED_COLUMNS]
        )
        for min_lengths, filter_indices in self._by_lengths.items():
            yield np.array(filter_indices), (lengths >= min_lengths).all(axis=1)

    def _with_literals(
        self, records: pa.RecordBatch, is_active: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield filter and row indices where the row contains all of the filter's literals."""
        n_rows = len(records)
        if not n_rows or not len(self._anchored):
            return
        column_hits = (
            matcher.hits(records[c])
            for matcher, c in zip(self._finders, SEARCHED_COLUMNS)
        )
        hits = np.sort(np.concatenate(list(chain.from_iterable(column_hits))))
        hits = hits[np.diff(hits, prepend=-1) != 0]
        counts = np.bincount(hits // n_rows, minlength=self._n_literals)
        hit_rows = hits % n_rows
        hit_offsets = _start_offsets(counts)

        def lookup_rows(literal_ids: np.ndarray) -> np.ndarray:
            # Hits are sorted by literal, so each literal's rows are contiguous.
            return hit_rows[_runs(hit_offsets[literal_ids], counts[literal_ids])]

        # Prune early: the more filters there are, the smaller the fraction with any hit in a batch.
        has_hits = counts[self._literals[self._firsts]] > 0
        eligible = np.flatnonzero(
            has_hits if is_active is None else has_hits & is_active[self._anchored]
        )
        offsets = self._firsts[eligible]
        sizes = self._sizes[eligible]
        literal_ids = self._literals[_runs(offsets, sizes)]
        frequency_keys = counts[literal_ids] * len(counts) + literal_ids
        n_candidates, anchors = np.divmod(
            np.minimum.reduceat(frequency_keys, _start_offsets(sizes)), len(counts)
        )
        secondary = np.maximum.reduceat(frequency_keys, _start_offsets(sizes)) % len(
            counts
        )

        # Most candidates fail on a second literal, and a bitmap is much faster than binary search.
        # Slot 0 accepts every record and is used for literals without a slot of their own.
        probe_counts = np.bincount(secondary, n_candidates * (sizes > 1), len(counts))
        probed = np.flatnonzero(probe_counts)
        indexed = probed[np.argsort(-probe_counts[probed])[: _TABLE_CELLS // n_rows]]
        slots = np.zeros_like(counts)
        bitmap = np.zeros((len(indexed) + 1, n_rows), bool)
        slots[indexed] = np.arange(1, len(bitmap))
        bitmap[0] = bitmap[
            np.repeat(slots[indexed], counts[indexed]), lookup_rows(indexed)
        ] = True

        for chunk in _batch_by_cost(n_candidates * sizes, _CANDIDATES_PER_BATCH):
            rows = lookup_rows(anchors[chunk])
            passed = np.flatnonzero(
                bitmap[np.repeat(slots[secondary[chunk]], n_candidates[chunk]), rows]
            )
            candidates = np.repeat(chunk, n_candidates[chunk])[passed]
            rows = rows[passed]
            multi_literal = np.flatnonzero(sizes[candidates] > 1)
            n_required = sizes[candidates[multi_literal]]
            pairs = np.repeat(multi_literal, n_required)
            required = (
                self._literals[_runs(offsets[candidates[multi_literal]], n_required)]
                * n_rows
                + rows[pairs]
            )
            failed = pairs[~_isin_sorted(required, hits)]
            yield self._anchored[eligible[np.delete(candidates, failed)]], np.delete(
                rows, failed
            )

    def _confirmed(
        self, records: pa.RecordBatch, filter_indices: np.ndarray, rows: np.ndarray
    ) -> tuple:
        """Return the candidate pairs that also match the filter's wildcard patterns."""
        is_match = np.ones(len(filter_indices), bool)
        for name, regexes, has_regex in zip(
            SEARCHED_COLUMNS, self._regexes, self._has_regex
        ):
            pairs = np.flatnonzero(has_regex[filter_indices] & is_match)
            distinct, repeats = np.unique(filter_indices[pairs], return_counts=True)
            patterns = np.fromiter(
                map(self._compile, regexes.take(distinct).to_pylist()), object
            )
            values = records[name].to_numpy(zero_copy_only=False)[rows[pairs]]
            is_match[pairs] = np.fromiter(
                map(re.Pattern.match, patterns.repeat(repeats), values), bool
            )
        return filter_indices[is_match], rows[is_match]

    @cached_property
    def _compile(self) -> Callable[[str], re.Pattern]:
        """Cached ``re.compile``; the built-in cache is too small to keep patterns across batches."""
        return lru_cache(_MAX_COMPILED_PATTERNS)(re.compile)


class _LiteralMatcher:
    """Finds distinct ``literals``, with IDs starting at ``first``, in the values of one column.

    An automaton matches their prefixes. Each prefix match then needs one lookup per distinct
    literal length, regardless of how many literals share the prefix.
    """

    def __init__(self, literals: pa.Array, first: int) -> None:
        self._literals, self._first = literals, first
        encoded = pc.utf8_slice_codeunits(
            literals, 0, _PREFIX_LENGTH
        ).dictionary_encode()
        self._heads = encoded.dictionary
        self._head_of = encoded.indices.to_numpy()
        self._head_lengths = np.array(pc.utf8_length(self._heads), np.int8)
        self._as_literal = pc.index_in(self._heads, literals)
        lengths = np.array(pc.utf8_length(literals))
        long_literals = np.stack([self._head_of, lengths])[:, lengths > _PREFIX_LENGTH]
        prefixes, self._lengths = np.unique(long_literals, axis=1)
        self._n_lengths = np.bincount(prefixes, minlength=len(self._heads))
        self._characters = np.bincount(prefixes, self._lengths, len(self._heads))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Build the automaton lazily, since (de)serializing it takes several times its memory."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for prefix_id, prefix in enumerate(self._heads):
            automaton.add_word(prefix.as_py(), prefix_id)
        automaton.make_automaton()
        return automaton

    def hits(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield ``literal_id * n_rows + row`` for each occurrence of a literal within one value."""
        if not len(self._literals):
            return
        text = "".join(column.to_numpy(zero_copy_only=False))
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        ends, prefixes = matches[::2] + 1, matches[1::2]
        starts = ends - self._head_lengths[prefixes]
        row_ends = np.array(pc.utf8_length(column), np.int64).cumsum()
        rows = np.searchsorted(row_ends, starts, "right")

        def encode_hits(literals: pa.Array, selection: np.ndarray) -> np.ndarray:
            literal_ids = np.array(literals.drop_null(), np.int64) + self._first
            return (
                literal_ids * len(column)
                + rows[selection][np.array(literals.is_valid(), bool)]
            )

        in_bounds = ends <= row_ends[rows]
        yield encode_hits(self._as_literal.take(prefixes[in_bounds]), in_bounds)
        for chunk in _batch_by_cost(self._characters[prefixes], _CHARACTERS_PER_BATCH):
            counts = self._n_lengths[prefixes[chunk]]
            indices = np.repeat(chunk, counts)
            ends = (
                starts[indices]
                + self._lengths[
                    _runs(_start_offsets(self._n_lengths)[prefixes[chunk]], counts)
                ]
            )
            in_bounds = ends <= row_ends[rows[indices]]
            spans = zip(starts[indices[in_bounds]], ends[in_bounds])
            substrings = pa.array(
                [text[start:end] for start, end in spans], self._literals.type
            )
            # index_in hashes its entire value set, so pass only the literals with these prefixes.
            candidates = pa.array(
                np.flatnonzero(np.isin(self._head_of, prefixes[chunk], kind="table"))
            )
            candidate_indices = pc.index_in(substrings, self._literals.take(candidates))
            yield encode_hits(candidates.take(candidate_indices), indices[in_bounds])


def _batch_by_cost(costs: np.ndarray, target_cost: int) -> list[np.ndarray]:
    """Split the indices of positive costs into batches totaling about ``target_cost`` each."""
    indices = np.flatnonzero(costs)
    return np.split(
        indices,
        np.flatnonzero(np.diff(_start_offsets(costs[indices]) // target_cost)) + 1,
    )


def _start_offsets(sizes: Sequence[int]) -> np.ndarray:
    sizes = np.asarray(sizes, np.int64)
    return sizes.cumsum() - sizes


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    return np.arange(sizes.sum()) + np.repeat(starts - _start_offsets(sizes), sizes)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
