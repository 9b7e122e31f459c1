"""Count greedy WordPiece tokens in linear time without materializing the tokens.

Naive longest-match tokenization backtracks after every token. Here the vocabulary is a trie whose
nodes store two values for handling a mismatch: the number of tokens to emit (*failure pops*) and
the node representing the remaining suffix (*failure link*). Each byte is therefore read only once
(Song et al., "Fast WordPiece Tokenization", EMNLP 2021).
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordhub.llm.batches import (
    Columns,
    map_texts,
    broadcast_model,
    with_struct_fields,
)
from recordhub.llm.words import WordCache, WordSpans, sizes_to_offsets

_WORD_START, _IN_WORD, _NO_MATCH = 0, 1, -1


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation tokens, encoded as UTF-8."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_word_pieces(cls, tokens: Iterable[str], prefix: str = "##") -> Vocabulary:
        """Build a vocabulary from WordPiece tokens, where ``prefix`` marks continuation tokens."""
        tokens = list(tokens)
        return cls(
            frozenset(t.encode() for t in tokens if not t.startswith(prefix)),
            frozenset(
                t.removeprefix(prefix).encode() for t in tokens if t.startswith(prefix)
            ),
        )

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """Load a byte-level ``.tiktoken`` file, treating space-prefixed tokens as word-initial.

        Any single-byte token can also start a word, so no word is out of vocabulary.
        """
        tokens = [
            base64.b64decode(token) for token in Path(path).read_bytes().split()[::2]
        ]
        space_prefixed = {token for token in tokens if token.startswith(b" ")}
        initial = {token[1:] for token in space_prefixed} | {
            t for t in tokens if len(t) == 1
        }
        return cls(frozenset(initial), frozenset(tokens) - space_prefixed)


class Automaton:
    """Vocabulary trie with separate roots for word-initial and continuation tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._edges: dict[int, int] = {}
        terminal_nodes = {
            self._insert(_WORD_START, token) for token in vocabulary.initial
        }
        terminal_nodes |= {
            self._insert(_IN_WORD, token) for token in vocabulary.continuing
        }
        self._links = [_NO_MATCH] * (len(self._edges) + 2)
        self._pops = [0] * len(self._links)
        self._link_nodes(terminal_nodes)

    def _insert(self, node: int, token: bytes) -> int:
        for byte in token:
            node = self._edges.setdefault(node << 8 | byte, len(self._edges) + 2)
        return node

    def _link_nodes(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pops breadth-first, since links point to shallower nodes."""
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, child in self._edges.items():
            children.setdefault(edge >> 8, []).append((edge & 255, child))
        queue = deque([_WORD_START, _IN_WORD])
        while queue:
            parent = queue.popleft()
            for byte, child in children.get(parent, ()):
                queue.append(child)
                if child in terminal_nodes:
                    self._links[child], self._pops[child] = _IN_WORD, 1
                    continue
                node = self._links[parent]
                pops = self._pops[parent]
                while node != _NO_MATCH and node << 8 | byte not in self._edges:
                    node, pops = self._links[node], pops + self._pops[node]
                if node != _NO_MATCH:
                    self._links[child], self._pops[child] = (
                        self._edges[node << 8 | byte],
                        pops,
                    )

    def count(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        get_child = self._edges.get
        links = self._links
        pops = self._pops
        node, n_tokens = _WORD_START, 0
        for byte in word.encode():
            while (child := get_child(node << 8 | byte)) is None:
                node, n_tokens = links[node], n_tokens + pops[node]
                if node == _NO_MATCH:
                    return 0
            node = child
        while node not in (_IN_WORD, _NO_MATCH):
            node, n_tokens = links[node], n_tokens + pops[node]
        return n_tokens if node == _IN_WORD else 0

    def count_all(self, words: list[str]) -> list[int]:
        return list(map(self.count, words))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    An out-of-vocabulary word counts as one unknown token, and there is no maximum word length.
    Null and empty texts get counts of 0. Only ``text`` is read, so duplicate rows and null IDs are
    counted normally. Existing columns with these names are replaced. Empty input returns no rows.
    """
    cache = broadcast_model(
        docs.sparkSession, WordCache(Automaton(vocabulary).count_all)
    )

    def count_batch(texts: pa.Array) -> Columns:
        words = WordSpans(texts)
        counts, indices = cache.value.look_up(words)
        token_counts = np.array(counts, np.int64)[indices]
        n_known, n_unknown = (
            np.diff(sizes_to_offsets(x)[words.offsets])
            for x in (token_counts, token_counts == 0)
        )
        return words.counts, n_known + n_unknown, n_unknown

    schema = "n_words LONG, n_tokens LONG, n_unknown LONG"
    return with_struct_fields(docs, map_texts(count_batch, schema, "text"))
