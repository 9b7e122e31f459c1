from hypothesis import given, settings
from hypothesis import strategies as st

from recordhub.llm import queries
from recordhub.llm.token_counts import Automaton, Vocabulary, count_tokens
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, create_df, read_table_rows


def count_greedy_pieces(word, vocabulary):
    """Count word pieces by brute-force longest-prefix matching. Return 0 for an unknown word."""
    remaining, num_pieces, allowed = word.encode(), 0, vocabulary.initial
    while remaining:
        match_lengths = [
            n
            for n in range(1, min(len(remaining), 130) + 1)
            if remaining[:n] in allowed
        ]
        if not match_lengths:
            return 0
        remaining, num_pieces, allowed = (
            remaining[max(match_lengths) :],
            num_pieces + 1,
            vocabulary.continuing,
        )
    return num_pieces


def reference_token_counts(text, vocabulary):
    piece_counts = [count_greedy_pieces(word, vocabulary) for word in split_words(text)]
    return (
        len(piece_counts),
        sum(piece_counts) + piece_counts.count(0),
        piece_counts.count(0),
    )


VOCABULARIES = st.frozensets(st.text("abé", max_size=5).map(str.encode), max_size=14)


@settings(max_examples=400)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=12),
)
def test_automaton_counts_match_greedy_reference(initial, continuing, words):
    for extra_pieces in (set(), {b"a", b"b"}):
        vocabulary = Vocabulary(initial | extra_pieces, continuing | extra_pieces)
        assert Automaton(vocabulary).count_all(words) == [
            count_greedy_pieces(w, vocabulary) for w in words
        ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    vocabulary = Vocabulary.from_word_pieces("a abcdx ##b ##c ##cdy ##dz x ##x".split())
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "abcdz abcdq"), (9, "abc"), (9, "abc")]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMNS)
    expected = [
        (i, text, *passthrough_values, *reference_token_counts(text, vocabulary))
        for i, text in rows
    ]
    assert reference_token_counts("abcdz abcdq", vocabulary) == (2, 5, 1)
    assert_rows(count_tokens(docs, vocabulary).collect(), expected)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_query_counts_tokens_in_every_document(spark, data_dir):
    vocabulary = Vocabulary.from_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table_rows(data_dir, "documents")
    expected = [
        (doc["doc_id"], *reference_token_counts(doc["text"], vocabulary))
        for doc in docs
    ]
    assert_rows(queries.word_piece_counts(spark, data_dir), expected)
