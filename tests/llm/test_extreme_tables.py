"""Tests for texts that exceed a task's chunk size, and for empty tables."""

import random

import pytest

from recordhub.llm import fingerprints, language_model, packing, queries
from recordhub.llm.batches import CHUNK_BYTES
from recordhub.llm.near_duplicates import find_near_duplicates
from recordhub.llm.passages import remove_repeated_passages
from recordhub.llm.token_counts import Vocabulary, count_tokens
from tests.llm.corpus import documents, generate_words
from tests.support import assert_rows

WORD_COUNT = CHUNK_BYTES // 2
LONG_TEXT = " ".join(generate_words(random.Random(1), WORD_COUNT, 10))


def scored(docs):
    return language_model.score_texts(docs, language_model.fit_language_model(docs))


def pieces(docs):
    pieces_df = packing.tokenize_into_pieces(
        docs, queries.tokenizer_file("word_bpe_49k.json")
    )
    return pieces_df.groupBy("doc_id").sum("length")


def counted(docs):
    return count_tokens(
        docs, Vocabulary.from_word_pieces(["w", *(f"##{n}" for n in range(10))])
    )


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (scored, "n_known", [WORD_COUNT + 1, WORD_COUNT + 2]),
        (pieces, "sum(length)", [2 * WORD_COUNT + 1, 2 * WORD_COUNT + 2]),
        (counted, "n_tokens", [2 * WORD_COUNT, 2 * WORD_COUNT + 1]),
        (find_near_duplicates, "component_id", [0, 0]),
        (remove_repeated_passages, "text", [LONG_TEXT, "end"]),
    ],
    ids=["language_model", "packing", "token_counts", "near_duplicates", "passages"],
)
def test_handles_oversized_texts_and_empty_input(spark, operator, column, expected):
    result_df = operator(documents(spark, [LONG_TEXT, f"{LONG_TEXT} end"]))
    assert_rows(result_df.select("doc_id", column), enumerate(expected))
    assert operator(documents(spark, [])).collect() == []


def test_fingerprint_does_not_truncate_long_text(spark):
    padding = "the same words over and over " * (CHUNK_BYTES // 10)
    fingerprints_df = fingerprints.fingerprint(
        documents(spark, [padding, f"{padding} and something new"])
    )
    assert fingerprints_df.select("fingerprint").distinct().count() == 2
