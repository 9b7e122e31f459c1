import random

import pytest

from recordhub.llm import queries
from recordhub.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, to_dicts, create_df, read_table_rows


def reference_passage_dedup(rows, window_size):
    """Yield each row's ID, remaining words and removed word count, using an index of all windows."""
    rows, first_doc_by_window = [
        (doc_id, split_words(text)) for doc_id, text in rows
    ], {}
    for doc_id, words in sorted(rows):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window_size))
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(removed_indices)


def cuts(result_df):
    return [
        (row["doc_id"], split_words(row["text"]), row["removed_words"])
        for row in to_dicts(result_df)
    ]


@pytest.mark.parametrize(
    ("length", "crowd"), [(2, 4_096), (10, 4_096), (10, 3), (50, 5)]
)
def test_removes_exactly_the_repeated_windows(spark, length, crowd):
    rng = random.Random(length + crowd)
    passages = [generate_words(rng, rng.randint(1, 2 * length)) for _ in range(6)]
    texts = [
        " ".join(generate_words(rng, rng.randrange(60), 2)) for _ in range(30)
    ] + EDGE_CASE_TEXTS * 2
    for _ in range(200):
        parts = [
            rng.choice([*passages, generate_words(rng, 3)])[rng.randrange(3) :]
            for _ in range(4)
        ]
        texts.append(rng.choice(" \n").join(word for part in parts for word in part))
    rows = [(rng.randrange(-100, 400), text) for text in texts]
    result_df = remove_repeated_passages(
        create_df(spark, rows, DOCUMENT_SCHEMA), length, crowd
    )
    assert_rows(cuts(result_df), reference_passage_dedup(rows, length))


def test_reports_spans_preserves_whitespace_and_handles_nulls(spark):
    rows = [
        (1, "a b c"),
        (2, "é😀\ta\nb  c \nd\r\na b c"),
        (None, "a b c"),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    result_df = remove_repeated_passages(docs, 3)
    assert result_df.columns == [*docs.columns, "removed_words", "spans"]
    expected = [(*row, "mine", 0, []) for row in rows if row[0] != 2]
    expected.append((2, "é😀\td\r\n", "mine", 6, [(3, 11), (14, 19)]))
    assert_rows([(*row[:3], *row[-2:]) for row in result_df.collect()], expected)


def test_query_deduplicates_passages_in_every_document(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    assert_rows(
        cuts(queries.deduplicated_passages(spark, data_dir)),
        reference_passage_dedup(rows, 50),
    )
