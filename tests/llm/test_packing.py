import bisect
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordhub.llm import packing, queries
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    bag,
    to_dicts,
    create_df,
    settings,
    read_table_rows,
)

PIECE_SCHEMA = "doc_id LONG, piece INT, length LONG"


def reference_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_valid_packing(rows, capacity, tolerance_factor):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    assert len(sequence_lengths) <= tolerance_factor * best_fit_decreasing(
        [row["length"] for row in rows], capacity
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ é ́x a<|endoftext|>b \x1c\x85 12",
        "a " * 15,
        "a " * 16,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    path = queries.tokenizer_file(name)
    assert_rows(
        packing.tokenize_into_pieces(docs, path, 16), reference_pieces(rows, path, 16)
    )


def test_packing_is_efficient_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lengths = [rng.choice([1, 1, 100, 34, rng.randint(1, 100)]) for _ in range(3_000)]
    rows = [(i, 0, length) for i, length in enumerate(lengths)] + [(None, None, 7)] * 9
    pieces_df = with_conflicting_columns(create_df(spark, rows, PIECE_SCHEMA))
    packed_rows = packing.pack_pieces(pieces_df, 100).collect()
    assert bag(row[:-2] for row in packed_rows) == bag(pieces_df.collect())
    assert_valid_packing(packed_rows, 100, 1.01)
    with settings(spark, LARGE_DATA_CONF):
        assert bag(packing.pack_pieces(pieces_df.repartition(3), 100).collect()) == bag(
            packed_rows
        )


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    rows = [(i, 0, 1 + i % 3, bytes([i]) * 4 * (1 + i % 3)) for i in range(12)]
    packed_df = packing.pack_pieces(
        create_df(spark, rows, f"{PIECE_SCHEMA}, ids BINARY"), 4
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in to_dicts(packing.build_sequences(packed_df))
    }
    assert len(sequences) == 6
    for row in to_dicts(packed_df):
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_token_column_is_pruned_before_ranking(spark, monkeypatch):
    ranked_schemas = []
    original_number_rows = packing.number_rows

    def number_rows_spy(df, *args):
        ranked_schemas.append(df.schema.simpleString())
        return original_number_rows(df, *args)

    monkeypatch.setattr(packing, "number_rows", number_rows_spy)
    rows = [(None, 0, 2, bytes([i]) * 8) for i in range(6)]
    packed_rows = to_dicts(
        packing.pack_pieces(create_df(spark, rows, f"{PIECE_SCHEMA}, ids BINARY"), 4)
    )
    assert ranked_schemas and not any("binary" in schema for schema in ranked_schemas)
    assert_rows([list(row.values())[:4] for row in packed_rows], rows)
    assert_valid_packing(packed_rows, 4, 1)


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert packing.pack_pieces(create_df(spark, [], PIECE_SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="2 rows have a length outside"):
        packing.pack_pieces(
            create_df(spark, [(1, 0, 2049), (2, 0, None)], PIECE_SCHEMA)
        )


def test_query_packs_every_document(spark, data_dir):
    packed_rows = to_dicts(queries.packed_pieces(spark, data_dir))
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(data_dir, "documents")
    ]
    pieces = reference_pieces(rows, queries.tokenizer_file("word_bpe_49k.json"), 2048)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert_rows([list(row.values())[:5] for row in packed_rows], expected)
    assert_valid_packing(packed_rows, 2048, 1.005)
