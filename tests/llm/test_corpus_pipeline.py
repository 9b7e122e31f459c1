"""The insult in these texts is made up for the tests."""

import random

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from recordhub.llm import packing, queries
from recordhub.scratch import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import create_arrow_table, bag, write_empty_tables, create_df

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)

    def generate_text(num_words):
        return " ".join("".join(rng.sample("bcfghkmnpr", 4)) for _ in range(num_words))

    texts = {i: generate_text(120) + " idiot" * (i % 5 == 0) for i in range(150)}
    passage = " ".join(texts[3].split()[20:80])
    texts |= {200: texts[1], 201: texts[2] + " more", 202: f"kept {passage} too"}
    texts[203] = " ".join(texts[6].split()[:55])
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (i, t, None, [None, "a"][i % 2], t and len(t) or 0) for i, t in texts.items()
    ]
    rows += [rows[4], (None, None, None, None, None)]
    labels = create_arrow_table(
        [(i, int(i % 5 == 0)) for i in range(100)], "doc_id LONG, toxic INT"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    docs = input_df = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    results = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    clean_ids, deduped_ids, trimmed_ids, mixed_ids, packed_ids = (
        bag(row[:1] for row in output) for output in results
    )

    assert bag(row[:1] for row in rows) - clean_ids == bag(
        (i,) for i in range(0, 150, 5)
    )
    assert clean_ids - deduped_ids == bag([(4,), (200,), (201,)])
    assert deduped_ids - trimmed_ids == bag([(203,)])
    [trimmed_row] = set(results[2]) - set(results[1])
    assert trimmed_row[:5] == (202, "kept too", None, None, 8)
    assert set(results[3]) < set(results[2]) and max(mixed_ids.values()) == 2
    assert (
        set(packed_ids) == set(mixed_ids)
        and bag(r[:1] for r in results[4] if r.piece == 0) == mixed_ids
    )


def test_pack_stage_preserves_document_tokens(spark, data_dir):
    texts = ["A short text.", "many more words " * 1_000, None]
    packed_df = stage(corpus_pipeline.pack(spark, documents(spark, texts), data_dir))
    rows = packing.build_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    }
    doc_tokens = [[] for _ in texts]
    for row in packed_df.orderBy("start").collect():
        doc_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    encode = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")).encode
    assert doc_tokens == [
        [*encode(text or "", add_special_tokens=False).ids, 0] for text in texts
    ]


def test_empty_corpus_returns_no_rows(spark, data_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_empty_tables(data_dir, tmp_path)).count() == 0
    )
