"""Tests for toxicity filtering. The insults and their obfuscated forms are synthetic test data."""

import random
import zlib
from itertools import product

import pyarrow as pa
import pytest

from recordhub.llm import deobfuscation, queries, toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    to_dicts,
    create_df,
    get_sample_data_dir,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id LONG, toxic INT"
NEUTRAL_WORDS = "a i the good book is on my table and we see it there with some little idioms".split()
INSULTS = ["idiot", "loser", "stupid", "blöd"]
OBFUSCATION_CASES = {
    "you 1D10T!": "you idiot!",
    "the l0$er is": "the loser is",
    "the s t u p i d, book": "the stupid, book",
    "l.o.s.e.r and i-d-i-o-t": "loser and idiot",
    "stuuuupiiid gooood blöööd": "stupid good blöd",
    "5 7 u p 1 d\nl*ser": "stupid\nloser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(8), []
    for i in range(600):
        words = rng.choices(NEUTRAL_WORDS, k=30) + [
            f"{rng.randrange(999)}",
            f"{rng.choice(NEUTRAL_WORDS)}!",
        ]
        words += [rng.choice(INSULTS)] * (i % 5 == 0)
        texts.append(" ".join(rng.sample(words, len(words))))
    # Near-duplicates of one toxic text must not turn their rare, benign word into a toxicity signal.
    texts += [f"{texts[0]} zebra {i}" for i in range(100)]
    labels = [(i, int(i % 5 == 0 or i >= 600)) for i in range(700)] + [
        (1, None),
        (None, 1),
        (0, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    return toxicity.fit_toxicity(
        docs, create_df(spark, labels + [(700, 0), (701, 0)], LABEL_SCHEMA)
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    plain_texts = [
        "the good book, 1984!",
        "",
        "a i",
        "i",
        "d",
        "i",
        "is it 42? 3 + 4",
        "é😀",
    ]
    restored = model.restorer.restore(
        pa.array([*OBFUSCATION_CASES, None, *plain_texts])
    )
    assert restored.to_pylist() == [*OBFUSCATION_CASES.values(), "", *plain_texts]


@pytest.mark.parametrize(
    ("disguise", "word"),
    [
        ("stuupid", "stupid"),
        ("iiddiioott", "idiot"),
        ("blööd", "blöd"),
        ("id iot", "idiot"),
        ("1d 10t", "idiot"),
        ("st up  id", "stupid"),
        ("i  d  i   o  t", "idiot"),
    ],
)
def test_deobfuscates_doubled_letters_split_words_and_extra_spaces(
    model, disguise, word
):
    restored = model.restorer.restore(
        pa.array([disguise, f" the good 😀 {disguise} is there "])
    )
    assert restored.to_pylist() == [word, f" the good 😀 {word} is there "]
    assert model.probability(model.evidence(restored)).min() >= 0.5


@pytest.mark.parametrize("stretch", ["1d10t", "g00d-b00k", "s e e 1 t", "t*bl333"])
def test_viterbi_finds_lowest_cost_path(model, stretch):
    def compute_path_cost(path):
        return model.restorer.cost("".join(candidate for candidate, _ in path)) + sum(
            cost for _, cost in path
        )

    best_path = min(
        product(*deobfuscation.build_lattice(stretch)), key=compute_path_cost
    )
    assert model.restorer.decode(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_drops_toxic_rows_and_leaves_others_unchanged(spark, model):
    clean_rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, "zebra", "little idioms", "little idioms"]
    ]
    toxic_rows = list(
        enumerate([*OBFUSCATION_CASES, "the good book " * 100_000 + "l0ser"])
    )
    docs = with_conflicting_columns(
        create_df(spark, clean_rows + toxic_rows, DOCUMENT_SCHEMA)
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.collect(), docs.filter("doc_id IS NULL").collect())


def test_scores_are_zero_without_training_data(spark):
    model = toxicity.fit_toxicity(
        documents(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    scored_df = toxicity.score_toxicity(
        documents(spark, ["Idiot", None]), model, with_text=True
    )
    assert_rows(scored_df, [(0, "Idiot", 0.0, "idiot"), (1, None, 0.0, "")])


def test_query_predicts_held_out_labels(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    scored_rows = to_dicts(queries.toxicity_scores(spark, sample_dir))
    assert len(scored_rows) == len(read_table_rows(sample_dir, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    outcomes = [
        (row["predicted"], labels.get(row["doc_id"]))
        for row in scored_rows
        if row["held_out"]
    ]
    true_pos, false_pos, false_neg = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_pos) >= 0.95
        and true_pos / (true_pos + false_neg) >= 0.85
    )
