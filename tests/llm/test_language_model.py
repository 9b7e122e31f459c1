import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from recordhub.llm import language_model, log_bilinear, queries
from recordhub.llm.language_model import fit_language_model, score_texts
from recordhub.llm.log_bilinear import CONTEXT_SIZE, Network, Scorer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    with_conflicting_columns,
)
from tests.support import to_dicts, create_df, read_table_rows


def train_unigram_scorer(training):
    """A function from a text to its tokens, its known tokens and its base score."""
    counts = Counter(
        token for text in training for token in [*split_lowercase_words(text), None]
    )
    mass = counts.total() + 0.5 * (len(counts) + 1)

    def figures(text):
        seen = [counts[token] for token in [*split_lowercase_words(text), None]]
        base = sum(math.log10((count + 0.5) / mass) for count in seen)
        return len(seen), sum(map(bool, seen)), pytest.approx(base, rel=1e-9, abs=1e-9)

    return figures


def test_probabilities_sum_to_one_in_any_context():
    rng = np.random.default_rng(6)
    network = Network.untrained(30, rng)
    frequencies = np.r_[0, rng.dirichlet(np.ones(29))]
    network.weights[:] = rng.normal(0, 0.5, network.weights.shape)
    scorer = Scorer(network, frequencies)
    for context in rng.integers(30, size=(5, CONTEXT_SIZE)):
        gains = [scorer.log_gains(np.append(context, unit))[-1] for unit in range(30)]
        assert (
            frequencies @ np.exp(gains) == pytest.approx(1, abs=1e-5)
            and np.std(gains) > 0.5
        )


@pytest.mark.parametrize("spread", [0.5, 2.0])
def test_every_unit_gets_the_softmax_of_its_own_prediction(spread):
    rng = np.random.default_rng(10)
    network = Network.untrained(60, rng)
    frequencies = np.r_[0, rng.dirichlet(np.ones(59))]
    network.weights[:] = rng.normal(0, spread, network.weights.shape)
    stream = rng.integers(1, 60, size=70_000)
    gains = Scorer(network, frequencies).log_gains(stream)[CONTEXT_SIZE:]

    def log_softmax(scores):
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    scores = network.predict(stream)[1].astype(np.float64) @ network.outputs.T
    classes = log_bilinear.assign_frequency_classes(frequencies)
    logs = np.full((len(scores), 60), -np.inf)
    masses = np.bincount(classes, frequencies)
    between = log_softmax(scores[:, 60 : 60 + len(masses)] + np.log(masses))
    for number in range(len(masses)):
        units = np.flatnonzero((classes == number) & (frequencies > 0))
        within = log_softmax(scores[:, units] + np.log(frequencies[units]))
        logs[:, units] = between[:, [number]] + within
    targets = stream[CONTEXT_SIZE:]
    expected = logs[np.arange(len(targets)), targets] - np.log(frequencies[targets])
    np.testing.assert_allclose(np.exp(logs).sum(axis=1), 1)
    np.testing.assert_allclose(gains, expected, atol=1e-6 * np.abs(scores).max())


def test_different_contexts_give_different_scores(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(12)]
    texts = [" ".join(rng.choices(words, k=40)) for _ in range(200)]
    scorer = fit_language_model(documents(spark, texts)).scorer
    contexts = {tuple(rng.choices(range(2, 14), k=CONTEXT_SIZE)) for _ in range(1_000)}
    gains = {scorer.log_gains(np.array([*context, 2]))[-1] for context in contexts}
    assert len(gains) > 0.95 * len(contexts)


def test_every_frequent_word_has_vectors_of_its_own(spark):
    words = [*(f"w{i}" for i in range(17_000)), "x" * 100]
    docs = documents(spark, [" ".join(words)] * 20 + ["rare"] * 19)
    lexicon = fit_language_model(docs, broadcast_words=100).lexicon
    assert lexicon.own == len(words) and set(
        lexicon.words[: lexicon.own].to_pylist()
    ) == set(words)


def test_small_partitions_share_a_copy_of_the_network(spark, monkeypatch):
    copies = []
    map_batches = language_model.map_batches

    def recording(rows, produce, schema):
        result = map_batches(rows, produce, schema)
        if produce.__name__ == "train":
            copies.extend(
                np.frombuffer(row.rows, np.float32) for row in result.collect()
            )
        return result

    monkeypatch.setattr(language_model, "map_batches", recording)
    cores = spark.sparkContext.defaultParallelism
    fit_language_model(
        spark.range(0, 30 * cores, 1, 3 * cores).selectExpr("'a b c' AS text")
    )
    assert len(copies) == cores
    # A copy's last number is the length of the stream that it has learned from.
    assert sum(copy[-1] for copy in copies) == 30 * cores * (CONTEXT_SIZE + 4)


def test_the_model_learns_word_order(spark):
    rng = random.Random(7)

    def count_on():
        start = rng.randrange(12)
        return [f"n{(start + step) % 12}" for step in range(60)]

    model = fit_language_model(
        documents(spark, [" ".join(count_on()) for _ in range(1_500)])
    )
    words = count_on()
    tests = documents(spark, [" ".join(words), " ".join(rng.sample(words, len(words)))])
    ordered, shuffled = sorted(score_texts(tests, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.perplexity > 13


@pytest.mark.parametrize(
    "training", [[], [None], [*EDGE_CASE_TEXTS, "A b a one c", "b b ONE"]]
)
def test_odd_rows_and_words_beyond_the_broadcast(spark, training):
    model = fit_language_model(documents(spark, training), broadcast_words=2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b c new"),
        (9, "c c one"),
        (9, "c c one"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    scored = score_texts(docs, model).collect()
    expected = train_unigram_scorer(training)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert (
            row[1:4] == expected(dict(rows)[row.doc_id]) and -math.inf < row.score < 0
        )


def test_the_query_beats_its_base_on_held_out_documents(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    training = {i: text for i, text in texts.items() if zlib.crc32(b"%d" % i) % 5 != 1}
    scored = to_dicts(queries.language_model_scores(spark, data_dir))
    expected = train_unigram_scorer(training.values())
    tokens = sum(row["n_tokens"] for row in scored if not row["held_out"])
    assert sorted(row["doc_id"] for row in scored) == sorted(texts)
    for row in scored:
        figures = row["n_tokens"], row["n_known"], row["base_score"]
        assert (
            figures == expected(texts[row["doc_id"]]) and row["train_tokens"] == tokens
        )
        assert row["held_out"] == (row["doc_id"] not in training)
    better = [row["score"] > row["base_score"] for row in scored if row["held_out"]]
    assert np.mean(better) > 0.9
