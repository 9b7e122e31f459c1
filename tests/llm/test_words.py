import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from recordhub.llm import batches
from recordhub.llm.words import WordCache, WordSpans, shingle_sets
from tests.llm.corpus import shingle_set, split_words
from tests.support import LARGE_DATA_CONF, bag, settings

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b" * 7, "c" * 30, "é", "\x00", "\x1c", " ", "\n", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join),
    min_size=1,
    max_size=6,
)

# Warm up Arrow so its lazy imports do not count towards the Hypothesis deadline.
WordSpans(pa.array([None], pa.string()))


@given(TEXTS)
def test_word_spans_tokenize_and_hash_consistently(texts):
    words = WordSpans(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts, width):
    hashed = shingle_sets(pa.array(texts, pa.string()), width).lists()
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, hashed)) == list(map(len, expected))
    assert len(np.intersect1d(hashed[0], hashed[-1])) == len(expected[0] & expected[-1])


@given(st.lists(TEXTS, max_size=4))
def test_cache_returns_correct_results_at_capacity(text_batches):
    cache = WordCache(lambda words: [word.upper() for word in words], capacity=2)
    for texts in text_batches:
        results, indices = cache.look_up(WordSpans(pa.array(texts, pa.string())))
        assert [results[i] for i in indices] == [
            w.upper() for t in texts for w in split_words(t)
        ]


def test_rebatch_never_splits_groups_across_batches():
    inputs = [
        pa.record_batch([keys], ["key"]) for keys in ([1, 1], [1], [1, 2, 3], [3], [4])
    ]
    groups = [
        batch["key"].to_pylist() for batch in batches.rebatch_by_group(inputs, ["key"])
    ]
    assert groups == [[1, 1, 1, 1, 2], [3, 3], [4]]


def test_attach_broadcasts_only_within_size_threshold(spark, monkeypatch):
    base_df = spark.range(100)
    lookup_df = spark.range(50).selectExpr("id", "-id AS finding")
    with settings(spark, LARGE_DATA_CONF):
        broadcast_df = batches.attach(base_df, lookup_df, "id")
        monkeypatch.setattr(batches, "BROADCAST_BYTES", 1_000)
        shuffled_df = batches.attach(base_df, lookup_df, "id")
        plans = [
            df._jdf.queryExecution().executedPlan()
            for df in (broadcast_df, shuffled_df)
        ]
    assert ["Broadcast" in plan.toString() for plan in plans] == [True, False]
    assert bag(broadcast_df) == bag(shuffled_df)
