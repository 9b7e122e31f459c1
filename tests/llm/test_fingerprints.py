import random
from statistics import mean

from pyspark.sql import functions as F

from recordhub.llm import fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_near_duplicates,
    jaccard,
    reference_clusters,
    generate_words,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import to_dicts, create_df

TEXT_PAIR_SCHEMA = "doc_id LONG, text STRING, old_text STRING"


def test_similarity_estimates_jaccard_index(spark):
    rng = random.Random(4)
    word_lists = [generate_words(rng, 400) for _ in range(100)]
    rows = [
        (i, " ".join(w[:200]), " ".join(w[2 * i : 200 + 2 * i]))
        for i, w in enumerate(word_lists)
    ]
    fingerprints_df = fingerprints.fingerprint(
        create_df(spark, rows, TEXT_PAIR_SCHEMA), {"old": "old_text"}
    )
    stored_estimate = fingerprints.estimate_jaccard(
        F.col("fingerprint"), F.col("old_fingerprint")
    )
    errors = []
    for row in to_dicts(fingerprints_df.withColumn("stored", stored_estimate)):
        assert row["stored"] == row["near_old"]
        exact_jaccard = jaccard(
            shingle_set(row["text"], 5), shingle_set(row["old_text"], 5)
        )
        errors.append(row["near_old"] - exact_jaccard)
    assert abs(mean(errors)) < 0.01 and max(map(abs, errors)) < 0.15


def test_same_normalized_words_have_same_fingerprint(spark):
    rows = [
        (None, text, None) for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\n"]
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, TEXT_PAIR_SCHEMA)
    ).repartition(4)
    fingerprints_df = fingerprints.fingerprint(docs)
    assert fingerprints_df.columns == [*docs.columns, "fingerprint"]
    pairs = {(row.text, row.fingerprint) for row in fingerprints_df.collect()}
    by_text = dict(pairs)
    assert len(pairs) == len(by_text) and len(set(by_text.values())) == len(by_text) - 3
    assert (
        by_text[None] == by_text[""] == "0" * 512 and by_text["one"] == by_text["ONE\n"]
    )
    assert fingerprints.fingerprint(docs.limit(0)).collect() == []


def test_fingerprint_clusters_match_brute_force(spark):
    texts = generate_near_duplicates(random.Random(6))
    matched_rows = to_dicts(fingerprints.match_fingerprints(documents(spark, texts)))
    clusters = {row["doc_id"]: row["component_id"] for row in matched_rows}
    assert clusters == reference_clusters(list(enumerate(texts)), 5, 80)
