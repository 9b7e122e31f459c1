"""Small test corpora and plain Python reference implementations. All texts are synthetic."""

import random
import re
from itertools import combinations

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id LONG, text STRING"

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "new",
    "score",
    "size",
    "count",
    "kept",
    "group",
    "version",
    "turn",
    "a.b `c`",
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "É é x\x00y 😀", "x" * 5_000, "a " * 300]


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def documents(spark, texts):
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_conflicting_columns(docs):
    return docs.selectExpr("*", *["'mine'"] * len(CONFLICTING_COLUMNS)).toDF(
        *docs.columns, *CONFLICTING_COLUMNS
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def shingle_set(text, width):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(a, b):
    return len(a & b) / len(a | b)


def reference_clusters(rows, width, threshold_pct):
    """Map each doc_id to the smallest ID in its connected component, comparing all pairs of texts."""
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (i, a), (j, b) in combinations(doc_shingles, 2):
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
            overlap = len(a & b)
            if (
                100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
                and j not in clusters[i]
            ):
                merged = clusters[i] | clusters[j]
                clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-duplicate texts on both sides of any similarity threshold.

    The corpus includes edited copies, a chain of overlapping texts, and pages sharing boilerplate.
    """
    texts = []
    for length, num_copies in ((12, 6), (60, 90), (200, 40)):
        base = generate_words(rng, length)
        for _ in range(num_copies):
            variant = list(base)
            for _ in range(rng.randrange(1 + length // 12)):
                index = rng.randrange(len(variant))
                variant[index : index + 1] = generate_words(rng, rng.randrange(3), 3)
            texts.append(" ".join(variant))
    chain = generate_words(rng, 400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    boilerplate = generate_words(rng, 80)
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randrange(4, 40)))
        for _ in range(60)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One  Two", "one\ntwo", "É", "é"]
    rng.shuffle(texts)
    return texts
