"""Predefined corpus queries over a directory with ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordhub.llm import language_model, mixing, neighbours, packing, toxicity
from recordhub.llm.banding import SimilarityConfig
from recordhub.llm.near_duplicates import find_near_duplicates
from recordhub.llm.passages import remove_repeated_passages
from recordhub.llm.token_counts import Vocabulary, count_tokens
from recordhub.operators.joins import spread
from recordhub.scratch import stage
from recordhub.sources.tables import read_table

SOURCE_WEIGHTS = (1, 2, 3)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def in_fold(fold: int) -> Column:
    """Return whether a document belongs to ``fold``, one of five. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs``, holding out the labels of fold 0."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0))
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with fold 1 held out."""
    docs = documents(spark, data_dir)
    model = language_model.fit_language_model(docs.filter(~in_fold(1)))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per piece."""
    return packing_plan(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with the labels of fold 0 held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", in_fold(0).alias("held_out"), "score", predicted)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedily matched word pieces using a byte-level vocabulary."""
    vocabulary = Vocabulary.from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    docs = documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count().alias("size")
    )
    mix_plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), size=F.col("size")
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by three-word shingles at a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(documents(spark, data_dir), SimilarityConfig(3, 0.85))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    deduplicated = remove_repeated_passages(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "removed_words", "spans", "text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector, with overall recall against brute force."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    queries = vectors.filter("vec_id % 20 = 0")
    ratio, _ = neighbours.tune_ratio(index, queries, 20)
    results = stage(neighbours.search(index, queries, 20, ratio))
    recall = neighbours.measure_recall(
        results, neighbours.exact_search(index, queries, 20)
    )
    return results.withColumn("measured_recall", F.lit(recall))
