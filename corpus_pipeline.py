"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized as Parquet before the next reads it, so an executor failure recomputes
at most one stage. All stages but the last preserve their input columns.

Edge cases: null and empty texts are never flagged as toxic or duplicate and are packed as an end
token; rows with the same ``doc_id`` are deduplicated in the second stage; rows with a null id are
never treated as duplicates; and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordhub.llm import mixing, packing, queries
from recordhub.llm.batches import nest_row, unnest_row
from recordhub.llm.near_duplicates import drop_near_duplicates
from recordhub.llm.passages import remove_repeated_passages
from recordhub.llm.toxicity import drop_toxic
from recordhub.scratch import stage

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already sets a batch size.

    Executors buffer each batch several times off-heap and do not release that memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels`` in ``data_dir``."""
    _configure_arrow_batch_size(spark)
    return drop_toxic(docs, queries.toxicity_model(spark, docs, data_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents this leaves blank."""
    _configure_arrow_batch_size(spark)
    deduplicated = remove_repeated_passages(nest_row(docs, "doc_id", "text"))
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.expr(
            "if(removed_words > 0, length(text), row.n_chars)"
        )
    return unnest_row(
        deduplicated.filter(r"removed_words = 0 OR text RLIKE r'\S'"), **updated_columns
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents keep their ids."""
    weights = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row into pieces of token ``ids`` and pack them into 2,048-token sequences."""
    _configure_arrow_batch_size(spark)
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs, queries.tokenizer_file("word_bpe_49k.json"))
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    docs = queries.documents(spark, data_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs
