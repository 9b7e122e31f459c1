"""Streaming jobs that append the first record for each identity key to the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from recordhub.functions.identity import KEY
from recordhub.operators import shaping
from recordhub.operators.dedup import first_per_key
from recordhub.operators.joins import filter_new_rows
from recordhub.plans.ingestion import STANDARD_RULES, FolderContents, IdentityRules
from recordhub.scratch import checkpoint
from recordhub.sinks.serving_table import ServingTable
from recordhub.sinks.store import TableStore
from recordhub.sources import scan
from recordhub.sources.folder import RawFolder, infer_file_format, list_files
from recordhub.storage import Folder

FILES_PER_BATCH = 100_000

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def load_feed(feed_df: DataFrame, table: ServingTable) -> DataStreamWriter:
    """Append the row with the lowest ``row_id`` for each identity key not yet in the table."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = first_per_key(shaping.key_records(batch_df), order=["row_id"])
        _append_new_keys(shaping.add_ingest_timestamp(deduplicated_df), table)

    table.ensure_columns()
    return feed_df.writeStream.foreachBatch(load_batch)


def load_folder(
    path: str,
    table: ServingTable,
    audit_store: TableStore,
    rules: IdentityRules = STANDARD_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataStreamWriter:
    """Load files as they arrive in a landing folder, adding any new columns to the table.

    Only file metadata is streamed, because a stream has a fixed schema while file schemas vary.
    ``audit_store`` records each file's status in ``files`` and corrupt rows in ``quarantine``.

    Spark ignores empty files and names starting with ``.`` or ``_``, so the folder is listed at
    every stream start to pick up such files in supported formats. A file recorded as empty is
    loaded once it has content.
    """
    spark = table.spark
    location = Folder.at(table.spark, path)

    def load_files(files_df: DataFrame) -> None:
        files_df = files_df.groupBy("file_name").agg(
            F.max("size_bytes").alias("size_bytes")
        )
        if "files" in audit_store:
            state_key = F.expr("concat(size_bytes = 0, file_name) AS state")
            processed_df = audit_store.read("files").select(state_key)
            files_df = filter_new_rows(
                files_df.select("*", state_key), processed_df, "state"
            )
        raw_folder = RawFolder.of(location, checkpoint(files_df))
        if not raw_folder.work_bytes:
            return
        contents = FolderContents(raw_folder, rules)
        _append_new_keys(contents.distinct().select("record.*"), table)
        statuses_df = scan.get_file_statuses(raw_folder, contents.skipped_files)
        statuses_df = statuses_df.join(raw_folder.manifest.drop("format"), "file_name")
        audit_store.commit(
            append={"files": statuses_df, "quarantine": contents.corrupt_rows}
        )

    table.ensure_columns()
    is_ignored_by_spark = F.expr("size_bytes = 0 OR left(file_name, 1) IN ('.', '_')")
    load_files(
        list_files(spark, location).filter(
            is_ignored_by_spark & infer_file_format().isNotNull()
        )
    )
    file_stream_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .load(path)
        .select(F.substring_index("path", "/", -1), "length")
        .toDF("file_name", "size_bytes")
    )
    # Coalesce because Spark plans a task for every few files, even though they are not opened.
    num_partitions = spark.sparkContext.defaultParallelism
    return file_stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: load_files(batch_df.coalesce(num_partitions))
    )


def _append_new_keys(df: DataFrame, table: ServingTable) -> None:
    conformed_df = checkpoint(shaping.conform_for_load(df))
    table.append(filter_new_rows(conformed_df, table.read(), KEY))
