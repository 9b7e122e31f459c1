"""Queries over the drop folder stored in the ``raw_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordhub.functions.identity import KEY, KEY_COLUMNS, PERSON_COLUMNS
from recordhub.operators import file_columns, repair
from recordhub.operators.joins import lookup_join
from recordhub.plans import ingestion
from recordhub.plans.ingestion import FolderContents
from recordhub.queries.workspace import create_drop_folder, create_empty_store
from recordhub.scratch import new_scratch_path, stage
from recordhub.sources import csv_files, json_files, scan, units
from recordhub.sources.tables import read_table, read_tables


def _extract_records(spark: SparkSession, data_dir: str, format_name: str) -> DataFrame:
    return ingestion.extract(
        create_drop_folder(spark, data_dir), format_name, create_empty_store(spark)
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its size and the format inferred from its extension."""
    return create_drop_folder(spark, data_dir).manifest


def file_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of skipped files and return each file's status or skip reason."""
    drop_folder = create_drop_folder(spark, data_dir)
    store = create_empty_store(spark)
    store.commit(replace={"skipped_files": scan.find_skipped_files(drop_folder)})
    return scan.get_file_statuses(drop_folder, store.read("skipped_files"))


def text_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode text files to UTF-8 and return each file's encoding, length and digest."""
    return scan.transcode(
        create_drop_folder(spark, data_dir), new_scratch_path(spark, "utf8")
    )


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files, using each file's own header and delimiter."""
    return _extract_records(spark, data_dir, "csv").withColumnRenamed(
        "section", "delimiter"
    )


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the records of all JSON files, dropping empty fields."""
    return file_columns.without_empty_fields(
        _extract_records(spark, data_dir, "json")
    ).drop("section")


def read_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the rows of all Parquet files, casting values to strings."""
    return _extract_records(spark, data_dir, "parquet").drop("section")


def read_xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all XML files, regardless of tag names."""
    return _extract_records(spark, data_dir, "xml").drop("section")


def read_excel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every sheet of every workbook, with cell values as strings."""
    return _extract_records(spark, data_dir, "excel").withColumnRenamed(
        "section", "sheet_name"
    )


def read_sql_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows from the INSERT statements in the SQL dumps."""
    return _extract_records(spark, data_dir, "sql").withColumnRenamed(
        "section", "table_name"
    )


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each CSV header maps to a column name."""
    blocks = csv_files.csv_blocks(create_drop_folder(spark, data_dir))
    return file_columns.explain_headers(csv_files.extract_file_headers(blocks))


def file_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized identity and canonical key of each record, across all formats."""
    keyed = FolderContents(create_drop_folder(spark, data_dir)).keyed()
    return keyed.select("file_name", KEY, *PERSON_COLUMNS)


def consolidate_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the folder's master dataset and return its key and person columns."""
    result = ingestion.consolidate_folder(
        create_drop_folder(spark, data_dir), create_empty_store(spark)
    )
    return result.dataset.select(KEY, *PERSON_COLUMNS)


def consolidate_legacy_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``legacy_files`` master dataset and return rows with source file and encoding.

    Sender-declared charsets are used as encoding overrides, except for held-out files.
    """
    declared_files = read_table(spark, data_dir, "legacy_files").filter("NOT held_out")
    overrides = declared_files.selectExpr("file_name", "declared_charset AS encoding")
    drop_folder = create_drop_folder(spark, data_dir, "legacy_files")
    store = create_empty_store(spark)
    records = ingestion.consolidate_legacy_folder(drop_folder, store, overrides).counted
    records = lookup_join(records, store.read("file_encodings"), "file_name")
    return records.select(
        KEY, *(f"record.{name}" for name in PERSON_COLUMNS), "file_name", "encoding"
    )


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, corrupt and duplicate rows, per file and for the whole run."""
    return FolderContents(create_drop_folder(spark, data_dir)).report()


def quarantine_corrupt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows and statements that cannot be parsed."""
    parsed = scan.read_units(create_drop_folder(spark, data_dir), scan.TEXT_FORMATS)
    store = create_empty_store(spark)
    store.commit(replace={"quarantine": units.corrupt_rows(parsed)})
    return store.read("quarantine")


def repair_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to repair each malformed JSON line and quarantine those that remain invalid."""
    corrupt_lines = units.corrupt_rows(
        json_files.read_units(create_drop_folder(spark, data_dir))
    )
    # Reading and repairing in one stage would require two Python workers per core.
    repair_results = stage(repair.repair_json(stage(corrupt_lines)))
    create_empty_store(spark).commit(
        replace={"quarantine": repair.get_unrepaired_lines(repair_results)}
    )
    return repair_results


def reingest_repaired_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reingest repaired JSON lines and return the identities added to the master dataset."""
    result = ingestion.reingest_repaired(
        create_drop_folder(spark, data_dir), create_empty_store(spark)
    )
    identity_columns = (f"record.{name}" for name in (KEY, *KEY_COLUMNS))
    return result.counted.selectExpr(*identity_columns, "n_rows AS n_records")


def salvage_delimited_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover values from CSV rows with too many fields and from rejected CSV files."""
    blocks = csv_files.csv_blocks(create_drop_folder(spark, data_dir))
    extra_field_rows = csv_files.parse_blocks(blocks).filter(
        "reason = 'too_many_cells'"
    )
    lines = extra_field_rows.select("file_name", "raw_text").union(
        csv_files.get_rejected_lines(blocks)
    )
    return repair.salvage_lines(lines)


def source_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folder's source columns and flag those missing from the serving table."""
    raw_files, master = read_tables(spark, data_dir, "raw_files", "master_records")
    named_records = FolderContents(create_drop_folder(spark, data_dir)).named()
    return file_columns.column_catalog(named_records, raw_files, master.columns)
