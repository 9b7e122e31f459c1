"""Queries that load, maintain, search and profile the master table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recordhub.functions.calls import LOOKUP, SEARCH
from recordhub.functions.identity import INGESTED_AT, KEY, KEY_COLUMNS, PERSON_COLUMNS
from recordhub.operators import (
    matching,
    paging,
    profiling,
    requests,
    search,
    similar_names,
)
from recordhub.plans import ingestion, loading
from recordhub.queries.workspace import (
    create_drop_folder,
    create_empty_store,
    serving_table,
)
from recordhub.scratch import new_scratch_path
from recordhub.session import is_local
from recordhub.sinks.database import Database, DatabaseTable
from recordhub.sources.tables import read_table, table_path
from recordhub.storage import Folder

JDBC_URL_SETTING = "spark.recordhub.jdbc.url"
JDBC_TEXT_TYPE_SETTING = "spark.recordhub.jdbc.textType"


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "master_records")


def _read_api_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return requests.filter_by_endpoint(
        read_table(spark, data_dir, "api_requests"), endpoint
    )


def load_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged dataset, adding any new columns, and return the serving table."""
    with serving_table(spark, data_dir) as table:
        loading.load_dataset(table_path(data_dir, "staged_records"), table)
        return table.read()


def ingest_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the drop folder, load the result and return the serving table."""
    with serving_table(spark, data_dir) as table:
        loading.ingest_and_load(
            create_drop_folder(spark, data_dir), create_empty_store(spark), table
        )
        return table.read().select(KEY, *KEY_COLUMNS, INGESTED_AT)


def _database_table(spark: SparkSession) -> DatabaseTable:
    """Return a new table in the database configured by ``spark.recordhub.jdbc.url``.

    The URL is optional only in local mode, where tasks share one process and can use an
    embedded Derby database in the scratch folder.
    """
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url is None and is_local(spark):
        path = Folder.at(spark, new_scratch_path(spark, "database")).path
        database = Database(f"jdbc:derby:{path};create=true", text_type="CLOB")
    else:
        database = Database(
            url, text_type=spark.conf.get(JDBC_TEXT_TYPE_SETTING, "TEXT")
        )
    return DatabaseTable(spark, database, f"master_records_{uuid.uuid4().hex[:12]}")


def load_folder_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged and consolidated files into a database serving table and read it back."""
    table = _database_table(spark)
    folder = new_scratch_path(spark, "datasets")
    table.append(_read_master(spark, data_dir))
    read_table(spark, data_dir, "staged_records").write.parquet(folder)
    consolidated = ingestion.consolidate_folder(
        create_drop_folder(spark, data_dir), create_empty_store(spark)
    )
    if consolidated.final:
        consolidated.dataset.write.mode("append").parquet(folder)
    loading.load_folder(folder, table)
    return table.read().select(KEY, *KEY_COLUMNS, INGESTED_AT, "loyalty_points")


def load_external_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged dataset into a new SQL database table and read it back."""
    table = _database_table(spark)
    loading.load_dataset(table_path(data_dir, "staged_records"), table)
    extra_columns = ("company", "loyalty_points", "opted_in", "joined_on")
    return table.read().select(KEY, *PERSON_COLUMNS, *extra_columns)


def compact_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the serving table to the latest record per key.

    Return each record with its key's original row count and first ingest timestamp.
    """
    with serving_table(spark, data_dir, copy=False) as table:
        compacted = loading.compact_table(table, new_scratch_path(spark, "compacted"))
    return compacted.select("record.*", "n_copies", "first_ingested")


def upsert_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged dataset into the serving table and return the outcome for each key."""
    staged = read_table(spark, data_dir, "staged_records")
    with serving_table(spark, data_dir, copy=False) as table:
        merged = loading.upsert_dataset(
            staged, table, new_scratch_path(spark, "merged")
        )
    columns = (KEY, *PERSON_COLUMNS, "company", "city")
    return merged.select(*(f"record.{name}" for name in columns), "outcome")


def export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master table in pages ordered by key and return a summary of each page."""
    return loading.export_pages(
        _read_master(spark, data_dir), create_empty_store(spark)
    )


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full page of records with "ra" in the name and a postbox email, at offset 10."""
    filters = {"name_like": "ra", "email_like": "@postbox."}
    page = search.search_page(
        _read_master(spark, data_dir), filters, limit=5_000, offset=10
    )
    return page.select("match_no", "record.*", "total_records")


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records matching a mix of equality, wildcard and empty filters."""
    filters = {
        "dob": "1900-01-01",
        "name_like": "e_",
        "email_like": "@%.example",
        "city": "",
        "phone": None,
    }
    return search.filter_records(_read_master(spark, data_dir), filters)


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact match count for each requested filter."""
    return matching.count_matches(
        _read_api_requests(spark, data_dir, SEARCH), _read_master(spark, data_dir)
    )


def estimate_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match count for each requested filter."""
    return matching.estimate_matches(
        _read_api_requests(spark, data_dir, SEARCH), _read_master(spark, data_dir)
    )


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result page for each distinct valid search request."""
    searches = requests.normalize_searches(
        requests.price(_read_api_requests(spark, data_dir, SEARCH))
    )
    results = paging.run_searches(
        searches, _read_master(spark, data_dir), [KEY, INGESTED_AT]
    )
    return results.rows.select(*paging.SEARCH_COLUMNS, "row_no", "record.*")


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record, if any, for each requested key."""
    results = search.lookup_keys(
        _read_master(spark, data_dir), _read_api_requests(spark, data_dir, LOOKUP)
    )
    results = results.withColumn("record", results["record"].dropFields(KEY))
    return results.select(KEY, "found", "record.*")


def master_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and length of each string column, per load."""
    return profiling.profile_columns(_read_master(spark, data_dir))


def split_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people whose records hash to more than one canonical key."""
    return profiling.find_split_identities(_read_master(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy name matches among records with the same date of birth."""
    return similar_names.find_similar_name_pairs(_read_master(spark, data_dir))
