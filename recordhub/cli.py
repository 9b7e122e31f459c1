"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recordhub.functions.calls import (
    DEFAULT_LIMIT,
    LOOKUP,
    SEARCH,
    STANDARD_PRICING_PLAN,
    Tariff,
)
from recordhub.operators import search
from recordhub.plans import accounts, ingestion, loading, metering
from recordhub.session import build_session
from recordhub.sinks.database import Database, DatabaseTable
from recordhub.sinks.serving_table import ServingTable
from recordhub.sinks.store import TableStore
from recordhub.sources.folder import RawFolder
from recordhub.sources.tables import resolve_table_definitions
from recordhub.streaming import runner
from recordhub.streaming.loading import load_folder

Arguments = argparse.Namespace

_ENDPOINTS = {"all": (SEARCH, LOOKUP), "searches": (SEARCH,), "lookups": (LOOKUP,)}


def consolidate(spark: SparkSession, given: Arguments) -> None:
    """Turn a drop folder into a deduplicated master dataset."""
    raw = RawFolder.list(spark, given.folder)
    store = TableStore(spark, given.store)
    print(ingestion.consolidate_folder(raw, store))


def consolidate_legacy(spark: SparkSession, given: Arguments) -> None:
    """Consolidate a drop folder whose text files come in many legacy encodings."""
    raw = RawFolder.list(spark, given.folder)
    store = TableStore(spark, given.store)
    named = list(dict(given.encoding).items())
    overrides = spark.createDataFrame(named, "file_name STRING, encoding STRING")
    print(ingestion.consolidate_legacy_folder(raw, store, overrides))


def load(spark: SparkSession, given: Arguments) -> None:
    """Append the dataset that consolidate published to the serving table."""
    table = (
        _get_database_table(spark, given)
        if given.jdbc_url
        else _get_serving_table(spark, given)
    )
    loading.load_published(TableStore(spark, given.store), table)


def load_database(spark: SparkSession, given: Arguments) -> None:
    """Append a folder of Parquet files, each with its own columns, to a table of a database."""
    loading.load_folder(given.folder, _get_database_table(spark, given))


def ingest(spark: SparkSession, given: Arguments) -> None:
    """Consolidate a drop folder and load the result."""
    raw = RawFolder.list(spark, given.folder)
    store = TableStore(spark, given.store)
    print(loading.ingest_and_load(raw, store, _get_serving_table(spark, given)))


def watch(spark: SparkSession, given: Arguments) -> None:
    """Load the new identities of the files that have arrived since the last watch."""
    stream = load_folder(
        given.folder, _get_serving_table(spark, given), TableStore(spark, given.store)
    )
    runner.run_available_now(stream, f"{given.store}/_progress")


def find(spark: SparkSession, given: Arguments) -> None:
    """Print one page of the records that match COLUMN=VALUE and COLUMN_like=TEXT terms."""
    master = _get_serving_table(spark, given).read()
    terms = dict(given.terms)
    _print_json_rows(
        search.search_page(
            master, terms, given.limit, given.offset, ignore_case=given.any_case
        )
    )


def get(spark: SparkSession, given: Arguments) -> None:
    """Print the newest record with a key."""
    _print_json_rows(
        search.get_record(_get_serving_table(spark, given).read(), given.key)
    )


def import_accounts(spark: SparkSession, given: Arguments) -> None:
    """Start an account store from exported users, api_keys, credits and usage_logs tables."""
    tables = resolve_table_definitions(
        spark, given.data_dir, "users", *accounts.USER_OWNED_TABLES
    )
    TableStore(spark, given.store).attach(tables)


def update_accounts(spark: SparkSession, given: Arguments) -> None:
    """Apply signups, top-ups, promotions, balance changes and deletions in time order."""
    store = TableStore(spark, given.store, given.run)
    accounts.replay_requests(spark.read.parquet(given.requests), store)


def serve(spark: SparkSession, given: Arguments) -> None:
    """Charge, answer and log the new searches and lookups of a table, in time order."""
    results = metering.serve_requests(
        spark.read.parquet(given.requests),
        _get_serving_table(spark, given).read(),
        TableStore(spark, given.store, given.run),
        Tariff(given.rate, given.max_limit),
        spark.read.parquet(given.topups) if given.topups else None,
        _ENDPOINTS[given.kind],
    )
    _print_json_rows(results.groupBy("status").count().orderBy("status"))


def query(spark: SparkSession, given: Arguments) -> None:
    """Write the result of a ready-made query, such as usage.billing_audit, to a new folder."""
    area, _, name = given.name.partition(".")
    run = getattr(importlib.import_module(f"recordhub.queries.{area}"), name)
    run(spark, given.data_dir).write.parquet(given.output)


def _get_serving_table(spark: SparkSession, given: Arguments) -> ServingTable:
    table = ServingTable(spark, given.table, given.location)
    table.ensure_columns()
    return table


def _get_database_table(spark: SparkSession, given: Arguments) -> DatabaseTable:
    lines = (
        Path(given.jdbc_properties).read_text().splitlines()
        if given.jdbc_properties
        else []
    )
    properties = dict(map(_term, filter(None, lines)))
    return DatabaseTable(
        spark, Database(given.jdbc_url, properties, given.text_type), given.table
    )


def _print_json_rows(page: DataFrame) -> None:
    for [line] in page.selectExpr("to_json(struct(*))").collect():
        print(line)


def _term(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="recordhub")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    on_table = argparse.ArgumentParser(add_help=False)
    on_table.add_argument(
        "--table", default="master_records", help="name of the serving table"
    )
    on_table.add_argument(
        "--location", help="its folder, if the catalog does not know it"
    )

    def add(job, *positional: str, uses_table: bool = False) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        parents = [on_table] if uses_table else []
        command = commands.add_parser(name, help=job.__doc__, parents=parents)
        command.set_defaults(job=job)
        for argument in positional:
            command.add_argument(argument)
        return command

    add(consolidate, "folder", "store")
    legacy = add(consolidate_legacy, "folder", "store")
    legacy.add_argument(
        "--encoding", action="append", default=[], type=_term, metavar="FILE=NAME"
    )
    for job, source in ((load, "store"), (load_database, "folder")):
        command = add(job, source, uses_table=True)
        command.add_argument(
            "--jdbc-url", required=job is load_database, help="the database"
        )
        command.add_argument(
            "--jdbc-properties", help="a file of NAME=VALUE lines, such as user="
        )
        command.add_argument(
            "--text-type", default="TEXT", help="the database's type for text"
        )
    add(ingest, "folder", "store", uses_table=True)
    add(watch, "folder", "store", uses_table=True)
    finding = add(find, uses_table=True)
    finding.add_argument("terms", nargs="*", type=_term)
    finding.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    finding.add_argument("--offset", type=int, default=0)
    finding.add_argument("--any-case", action="store_true")
    add(get, "key", uses_table=True)
    add(import_accounts, "data_dir", "store")
    updating = add(update_accounts, "requests", "store")
    serving = add(serve, "requests", "store", uses_table=True)
    for command in (updating, serving):
        command.add_argument(
            "--run", help="a name for this run, which then cannot apply twice"
        )
    serving.add_argument("--kind", choices=_ENDPOINTS, default="all")
    serving.add_argument(
        "--topups", help="account requests whose top-ups apply in between"
    )
    serving.add_argument("--rate", type=int, default=STANDARD_PRICING_PLAN.rate)
    serving.add_argument(
        "--max-limit", type=int, default=STANDARD_PRICING_PLAN.max_limit
    )
    add(query, "name", "data_dir", "output")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = _build_parser().parse_args(arguments)
    given.job(SparkSession.getActiveSession() or build_session(), given)
