"""End-to-end CLI test, from file ingestion to metered search. All people and keys are synthetic."""

import json
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordhub import cli
from recordhub.sinks.store import TableStore
from tests.plain_readers import sha256
from tests.support import assert_rows, create_drop_folder, write_tables


def test_ingest_to_metered_search_end_to_end(spark, tmp_path, capsys):
    table_name = f"master_{uuid.uuid4().hex}"
    table_args = ("--table", table_name, "--location", tmp_path / "table")

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        # Simulate the end of a Spark session that has no persistent catalog.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        return capsys.readouterr().out

    drop_dir = tmp_path / "drop"
    accounts_dir = tmp_path / "accounts"
    create_drop_folder(spark, drop_dir, {"a.csv": "name,email\nAnn,a@x\nANN,a@x\n"})
    report = run_cli("ingest", drop_dir, tmp_path / "dataset", *table_args)
    assert report == "2 records loaded, 1 duplicates removed, 1 kept\n"
    create_drop_folder(spark, drop_dir, {"b.json": '{"name": "Anne", "Tier": "gold"}'})
    run_cli("watch", drop_dir, tmp_path / "journal", *table_args)

    page = map(
        json.loads,
        run_cli("find", "name_like=Ann", "--any-case", *table_args).splitlines(),
    )
    assert {r["record"]["name"]: r["record"]["tier"] for r in page} == {
        "ann": "",
        "anne": "gold",
    }
    assert json.loads(run_cli("get", sha256("ann||a@x"), *table_args))["email"] == "a@x"

    base_request = {"request_id": 1, "ts": datetime(2025, 4, 1)}
    signup = {
        "user_name": "U",
        "user_email": "u@x",
        "api_key_hash": sha256("made-up key"),
    }
    write_tables(
        tmp_path,
        **dict.fromkeys(["users", "api_keys", "credits", "usage_logs"], ()),
        account_requests=[base_request | signup | {"request_type": "signup"}],
        api_requests=[base_request | {"endpoint": "/query", "api_key": "made-up key"}],
    )
    run_cli("import-accounts", tmp_path, accounts_dir)
    run_cli("update-accounts", tmp_path / "account_requests.parquet", accounts_dir)
    options = ("--kind", "searches", "--rate", 5, *table_args)
    serve_output = run_cli(
        "serve", tmp_path / "api_requests.parquet", accounts_dir, *options
    )
    assert json.loads(serve_output) == {"status": "ok", "count": 1}
    assert_rows(
        TableStore(spark, str(accounts_dir)).read("credits"),
        [(1, 95, base_request["ts"])],
    )

    run_cli("query", "metering.price_requests", tmp_path, tmp_path / "prices")
    assert_rows(spark.read.parquet(str(tmp_path / "prices")), [(1, True, 100, 0, 1)])
