"""Test master data consolidation, loading and maintenance. All personal data is synthetic."""

import json
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from recordhub.operators import search
from recordhub.plans import ingestion
from recordhub.queries import feeds, feeds_sql
from tests.plain_readers import PERSON_COLUMNS, sha256
from tests.support import (
    assert_rows,
    bag,
    to_dicts,
    create_drop_folder,
    create_df,
    run_sql,
)

NOW = datetime(2025, 5, 1, 12, tzinfo=UTC)
CORE_COLUMNS = ["canonical_key", *PERSON_COLUMNS, "ingest_timestamp"]

FILES = {
    "a.csv": "Full Name;E-Mail;n_rows;ingest_timestamp\nAnn;A@x;7;old\nBob;b@x\n1;2;3;4;5\n",
    "b.jsonl": '{"name": "ANN ", "email": "a@x", "home": {"city": "Rome"}}\n{"name": "Cy"}\n'
    '{"name": "Di", "Name": "other", "phone": "1"\n{"name": "Bob", "email": "b@x"\n',
    "c.csv": "first_name,last_name\nEd,E\nFlo,F\n",
    "d.txt": "notes",
}


def test_consolidate_folder_writes_wide_master_and_reject_tables(
    spark, tmp_path, store
):
    result = ingestion.consolidate_folder(
        create_drop_folder(spark, tmp_path / "in", FILES), store, as_of=NOW
    )
    assert (result.loaded, result.removed, result.final) == (6, 2, 4)
    master_df = store.read("master")
    assert master_df.columns == [*CORE_COLUMNS, "home_city", "n_rows"]
    assert_rows(
        master_df,
        [
            (sha256("ann||a@x"), "ann", "", "", "a@x", "", "", NOW, "", "7"),
            (sha256("bob||b@x"), "bob", "", "", "b@x", "", "", NOW, "", ""),
            (sha256("cy||"), "cy", "", "", "", "", "", NOW, "", ""),
            (sha256("no_key"), "", "ed", "e", "", "", "", NOW, "", ""),
        ],
    )
    assert_rows(
        store.read("skipped_files").drop("explanation"), [("d.txt", "unsupported")]
    )
    assert store.read("quarantine").count() == 3
    assert_rows(
        store.read("keyless_records").select("cells"), [(["Ed", "E"],), (["Flo", "F"],)]
    )


def test_aliases_and_key_columns_are_configurable(spark, tmp_path):
    drop_folder = create_drop_folder(
        spark, tmp_path, {"a.csv": "Tel,Member No,full_name\n 1 ,M7,Ann\n"}
    )
    rules = ingestion.IdentityRules({"tel": "phone"}, ("member_no", "phone"))
    [row] = to_dicts(ingestion.FolderContents(drop_folder, rules).keyed())
    assert (row["canonical_key"], row["name"]) == (sha256("M7||1"), None)


def test_repaired_records_use_source_file_key_columns(spark, tmp_path, store):
    contents = {**FILES, "only_broken.json": '{"name": "Gil"'}
    ingestion.reingest_repaired(
        create_drop_folder(spark, tmp_path / "in", contents), store, as_of=NOW
    )
    assert_rows(
        store.read("gained"), [(sha256("di||"), "di", "", "", "", "", "", NOW, "", "")]
    )


def test_legacy_file_keys_match_unicode_equivalent(spark, tmp_path, store):
    russian_csv = "name,city\nИван Петров,Москва\n"
    japanese_sql = "INSERT INTO t (name) VALUES ('ソ');\n" * 9
    contents = {
        "twin.csv": russian_csv,
        "guessed.csv": russian_csv.encode("windows-1251"),
        "given.sql": japanese_sql.encode("shift_jis"),
    }
    override_rows = [
        ("twin.csv", "koi8-r"),
        ("guessed.csv", "utf-8"),
        ("given.sql", "shift_jis"),
    ]
    drop_folder = create_drop_folder(spark, tmp_path / "in", contents, split_bytes=50)
    overrides_df = create_df(spark, override_rows, "file_name STRING, encoding STRING")
    assert (
        ingestion.consolidate_legacy_folder(drop_folder, store, overrides_df).loaded
        == 11
    )
    assert_rows(store.read("master").select("name"), [("иван петров",), ("ソ",)])
    assert_rows(
        store.read("file_encodings").select("encoding", "origin"),
        [("utf-8", "detected"), ("windows-1251", "detected"), ("shift_jis", "given")],
    )


def test_validation_cleans_before_hashing_and_stores_rejected_rows(spark, store):
    rows = [
        ("Ann\xa0 Lee\t", "a@x", " x\x00 "),
        ("ann lee", "A@X", "y"),
        ("\t", None, "z"),
    ]
    ingestion.consolidate_validated(
        create_df(spark, rows, "name STRING, email STRING, notes STRING"), store
    )
    assert_rows(
        store.read("master").select("canonical_key", "notes"),
        [(sha256("ann lee||a@x"), "x")],
    )
    assert_rows(
        store.read("rejected").select("notes", "missing_fields"),
        [("z", ["name", "email"])],
    )


def test_consolidate_feeds_keeps_one_intact_input_row_per_key(spark, data_dir):
    inputs = run_sql(data_dir, feeds_sql.COMBINED_FEED_ROWS)
    result_df = feeds.consolidate_feeds(spark, data_dir)
    assert bag(result_df.drop("n_rows")) <= bag(inputs)
    key_counts = bag(inputs.select(["canonical_key"]))
    assert_rows(
        result_df.select("canonical_key", "n_rows"),
        [(*key, n) for key, n in key_counts.items()],
    )
