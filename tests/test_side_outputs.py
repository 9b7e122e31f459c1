"""Tests for query side-output tables and strict parsing of logged query parameters."""

import pytest

from recordhub.functions.calls import with_params
from recordhub.queries import accounts, feeds, files, models
from recordhub.sinks.store import TableStore
from tests.support import assert_rows, to_dicts, create_df, run_sql


@pytest.fixture
def written(monkeypatch):
    """Return a function that reads a table from the store that received the latest commit."""
    stores, original_commit = [], TableStore.commit

    def commit_spy(store, **kwargs):
        stores.append(store)
        original_commit(store, **kwargs)

    monkeypatch.setattr(TableStore, "commit", commit_spy)
    return lambda name: stores[-1].read(name)


def test_unrecoverable_lines_remain_quarantined(spark, data_dir, written):
    unrecovered_df = files.repair_json_lines(spark, data_dir).filter("NOT recovered")
    assert not unrecovered_df.isEmpty()
    assert_rows(
        written("quarantine").drop("reason"),
        unrecovered_df.select("file_name", "raw_text"),
    )


def test_members_table_maps_each_row_to_its_cluster(spark, data_dir, written):
    feeds.merged_identities(spark, data_dir)
    assert_rows(
        written("members"),
        feeds.identity_clusters(spark, data_dir).drop("cluster_size"),
    )


def test_promotions_for_unknown_users_are_recorded(spark, data_dir, written):
    accounts.promote_admins(spark, data_dir)
    expected_sql = """SELECT DISTINCT request_id, ts, user_email FROM account_requests
        ANTI JOIN users ON email = user_email WHERE request_type = 'promote'"""
    assert_rows(written("unmatched_promotions"), run_sql(data_dir, expected_sql))


def test_aliases_are_suggested_for_unrecognized_identity_columns(
    spark, data_dir, written
):
    roles_df = models.column_role_model(spark, data_dir)
    unknown_count = roles_df.filter(
        "header_role = 'other' AND predicted_role != 'other'"
    ).count()
    assert (
        sum(row["n_files"] for row in to_dicts(written("suggested_aliases")))
        == unknown_count
        > 0
    )


def test_with_params_requires_exactly_one_json_object(spark):
    valid = '{"limit":500,"key":"k"}'
    # Synthetic malformed JSON.
    malformed = [
        valid + suffix
        for suffix in ("}", ',"x":1', "}junk", "]", f",{valid}", f",{valid}]", ",")
    ]
    inputs = [
        valid,
        f" {valid}\n",
        *malformed,
        f"[{valid}]",
        valid[:-1],
        "5",
        "null",
        "",
        None,
    ]
    parsed_df = with_params(
        create_df(spark, zip(inputs), "query_params STRING"), "limit", "key"
    )
    assert_rows(
        parsed_df,
        [(s, 500.0, "k") if s in inputs[:2] else (s, None, None) for s in inputs],
    )
