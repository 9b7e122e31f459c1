import random
from datetime import UTC, datetime
from functools import cache

import pytest

from recordhub.operators import candidates, matching, paging, search
from tests.plain_readers import sha256
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    bag,
    to_dicts,
    create_df,
    settings,
)

MASTER_SCHEMA = "canonical_key STRING, ingest_timestamp TIMESTAMP, name STRING, email STRING, `n.b` STRING"
SEARCH_SCHEMA = "name_like STRING, email_like STRING, page_limit INT, page_offset INT"


@cache
def starts_with(value, term):
    if not term:
        return True
    if term[0] == "%":
        return any(
            starts_with(value[start:], term[1:]) for start in range(len(value) + 1)
        )
    escaped = term[:2] in ("\\\\", "\\%", "\\_")
    char_matches = value != "" and (term[0] == "_" or term[escaped] == value[0])
    return char_matches and starts_with(value[1:], term[1 + escaped :])


def find_matching_records(records, name_like, email_like):
    terms = (f"%{name_like}", f"%{email_like}")
    return sorted(
        record for record in records if all(map(starts_with, record[2:4], terms))
    )


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices("aaabb%_\\.(\n📇É", k=rng.randrange(14)))

    def random_timestamp():
        return datetime(2025, 1, rng.choice([1, 2]), tzinfo=UTC)

    rows = [
        (
            sha256(str(rng.randrange(400))),
            random_timestamp(),
            random_text(),
            random_text(),
            "",
        )
        for _ in range(600)
    ]
    hot_key_rows = [(*rows[0][:2], "ab", "ba", str(i % 150)) for i in range(400)]
    return rows + hot_key_rows + [(*rows[1][:2], "aa", "", "")] * 600


@pytest.fixture(scope="module")
def searches(records):
    rng = random.Random(2)

    def random_term(column_index):
        suffix = rng.choice(records[:600])[column_index][rng.randrange(3) :]
        return rng.choice(
            ["", suffix, "".join(rng.choices("ab%_\\.📇", k=rng.randrange(6)))]
        )

    filters = [("", "")] * 20 + [(random_term(2), random_term(3)) for _ in range(250)]
    return [
        (
            *terms,
            rng.choice([1, 7, 300]),
            rng.choice([0, 0, 3, rng.randrange(1_700), 2**31 - 1]),
        )
        for terms in filters * 2
    ]


@pytest.fixture
def stored(spark, records, tmp_path):
    create_df(spark, records, MASTER_SCHEMA).write.parquet(str(tmp_path / "master"))
    return spark.read.parquet(str(tmp_path / "master"))


@pytest.mark.parametrize("shard_bytes", [matching.SHARD_BYTES, 10_000])
def test_counts_match_brute_force(spark, stored, records, searches, shard_bytes):
    counts_df = matching.count_matches(
        create_df(spark, searches, SEARCH_SCHEMA), stored, shard_bytes
    )
    filters = {request[:2] for request in searches}
    assert_rows(
        counts_df,
        [(*terms, len(find_matching_records(records, *terms))) for terms in filters],
    )


@pytest.mark.parametrize(
    ("bucket_rows", "shard_bytes"), [(10_000, 40_000), (20, 1 << 30)]
)
def test_pages_match_full_sort(
    spark, stored, records, searches, bucket_rows, shard_bytes, monkeypatch
):
    monkeypatch.setattr(paging, "WINDOW_ROWS", bucket_rows)
    expected = [
        (*terms, limit, offset, row_no, record)
        for *terms, limit, offset in set(searches)
        for row_no, record in enumerate(
            find_matching_records(records, *terms)[offset : offset + limit], 1
        )
    ]
    with settings(spark, LARGE_DATA_CONF):
        requests_df = create_df(spark, searches, SEARCH_SCHEMA)
        result = paging.run_searches(
            requests_df, stored, None, bucket_rows, shard_bytes
        )
        assert_rows(result.rows, expected)
        totals = {
            (*request, len(find_matching_records(records, *request[:2])))
            for request in searches
        }
        assert_rows(
            result.searches.select(*paging.SEARCH_COLUMNS, "total_records"), totals
        )


def test_tasks_emit_only_matches_on_requested_pages(
    spark, stored, records, monkeypatch
):
    emitted_dfs = []
    original_matches = matching.FilterIndex.matches

    def matches_spy(index, df):
        emitted_dfs.append(original_matches(index, df))
        return emitted_dfs[-1]

    monkeypatch.setattr(matching.FilterIndex, "matches", matches_spy)
    requests = [("a", "", 7, 0), ("a", "", 5, 900), ("", "", 1, 3)]
    result = paging.run_searches(create_df(spark, requests, SEARCH_SCHEMA), stored)
    assert emitted_dfs[0].count() == 13 and "record" not in emitted_dfs[0].columns
    boundary_rows = [
        (
            *terms,
            limit,
            offset,
            row_no,
            find_matching_records(records, *terms)[offset + row_no - 1],
        )
        for *terms, limit, offset in requests
        for row_no in {1, limit}
    ]
    assert_rows(result.outer_rows, boundary_rows)


def test_page_rows_are_not_shuffled(spark, stored, searches):
    with settings(spark, LARGE_DATA_CONF):
        pages_df = paging.run_searches(
            create_df(spark, searches, SEARCH_SCHEMA), stored
        ).rows
        plan = pages_df._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan and "Join" not in plan


def test_first_bucket_pages_are_distributed_across_partitions(
    spark, stored, records, monkeypatch
):
    monkeypatch.setattr(paging, "WINDOW_ROWS", 200)
    monkeypatch.setattr(matching, "SHARE_ROWS", 1)
    requests = [("", "", limit, 0) for limit in [*range(1, 150), len(records)]]
    with settings(spark, LARGE_DATA_CONF):
        pages_df = paging.run_searches(
            create_df(spark, requests, SEARCH_SCHEMA), stored
        ).rows.checkpoint()
    numbered_rows = list(enumerate(sorted(records), 1))
    assert_rows(
        pages_df,
        [
            (*request, *row)
            for request in requests
            for row in numbered_rows[: request[2]]
        ],
    )
    rows_per_partition = bag(pages_df.selectExpr("spark_partition_id()"))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_pagination_covers_all_matches_with_nulls_and_duplicates(
    spark, records, monkeypatch
):
    monkeypatch.setattr(paging, "_STRETCH", 100)
    monkeypatch.setattr(matching, "SHARE_ROWS", 1)
    base_row = records[-1]
    rows_with_nulls = [
        (*base_row[:i], None, *base_row[i + 1 :]) for i in range(len(base_row))
    ]
    matchable_rows = [*records, rows_with_nulls[1], rows_with_nulls[4]]
    sorted_rows = sorted(
        matchable_rows, key=lambda record: [(v is not None, v) for v in record]
    )
    matches = {
        t: [r for r in sorted_rows if starts_with(r[2], f"%{t}")]
        for t in ("", "a", "a%a")
    }
    requests = [
        (term, "", 70, offset) for term in matches for offset in range(0, 1_700, 45)
    ]
    expected = [
        (term, "", limit, offset, row_no, record)
        for term, _, limit, offset in requests
        for row_no, record in enumerate(matches[term][offset : offset + limit], 1)
    ]
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        master_df = create_df(spark, records + rows_with_nulls, MASTER_SCHEMA)
        requests_df = create_df(spark, requests * 2, SEARCH_SCHEMA)
        boundary_columns = ["canonical_key", "n.b"]
        result = paging.run_searches(
            requests_df, master_df, None, 500, 12_000, outer_columns=boundary_columns
        )
        assert_rows(result.rows, expected)
        last_row_numbers = {row[:4]: row[4] for row in expected}
        boundary_rows = [
            row for row in expected if row[4] in (1, last_row_numbers[row[:4]])
        ]
        assert_rows(
            result.outer_rows,
            [(*row, (record[0], record[4])) for *row, record in boundary_rows],
        )


@pytest.mark.parametrize(("n_searches", "n_records"), [(0, 9), (9, 0)])
def test_empty_searches_or_records_return_no_rows(
    spark, records, searches, n_searches, n_records
):
    requests_df = create_df(spark, searches[:n_searches], SEARCH_SCHEMA)
    result = paging.run_searches(
        requests_df, create_df(spark, records[:n_records], MASTER_SCHEMA)
    )
    assert result.rows.columns == [*paging.SEARCH_COLUMNS, "row_no", "record"]
    assert result.rows.isEmpty() and result.outer_rows.isEmpty()


@pytest.mark.parametrize("table_cells", [0, 5_000])
def test_counts_are_correct_when_literals_exceed_table_capacity(
    spark, stored, records, searches, table_cells, monkeypatch
):
    monkeypatch.setattr(candidates, "_TABLE_CELLS", table_cells)
    counts_df = matching.count_matches(
        create_df(spark, searches, SEARCH_SCHEMA), stored
    )
    filters = {request[:2] for request in searches}
    assert_rows(
        counts_df,
        [(*terms, len(find_matching_records(records, *terms))) for terms in filters],
    )


def test_stored_index_size_is_comparable_to_filter_size(spark):
    filters_df = spark.range(5_000).selectExpr(
        "md5(string(id)) AS name_like", "'' AS email_like"
    )
    index = matching.FilterIndex.build(filters_df)
    assert sum(index.folder.sizes().values()) < 5_000 * 150
    records_df = filters_df.selectExpr(
        "concat('x', name_like) AS name", "'' AS email", "'' AS bucket"
    )
    assert bag(index.counts(records_df).select("count")) == {(1,): 5_000}


def test_sampled_estimates_are_within_tolerance(spark):
    row_count = 3 * matching.ESTIMATE_SAMPLE_ROWS
    master_df = spark.range(row_count).selectExpr(
        "concat('<', id % 100, '>') AS name", "string(id) AS email"
    )
    expected = {
        ("", ""): row_count,
        ("<7>", ""): row_count / 100,
        ("<1", ""): row_count * 0.11,
        ("", "123456"): 1,
    }
    estimates_df = matching.estimate_matches(
        create_df(spark, expected, SEARCH_SCHEMA), master_df
    )
    actual = {
        (name, email): estimate for name, email, estimate in estimates_df.collect()
    }
    assert actual["", ""] == row_count
    assert all(
        abs(actual[f] - count) <= max(0.2 * count, 0.002 * row_count)
        for f, count in expected.items()
    )


def test_term_with_many_wildcards_does_not_hang(spark):
    master_df = create_df(spark, [("a" * 5_000,)], "name STRING")
    assert search.filter_records(master_df, {"name_like": "a%" * 100 + "b"}).isEmpty()


def test_filter_records_combines_terms_and_ignores_empty_terms(stored, records):
    terms = {"name_like": "a_", "n.b": "7", "email_like": "", "email": None}
    assert_rows(
        search.filter_records(stored, terms), [r for r in records if r[4] == "7"]
    )
    assert search.filter_records(stored, {"name_like": "A"}).isEmpty()
    case_insensitive_df = search.filter_records(
        stored, {"name_like": "Aé"}, ignore_case=True
    )
    assert_rows(case_insensitive_df, find_matching_records(records, "aÉ", ""))
    assert search.filter_records(stored, {}).count() == len(records)


@pytest.mark.parametrize(
    "arguments", [({"nope": "x"},), ({"nope_like": ""},), ({}, 0), ({}, 10, -1)]
)
def test_search_page_rejects_invalid_arguments(stored, arguments):
    with pytest.raises(ValueError):
        search.search_page(stored, *arguments)


@pytest.mark.parametrize("top_k_rows", [search.TOP_K_ROWS, 0])
def test_consecutive_pages_have_no_gaps_or_overlaps(
    spark, stored, records, monkeypatch, top_k_rows
):
    monkeypatch.setattr(search, "TOP_K_ROWS", top_k_rows)
    matches = find_matching_records(records, "a", "")
    with settings(spark, LARGE_DATA_CONF):
        pages = [
            to_dicts(
                search.search_page(
                    stored, {"name_like": "a"}, limit=5_000, offset=offset
                )
            )
            for offset in (0, 1_000, 2_000)
        ]
    assert list(map(len, pages)) == [1_000, len(matches) - 1_000, 0]
    assert_rows(
        sum(pages, []), [(n, row, len(matches)) for n, row in enumerate(matches, 1)]
    )


def test_export_distributes_duplicates_across_partitions(spark, stored, records):
    with settings(spark, LARGE_DATA_CONF):
        pages_df = search.assign_pages(stored, page_size=70)
    assert_rows(pages_df, [(row, i // 70) for i, row in enumerate(sorted(records))])
    assert (
        max(bag(pages_df.selectExpr("spark_partition_id()")).values())
        < len(records) / 4
    )


def test_get_record_returns_latest_record_for_key(stored, records):
    key = records[0][0]
    latest_ts = max(record[1] for record in records if record[0] == key)
    assert_rows(
        search.get_record(stored, key),
        [min(r for r in records if r[:2] == (key, latest_ts))],
    )
    assert search.get_record(stored, key[:-1]).isEmpty()
