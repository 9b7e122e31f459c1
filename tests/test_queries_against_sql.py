import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.sql_cases import SQL_BY_QUERY
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    write_empty_tables,
    settings,
    write_tables,
)

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def odd_dir(spark, data_dir, tmp_path_factory):
    return write_tables(
        write_empty_tables(data_dir, tmp_path_factory.mktemp("odd")),
        **generate_edge_case_tables(seed=1)
    )


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert assert_matches_sql(spark, data_dir, query, SQL_BY_QUERY[query]) > 0


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_data_conf(spark, odd_dir, query):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_sql(spark, odd_dir, query, SQL_BY_QUERY[query])
