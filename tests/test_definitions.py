"""Tests that every query with a SQL definition matches that definition's result in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lapsewatch.queries.catalog import all_queries
from lapsewatch.queries.definitions import build_query_sql, has_definition
from tests.support import CLUSTER_LIKE_CONF, assert_same_table, configured, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(filter(has_definition, QUERIES))


def run_all_queries(tables) -> dict[str, Future]:
    """Run the queries concurrently, returning futures so each error is raised in its own test."""

    def run_query(name: str):
        return QUERIES[name](tables.spark, tables.folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in QUERIES_WITH_SQL}


@pytest.fixture(scope="module")
def sample_results(small):
    return run_all_queries(small)


@pytest.fixture(scope="module")
def dirty_results(dirty):
    with configured(dirty.spark, CLUSTER_LIKE_CONF):
        return run_all_queries(dirty)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(name, small, sample_results):
    assert_same_table(
        sample_results[name].result(), run_sql(build_query_sql(name), small.folder)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_dirty_tables_without_broadcasts(name, dirty, dirty_results):
    assert_same_table(
        dirty_results[name].result(), run_sql(build_query_sql(name), dirty.folder)
    )
