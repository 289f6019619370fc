"""Check queries with reference SQL against DuckDB, and smoke-test the rest on extreme input."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import SparkSession

from panelmill.cli import discover_queries
from tests import samples
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


def _assert_query_matches_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], data_dir)


@pytest.fixture(scope="module")
def comparisons(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[dict]:
    """Run the selected comparisons concurrently, as one small query leaves most cores idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for name, tables in selected:
        with suppress(pytest.skip.Exception):
            data_dir = request.getfixturevalue(tables)
            futures[name, tables] = pool.submit(
                _assert_query_matches_sql, spark.newSession(), name, data_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(
    request, comparisons: dict[tuple, Future], name: str, tables: str
):
    request.getfixturevalue(tables)
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def overflowing_dir(tmp_path_factory):
    """Write edge-case tables with some values large enough to overflow when squared."""
    tables = samples.generate_edge_case_tables()
    for row in tables["raw_observations"][::37]:
        row["obs_value"] = "1.7e308"
    for row in tables["panel_archive"][::37]:
        row["value"] = 1.7e308
    return samples.write_tables(tmp_path_factory.mktemp("overflowing"), **tables)


def test_queries_without_sql_tolerate_numeric_overflow(spark, overflowing_dir):
    def run_query(name):
        return QUERIES[name](spark.newSession(), overflowing_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        assert all(
            result.num_columns
            for result in pool.map(run_query, QUERIES.keys() - SQL.keys())
        )
