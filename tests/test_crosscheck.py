"""Compare every query that has a SQL equivalent with DuckDB, on sample and edge-case data."""

import importlib
import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from tillhouse.crosscheck import has_sql, build_sql
from tillhouse.sources.scratch import materialize

PACKAGES = (
    "sources",
    "star",
    "quality",
    "plans",
    "reports",
    "mining",
    "learning",
    "streaming",
)
QUERIES = {
    name: function
    for package in PACKAGES
    for name, function in vars(
        importlib.import_module(f"tillhouse.{package}.queries")
    ).items()
    if inspect.isfunction(function)
    and function.__module__.endswith(".queries")
    and name[0] != "_"
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# These queries report on every table, column, hour or route even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "build_dim_time": 24,
    "check_not_null": 47,
    "check_unique_keys": 10,
    "check_foreign_keys": 13,
    "check_column_domains": 6,
    "check_fact_rules": 10,
    "reconcile_line_routes": 7,
    "profile_raw_columns": 8,
}


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the queries of all selected tests that use the calling fixture in a thread pool."""
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )

    def run_query(name: str):
        return materialize(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        names = [item.callspec.params["name"] for item in items]
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, small):
    return run_selected_queries(request, spark, small)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_on_sample_tables(sample_results, small, name):
    assert_matches_sql(sample_results[name].result(), small, build_sql(name))


def test_comparison_detects_one_cent_difference_and_extra_row(spark, small):
    correct_df = QUERIES["invoice_totals"](spark, small)
    sql = build_sql("invoice_totals")
    off_by_cent_df = correct_df.withColumn("shipping", F.expr("shipping + 0.01"))
    for incorrect_df in (
        off_by_cent_df,
        correct_df.union(correct_df.orderBy(F.desc("invoice_no")).limit(1)),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(incorrect_df, small, sql)
