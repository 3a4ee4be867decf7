"""Check that each query matches its reference SQL statement on the sample tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark import inheritable_thread_target

from paceline.operators.skew import MAX_GROUP_ROWS_KEY
from paceline.plans.catalog import get_named_queries
from paceline.plans.statements import load_statements
from tests.support import assert_same_rows, run_sql, settings

QUERIES = get_named_queries()
STATEMENTS = load_statements()

WINDOWED_QUERIES = [
    "distance_windows",
    "window_classes",
    "interval_bouts",
    "interval_parameter_sweep",
    "kilometre_splits",
    "fastest_stretches",
    "speed_by_grade",
    "effort_track_stats",
    "ride_effort_coverage",
    "power_outliers",
    "personal_best_history",
    "log_curve",
    "post_length_series",
    "blog_cadence",
    "collocations",
]


@pytest.fixture(scope="module")
def expected(tables):
    return cache(lambda name: run_sql(STATEMENTS[name], tables))


@pytest.fixture(scope="module")
def results(request, spark, tables):
    return run_queries_concurrently(request, spark, tables)


@pytest.fixture(scope="module")
def split_results(request, spark, tables):
    with settings(spark, {MAX_GROUP_ROWS_KEY: 40, "spark.sql.ansi.enabled": False}):
        return run_queries_concurrently(request, spark, tables)


def run_queries_concurrently(request, spark, tables):
    """Run the queries of all selected tests using this fixture; serial runs leave cores idle."""
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name):
        return QUERIES[name](spark, tables).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_query), name)
            for name in query_names
        }


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_reference_sql(results, expected, name):
    assert_same_rows(results[name].result(), expected(name))


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_query_matches_reference_sql_with_skew_splitting_and_ansi_disabled(
    split_results, expected, name
):
    assert_same_rows(split_results[name].result(), expected(name))
