"""Check physical plans for regressions in shuffles, column pruning, pushdown and parsing."""

import re
from unittest import mock

import pytest

from paceline.operators import groups
from paceline.operators.skew import MAX_GROUP_ROWS_KEY
from paceline.plans import posts, power, rides, tracks
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        tracks.interval_report,
        tracks.interval_bouts,
        tracks.cumulative_distance,
        tracks.kilometre_splits,
        tracks.fastest_stretches,
        power.power_box_stats,
        power.personal_best_history,
        power.ride_effort_coverage,
    ],
)
def test_unskewed_groups_use_one_shuffle_without_joins_or_python_udfs(
    spark, tables, query
):
    plan = get_physical_plan(query(spark, tables))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Python|Arrow|SinglePartition", plan)


def test_interval_report_scans_only_required_columns(spark, tables):
    plan = get_physical_plan(tracks.interval_report(spark, tables))
    assert get_scanned_columns(plan) == {"activity", "point_time", "lat", "lon"}


def test_skewed_interval_report_scans_source_twice_and_pushes_down_hot_key_filter(
    spark, tables
):
    with (
        settings(spark, {MAX_GROUP_ROWS_KEY: 1500}),
        mock.patch.object(
            groups, "materialize", wraps=groups.materialize
        ) as materialize_spy,
    ):
        report_df = tracks.interval_report(spark, tables)
    hot_key_df, *downstream_dfs = (
        call.args[0].select("*") for call in materialize_spy.call_args_list
    )
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(activity,.*Current",
        get_physical_plan(hot_key_df),
    )
    assert "Exchange" not in get_physical_plan(hot_key_df)
    assert (
        sum(
            get_physical_plan(df).count("FileScan")
            for df in (hot_key_df, *downstream_dfs, report_df)
        )
        == 2
    )


def test_grade_filters_are_pushed_down(spark, tables):
    plan = get_physical_plan(power.study_efforts(spark, tables))
    assert "GreaterThan(avg_grade,-5.0), LessThan(avg_grade,25.0)" in plan


def test_weekly_post_counts_prune_html_column(spark, tables):
    assert "html" not in get_scanned_columns(
        get_physical_plan(posts.weekly_post_counts(spark, tables))
    )


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (rides.activity_scan, "from_json"),
        (posts.post_scan, "from_json"),
        (tracks.track_union, "from_xml"),
        (posts.term_frequencies, "ArrowEvalPython"),
        (posts.term_frequencies, "!--.*?-->"),
        (posts.term_frequencies, r"\p{Nd}"),
        (posts.monthly_top_terms, "ArrowEvalPython"),
    ],
)
def test_texts_are_parsed_once(spark, tables, query, parser):
    assert get_physical_plan(query(spark, tables)).count(parser) == 1
