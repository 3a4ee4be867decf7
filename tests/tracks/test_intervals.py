import random

import pytest

from paceline.plans import tracks
from paceline.plans.statements import load_statements
from paceline.sources.tables import table_path
from paceline.tracks import intervals, points
from paceline.tracks.intervals import IntervalSettings
from tests.samples import (
    EXPECTED_INTERVAL_REPORT,
    make_interval_latitudes,
    make_point,
    make_northbound_track,
)
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted_tuples


def make_points_df(spark, rows):
    return points.parse_feed_points(make_df(spark, "trackpoints", rows))


@pytest.fixture
def interval_run(spark):
    return make_points_df(
        spark,
        [make_point("run", i, lat) for i, lat in enumerate(make_interval_latitudes())],
    )


@pytest.mark.usefixtures("either_plan")
def test_report_for_single_fast_interval(interval_run):
    assert (
        collect_sorted_tuples(intervals.interval_report(interval_run).drop("activity"))
        == EXPECTED_INTERVAL_REPORT
    )


def test_majority_vote_lags_class_change_by_three_windows(interval_run):
    windows = collect_sorted_tuples(
        intervals.window_classes(interval_run), "tot_s", "cat", "cat2"
    )
    assert [end_s // 3 for end_s, raw_class, _ in windows if raw_class] == list(
        range(11, 21)
    )
    assert [
        end_s // 3 for end_s, _, smoothed_class in windows if smoothed_class
    ] == list(range(14, 24))


def test_window_exactly_at_threshold_is_classified_as_slow(spark):
    rows = make_northbound_track("at", [2.9] * 3 + [3.1] * 3) + make_northbound_track(
        "above", [2.9] * 3 + [3.1002] * 3
    )
    windows_df = intervals.window_classes(
        make_points_df(spark, rows), IntervalSettings("haversine")
    )
    assert collect_sorted_tuples(windows_df.where("cat = 1"), "activity", "tot_s") == [
        ("above", 6)
    ]


def test_report_handles_short_and_stationary_activities(spark):
    rows = [
        make_point(f"{num_points} points", i)
        for num_points in (1, 3, 4)
        for i in range(num_points)
    ]
    assert collect_sorted_tuples(
        intervals.interval_report(make_points_df(spark, rows))
    ) == [("4 points", 0, 0.0, 3, "50000:00")]


def test_cumulative_distance_is_null_until_first_non_null_step(spark):
    rows = [
        make_point("a", 0, lat=None),
        *make_northbound_track("a", [2, 3], first_second=1),
        make_point("alone", 0),
    ]
    cumulative_df = points.compute_cumulative_distance(
        make_points_df(spark, rows), "haversine"
    ).drop("activity")
    assert collect_sorted_tuples(cumulative_df) == [
        (0, 0, 0, None),
        (1, None, None, None),
        (2, 2, 2, 1),
        (3, 3, 5, 5 / 3),
    ]


def test_parameter_sweep_includes_combinations_with_no_windows(spark):
    scores = collect_sorted_tuples(
        intervals.run_parameter_sweep(
            make_points_df(spark, make_northbound_track("a", [2] * 4))
        )
    )
    assert len(scores) == 27
    assert {
        (window_steps, num_windows) for window_steps, _, _, num_windows, *_ in scores
    } == {(3, 1), (5, 0), (10, 0)}


@pytest.mark.parametrize(
    "options", [{"model": "flat"}, {"window_steps": 0}, {"vote_span": 0}]
)
def test_invalid_settings_raise_value_error(options):
    with pytest.raises(ValueError):
        IntervalSettings(**options)


@pytest.fixture(scope="module")
def damaged_feed(spark, tmp_path_factory):
    """Write dirty tracks: gaps, duplicates, tied and fractional timestamps, late first GPS fixes."""
    rng, rows = random.Random(7), []
    for activity in range(25):
        elapsed_s = 0.0
        lat = 48.0
        first_fix_index = rng.choice([0, 0, 2, 3, 4, 9, 200])
        for i in range(rng.choice([1, 2, 4, 30, 120])):
            elapsed_s += rng.choice([1, 1, 1, 1, 0.5, 0, 10, 11])
            lat += rng.choice([0, 2e-5, 3e-5, 2e-4, 2e-3])
            row = make_point(
                f"run {activity}",
                elapsed_s if rng.random() > 0.02 else None,
                lat if i >= first_fix_index and rng.random() > 0.15 else None,
                rng.choice([7.12999, 7.13]),
                hr=rng.choice([None, 120, 150]),
                ele=rng.choice([None, 1.0, 1.1]),
                lap_kind=rng.choice([None, "work", "rest", "Work"]),
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2, 9])
    tables_dir = str(tmp_path_factory.mktemp("feed"))
    make_df(spark, "trackpoints", rows).write.parquet(
        table_path(tables_dir, "trackpoints")
    )
    return tables_dir


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "query",
    [
        tracks.window_classes,
        tracks.interval_bouts,
        tracks.fastest_stretches,
        tracks.track_quality_report,
    ],
)
def test_queries_match_reference_sql_on_dirty_tracks(spark, damaged_feed, query):
    expected = run_sql(load_statements()[query.__name__], damaged_feed)
    assert_same_rows(query(spark, damaged_feed), expected)


@pytest.mark.usefixtures("either_plan")
def test_derive_zones_outputs_match_reference_sql(spark, damaged_feed):
    zones = intervals.derive_zones(tracks.point_index(spark, damaged_feed))
    statements = load_statements()
    for zone_df, query_name in zip(
        zones, ("distance_windows", "interval_report", "activity_totals")
    ):
        assert_same_rows(
            zone_df,
            run_sql(statements[query_name], damaged_feed).select(zone_df.columns),
        )
