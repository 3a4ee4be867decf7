from datetime import UTC, datetime

from paceline.rides import activities
from paceline.rides.coverage import merge_overlapping_efforts
from paceline.rides.power import (
    category_samples,
    find_personal_bests,
    filter_study_efforts,
)
from paceline.rides.trends import power_bars, fit_ride_lines
from tests.samples import make_saved_effort, make_activity_summary
from tests.support import make_df, collect_sorted_tuples

NAN = float("nan")


def efforts(spark, *grades_and_powers):
    return make_df(
        spark,
        "saved_efforts",
        [make_saved_effort(i, *e) for i, e in enumerate(grades_and_powers)],
    )


def test_road_rides_are_filtered_by_exact_type_and_name(spark):
    types_and_names = [
        ("Ride", "Gravel"),
        ("Ride", "gravel"),
        ("Ride", None),
        ("Run", "x"),
        (None, "x"),
    ]
    rows = [
        make_activity_summary(i, activity_type=activity_type, activity_name=name)
        for i, (activity_type, name) in enumerate(types_and_names)
    ]
    rides_df = activities.filter_road_rides(make_df(spark, "activity_summaries", rows))
    assert collect_sorted_tuples(rides_df, "activity_id") == [(1,), (2,)]


def test_date_bounds_are_exclusive_at_utc_midnight(spark):
    start_times = [
        (2022, 3, 1),
        (2022, 3, 1, 0, 0, 1),
        (2022, 3, 1, 23, 59),
        (2022, 3, 2),
    ]
    rows = [
        make_activity_summary(i, start_date=datetime(*s, tzinfo=UTC))
        for i, s in enumerate(start_times)
    ]
    in_range_df = activities.filter_started_between(
        make_df(spark, "activity_summaries", rows), "2022-03-01", "2022-03-02"
    )
    assert collect_sorted_tuples(in_range_df, "activity_id") == [(1,), (2,)]
    assert collect_sorted_tuples(
        activities.get_latest_activities(in_range_df, 1), "activity_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        activities.get_latest_activities(in_range_df, 1, oldest_first=True),
        "activity_id",
    ) == [(1,)]


def test_format_summaries_rounds_half_up_and_renders_nulls_as_none(spark):
    complete_summary = make_activity_summary(
        1,
        activity_name="100%\r\nuphill",
        start_date_local=datetime(2021, 3, 14, 2, 30, 0, 999),
        distance=1005.0,
        total_elevation_gain=512.0,
        moving_time=93_725,
        average_speed=7.5125,
        average_watts=185.45,
    )
    formatted_df = activities.format_summaries(
        make_df(
            spark,
            "activity_summaries",
            [complete_summary, make_activity_summary(2, moving_time=-1)],
        )
    )
    assert [text for _, text in collect_sorted_tuples(formatted_df)] == [
        "Name: 100%  uphill\nDate: 2021-03-14 02:30:00\nDist: 1.01 km\nElevation: 512.00 m\n"
        "Time: 26:02:05\nSpeed: 27.05 km/h\nPower: 185.5 w\n",
        "Name: None\nDate: 2021-06-01 10:00:00\nDist: None km\nElevation: None\n"
        "Time: None\nSpeed: None km/h\nPower: None w\n",
    ]


def test_power_bars_grade_bounds_are_exclusive(spark):
    bars_df = power_bars(
        efforts(spark, (-3, 1), (-2.9, NAN), (23.9, 1), (24, 1), (NAN, 1), (None, 1))
    )
    assert collect_sorted_tuples(bars_df, "avg_grade", "avg_power") == [
        (-2.9, None),
        (23.9, 1),
    ]


def test_steep_efforts_require_non_null_plausible_power(spark):
    study_df = filter_study_efforts(
        efforts(spark, (6.9, None), (7, 100), (7, 101), (8, None), (8, NAN))
    )
    assert collect_sorted_tuples(study_df, "effort_id") == [(0,), (2,)]
    assert collect_sorted_tuples(category_samples(study_df, "aerobic")) == [(1, 7, 101)]
    assert collect_sorted_tuples(category_samples(study_df, "anaerobic")) == []


def test_linear_fit_is_null_for_ride_with_one_distinct_grade(spark):
    fits_df = fit_ride_lines(efforts(spark, (0.0, 2), (-0.0, 3), (2, None)))
    assert collect_sorted_tuples(fits_df) == [(1, 2, None, None)]


def test_tie_does_not_set_new_personal_best(spark):
    history_df = efforts(spark, *((1, power) for power in (200, 200, 150, 210)))
    personal_bests_df = find_personal_bests(
        filter_study_efforts(history_df.union(history_df))
    )
    assert collect_sorted_tuples(personal_bests_df, "effort_id", "previous_power") == [
        (0, None),
        (3, 200),
    ]


def test_merges_overlapping_efforts_but_not_adjacent_ones(spark):
    index_ranges = [
        (0, 10),
        (10, 20),
        (12, 12),
        (12, 15),
        (21, 30),
        (40, 35),
        (None, 50),
    ]
    rows = [
        make_saved_effort(i, start_index=start, end_index=end)
        for i, (start, end) in enumerate(index_ranges)
    ]
    assert collect_sorted_tuples(
        merge_overlapping_efforts(make_df(spark, "saved_efforts", rows * 2)).drop(
            "activity_id"
        )
    ) == [
        (1, 0, 20, 4, 3),
        (2, 21, 30, 1, 1),
    ]
