import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from paceline.tracks import clock
from paceline.tracks.efforts import effort_track_stats
from tests.samples import (
    DEGREES_PER_METRE,
    make_point,
    make_northbound_track,
    make_saved_effort,
)
from tests.support import timestamp_at, make_df, collect_sorted_tuples


def latitude_north_by(metres):
    return 48 + metres * DEGREES_PER_METRE


def test_clean_steps_drops_invalid_points_and_flags_pauses_and_jumps(spark):
    rows = [
        make_point("a", 0, latitude_north_by(0), ele=10.0),
        make_point("a", None, latitude_north_by(500)),
        make_point("a", 5, None),
        make_point("a", 10, latitude_north_by(300), ele=10.3),
        make_point("a", 10, latitude_north_by(900)),
        make_point("a", 11, latitude_north_by(330.001)),
        make_point("a", 21.5, latitude_north_by(9000)),
    ]
    assert collect_sorted_tuples(
        clock.clean_steps(make_df(spark, "trackpoints", rows * 2)).drop("activity")
    ) == [
        (timestamp_at(10), 10, 300, 0.3, "ok"),
        (timestamp_at(11), 1, 30.001, None, "jump"),
        (timestamp_at(21.5), 10.5, 8669.999, None, "pause"),
    ]


def test_splits_assign_each_step_to_its_starting_kilometre(spark):
    trackpoints_df = make_df(
        spark, "trackpoints", make_northbound_track("a", [25] * 40 + [30] * 35)
    )
    splits = collect_sorted_tuples(
        clock.kilometre_splits(trackpoints_df), "km", "dist_m", "time_s"
    )
    assert splits == [(1, 1000, 40), (2, 1020, 34), (3, 30, 1)]


def test_fastest_segments_match_brute_force_search(spark):
    steps_m = random.Random(0).choices([0, 0, 5, 20, 28], k=1500)
    cumulative_m = np.cumsum([0, *steps_m])
    starts, ends = np.triu_indices(len(cumulative_m))

    def brute_force_fastest(target_m):
        reaches_target = cumulative_m[ends] - cumulative_m[starts] >= target_m
        seconds, end = min(zip((ends - starts)[reaches_target], ends[reaches_target]))
        return target_m, seconds, timestamp_at(int(end))

    trackpoints_df = make_df(spark, "trackpoints", make_northbound_track("a", steps_m))
    actual_df = clock.fastest_stretches(trackpoints_df, targets_m=(60, 150)).drop(
        "activity"
    )
    assert collect_sorted_tuples(actual_df) == [
        brute_force_fastest(60),
        brute_force_fastest(150),
    ]


def test_effort_stats_handle_ranges_of_any_length_and_alignment(spark):
    num_points, index_col = 70_000, col("id")
    track_df = spark.range(num_points).select(
        lit("1.gpx").alias("activity"),
        timestamp_seconds(index_col).alias("point_time"),
        (index_col * 2 * DEGREES_PER_METRE).alias("lat"),
        lit(7.0).alias("lon"),
        (index_col / 2).alias("ele"),
        (index_col * 7919 % 100_003).cast("int").alias("hr"),
        lit(None).cast("int").alias("cad"),
    )
    heart_rates = np.arange(num_points) * 7919 % 100_003
    rng = random.Random(0)
    ranges = [
        (0, 0),
        (31, 32),
        (32, 63),
        (5, 20),
        (1023, 65_536),
        (-9, 3),
        (69_990, 2**31 - 1),
    ]
    ranges += [tuple(sorted(rng.sample(range(num_points), 2))) for _ in range(20)]
    empty_ranges = [(5, 4), (None, 3), (num_points, num_points + 5), (-9, -1)]
    efforts = [
        make_saved_effort(i, start_index=start, end_index=end)
        for i, (start, end) in enumerate(ranges + empty_ranges)
    ]
    stats = collect_sorted_tuples(
        effort_track_stats(make_df(spark, "saved_efforts", efforts * 2), track_df)
    )
    assert len(stats) == len(ranges)
    for (start, end), (_, _, *actual) in zip(ranges, stats):
        hr_slice = heart_rates[max(start, 0) : end + 1]
        num_steps = len(hr_slice) - 1
        assert actual == pytest.approx(
            [
                len(hr_slice),
                end < num_points,
                hr_slice.mean(),
                hr_slice.max(),
                2 * num_steps,
                num_steps / 2,
            ]
        )
