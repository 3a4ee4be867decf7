"""Test summary file reads and bootstrap confidence bands on synthetic rides."""

import pytest

from paceline.operators.bootstrap import bootstrap_confidence_band
from paceline.sources.ride_store import read_ride_dates
from tests.support import make_df, collect_sorted_tuples


def test_partition_count_does_not_grow_with_summary_file_count(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    ride_ids = range(2, 100 * parallelism)
    for ride_id in ride_ids:
        (tmp_path / f"{ride_id}.txt").write_text(f"Name: made up\nDate: day-{ride_id}")
    (tmp_path / "1.txt").write_text("")
    (tmp_path / "0.txt").mkdir()
    dates_df = read_ride_dates(spark, str(tmp_path))
    assert collect_sorted_tuples(dates_df) == [
        (1, None),
        *((ride_id, f"day-{ride_id}") for ride_id in ride_ids),
    ]
    assert (
        len(dates_df.inputFiles()) == 1
        and dates_df.rdd.getNumPartitions() == parallelism
    )


@pytest.mark.parametrize("block_rows", [2000, 8])
def test_label_columns_pass_through_without_changing_confidence_band(spark, block_rows):
    day_by_ride = {1: "monday", 2: None}
    rows = [
        (ride_id, i % 7, i * i, day)
        for ride_id, day in day_by_ride.items()
        for i in range(6 * ride_id)
    ]
    points_df = make_df(
        spark, "ride long, grade double, power double, day string", rows
    )
    options = {"replicates": 50, "grid_points": 5, "block_rows": block_rows}
    unlabelled = collect_sorted_tuples(
        bootstrap_confidence_band(points_df, "ride", "grade", "power", **options)
    )
    labelled = collect_sorted_tuples(
        bootstrap_confidence_band(
            points_df, "ride", "grade", "power", labels=["day"], **options
        )
    )
    assert len(unlabelled) == 10 and labelled == [
        (ride_id, day_by_ride[ride_id], *rest) for ride_id, *rest in unlabelled
    ]
