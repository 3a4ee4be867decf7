import csv

import pyarrow.parquet as pq
import pytest

from paceline.jobs import gpx_intervals
from paceline.jobs.track_zones import TrackZones
from paceline.tracks import intervals, points
from tests.samples import (
    EXPECTED_INTERVAL_REPORT,
    gpx,
    make_interval_latitudes,
    make_point,
    make_northbound_track,
)
from tests.support import (
    assert_same_rows,
    make_df,
    stop_before_commit,
    collect_sorted_tuples,
)


def test_gpx_job_writes_raw_trusted_and_refined_zones(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    zones_dir = tmp_path / "zones"
    filenames = [' "a", \\b.gpx', "c.gpx"]
    landing_dir.mkdir()
    for name in filenames:
        (landing_dir / name).write_text(gpx(make_interval_latitudes()))
    (landing_dir / "broken.gpx").write_text("<gpx><trkpt la")
    expected = [(name, *row) for name in filenames for row in EXPECTED_INTERVAL_REPORT]
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                gpx_intervals.run(spark, str(landing_dir), str(zones_dir))
            )
            == expected
        )
    lines = [
        line
        for part_file in sorted(zones_dir.glob("refined/*.csv"))
        for line in part_file.read_text().splitlines()
    ]
    assert list(csv.reader(lines)) == [list(map(str, row)) for row in expected]
    row_counts = {
        zone: spark.read.parquet(f"{zones_dir}/{zone}").count()
        for zone in ("raw", "trusted", "activity_totals")
    }
    assert row_counts == {"raw": 2 * 92, "trusted": 2 * 31, "activity_totals": 2}


def test_empty_input_directory_produces_empty_report(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    assert (
        collect_sorted_tuples(
            gpx_intervals.run(spark, f"{tmp_path}/drop", f"{tmp_path}/zones")
        )
        == []
    )


@pytest.mark.parametrize("zone", ["raw", "refined"])
def test_batch_recomputes_only_affected_activities_and_recovers_from_failure(
    spark, tmp_path, zone
):
    run_points = [
        make_point("run", i, lat) for i, lat in enumerate(make_interval_latitudes())
    ]
    distant_point = make_point("run", 500, 49.0)
    first_batch, second_batch = (
        points.parse_feed_points(make_df(spark, "trackpoints", rows))
        for rows in (
            run_points + make_northbound_track("old", [2] * 6),
            [distant_point, run_points[5], *make_northbound_track("new", [3] * 3)],
        )
    )
    zones = TrackZones(spark, str(tmp_path))
    zones.apply(first_batch, "one")
    with stop_before_commit(f"{zone}/commits"):
        zones.apply(second_batch, "two")
    for _ in range(2):
        report = zones.apply(second_batch, "two")
    assert collect_sorted_tuples(report, "activity", "cat2", "change") == [
        ("new", 0, "new"),
        ("old", 0, "kept"),
        ("run", 0, "rebuilt"),
    ]
    assert_same_rows(
        report.drop("change"),
        intervals.interval_report(first_batch.union(second_batch)),
    )
    assert_same_rows(
        zones.trusted.read(), points.distance_windows(first_batch.union(second_batch))
    )
    for table in (zones.raw, zones.trusted, zones.refined):
        _, second_commit = table.commits()
        assert table.written_by(second_commit).where("activity = 'old'").isEmpty()


def test_small_batch_skips_unrelated_raw_zone_files(spark, tmp_path):
    def make_batch(rows):
        return points.parse_feed_points(make_df(spark, "trackpoints", rows))

    zones = TrackZones(spark, str(tmp_path))
    zones.apply(
        make_batch(
            [
                row
                for i in range(40)
                for row in make_northbound_track(f"run{i}", [2] * 5)
            ]
        ),
        "one",
    )
    files = list(tmp_path.glob("raw/**/*.parquet"))
    unrelated_files = [
        f
        for f in files
        if "run7" not in pq.ParquetFile(f).read()["activity"].to_pylist()
    ]
    assert len(unrelated_files) > 0.9 * len(files)
    for file in unrelated_files:
        file.write_text(
            "damaged on purpose, so that reading this file would fail the test"
        )
    report = zones.apply(make_batch(make_northbound_track("run7", [2] * 6)[-1:]), "two")
    assert collect_sorted_tuples(
        report.where("change != 'kept'"), "activity", "time_s"
    ) == [("run7", 6)]
