"""Test streams with late and out-of-order data, restarting the query for each input batch."""

from datetime import UTC, date, datetime

import pytest

from paceline import commands
from paceline.sources.tables import read_table_stream, table_path
from paceline.streaming.efforts import PowerTrendTracker
from tests.samples import (
    EXPECTED_INTERVAL_REPORT,
    make_effort_detail,
    make_activity_detail,
    gpx,
    make_interval_latitudes,
    make_listing,
    make_point,
    make_northbound_track,
    make_saved_effort,
)
from tests.support import (
    timestamp_at,
    make_df,
    stop_before_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to input tables, process all available data, and return the stream's output."""

    def append_and_run(stream_name, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            writer = make_df(spark, table_name, rows).coalesce(1).write.mode("append")
            writer.parquet(table_path(f"{tmp_path}/in", table_name))
        return commands.follow(spark, stream_name, f"{tmp_path}/in", f"{tmp_path}/out")

    return append_and_run


def test_latest_upload_is_used_regardless_of_arrival_order(deliver):
    gpx_text = gpx(make_interval_latitudes())
    initial_df = deliver(
        "gpx-uploads",
        gpx_files=[
            ("a.gpx", timestamp_at(1), gpx_text),
            ("b.gpx", timestamp_at(5), None),
        ],
    )
    assert collect_sorted_tuples(initial_df) == [
        ("a.gpx", *row, timestamp_at(1)) for row in EXPECTED_INTERVAL_REPORT
    ]
    second_batch = [
        ("a.gpx", timestamp_at(2), ""),
        ("b.gpx", timestamp_at(4), gpx_text),
        *[("c.gpx", timestamp_at(3), gpx_text)] * 2,
    ]
    assert collect_sorted_tuples(deliver("gpx-uploads", gpx_files=second_batch)) == [
        ("c.gpx", *row, timestamp_at(3)) for row in EXPECTED_INTERVAL_REPORT
    ]


def test_late_point_splits_existing_step(deliver):
    first_point, late_point, last_point = make_northbound_track(
        "a", [7, -3], first_second=298
    )
    columns = ("points", "dist_m", "moving_s", "speed_m_s", "last_time")
    assert collect_sorted_tuples(
        deliver("live-distance", trackpoints=[last_point, first_point]), *columns
    ) == [(2, 4, 2, 2, timestamp_at(300))]
    with stop_before_commit("results/commits"):
        deliver(
            "live-distance",
            trackpoints=[late_point, first_point, make_point("a", 301, None)],
        )
    assert collect_sorted_tuples(deliver("live-distance"), *columns) == [
        (3, 10, 2, 5, timestamp_at(300))
    ]


def test_late_point_merges_two_sessions(deliver):
    initial_points = [
        make_point("log", second) for second in (0, 600, 900.000001, None)
    ]
    assert deliver("recording-sessions", trackpoints=initial_points).count() == 3
    assert collect_sorted_tuples(
        deliver(
            "recording-sessions",
            trackpoints=[make_point("log", 300, hr=150), initial_points[0]],
        )
    ) == [
        ("log", timestamp_at(0), timestamp_at(600), 3, 150),
        ("log", timestamp_at(900.000001), timestamp_at(900.000001), 1, None),
    ]


def test_later_batches_do_not_read_or_rewrite_points_from_earlier_days(
    deliver, tmp_path
):
    deliver("recording-sessions", trackpoints=[make_point("log", 0)])
    (old_file,) = tmp_path.glob("out/points/*/*.parquet")
    corrupt_content = (
        "damaged on purpose, so that reading this file would fail the test"
    )
    old_file.write_text(corrupt_content)
    assert (
        deliver("recording-sessions", trackpoints=[make_point("log", 86_400)]).count()
        == 2
    )
    assert (
        deliver("recording-sessions", trackpoints=[make_point("log", None)]).count()
        == 2
    )
    assert [file.read_text() for file in old_file.parent.glob("*.parquet")] == [
        corrupt_content
    ]


def test_activity_and_effort_details_join_in_either_arrival_order(deliver):
    unmatched_df = deliver(
        "effort-matches",
        road_segments=[(1, 4.0)],
        activity_details=[make_activity_detail(1, [10, 10, 12, None])],
        effort_details=[make_effort_detail(11)],
    )
    assert unmatched_df.isEmpty()
    matched_df = deliver(
        "effort-matches",
        activity_details=[make_activity_detail(1, [11], fetched=1)],
        effort_details=[
            make_effort_detail(10),
            make_effort_detail(11),
            make_effort_detail(12, segment_id=2),
        ],
    )
    assert collect_sorted_tuples(matched_df, "effort_id", "avg_grade") == [
        (10, 4.0),
        (11, 4.0),
    ]


def test_best_power_is_correct_after_batch_replay(deliver, tmp_path):
    deliver(
        "best-power",
        road_segments=[(1, 0.0), (2, -0.0)],
        effort_details=[make_effort_detail(5)],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "out/checkpoint/offsets/0").read_text()
    )
    # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
    for commit_file in (tmp_path / "out" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    after_lower_power_df = deliver(
        "best-power", effort_details=[make_effort_detail(1, average_watts=150.0)]
    )
    assert collect_sorted_tuples(after_lower_power_df) == [
        (1, "aerobic", 0.0, 200.0, 5)
    ]
    after_tie_df = deliver(
        "best-power", effort_details=[make_effort_detail(3, segment_id=2)]
    )
    assert collect_sorted_tuples(after_tie_df) == [(1, "aerobic", 0.0, 200.0, 3)]


def test_power_trend_deduplicates_efforts(deliver):
    first_effort = make_saved_effort(1, 1.0, 200.0)
    assert collect_sorted_tuples(
        deliver("power-trend", saved_efforts=[first_effort]), "n", "slope"
    ) == [(1, None)]
    second_batch = [
        first_effort,
        make_saved_effort(2, 3.0, 240.0),
        make_saved_effort(3, 5.0, float("nan")),
    ]
    assert collect_sorted_tuples(
        deliver("power-trend", saved_efforts=second_batch)
    ) == [(1, date(2021, 6, 1), 2, 220, 20, 180)]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = PowerTrendTracker(spark, f"{tmp_path}/out", interval="100 milliseconds")
    query = stream.start(
        read_table_stream(spark, f"{tmp_path}/in", "saved_efforts", files_per_batch=1)
    )
    try:
        for effort_count in (1, 2):
            efforts_df = make_df(
                spark, "saved_efforts", [make_saved_effort(effort_count)]
            )
            efforts_df.write.mode("append").parquet(f"{tmp_path}/in")
            query.processAllAvailable()
            assert collect_sorted_tuples(stream.read(), "n") == [(effort_count,)]
    finally:
        query.stop()


def test_updated_publish_date_moves_post_to_new_week(deliver):
    def published_at(day):
        return f"2020-06-{day:02d}T00:00:00Z"

    posts = [
        ("a", None, published_at(1)),
        ("b", None, published_at(3)),
        ("c", None, published_at(4)),
    ]
    assert collect_sorted_tuples(
        deliver("weekly-posts", post_listings=[make_listing(2, posts)]), "posts"
    ) == [(1,), (2,)]
    older_listing = make_listing(1, [("b", None, published_at(20))])
    newer_listing = make_listing(3, [("a", None, published_at(2)), ("c", None, "")])
    with stop_before_commit("counts/commits"):
        deliver("weekly-posts", post_listings=[older_listing, newer_listing])
    assert collect_sorted_tuples(deliver("weekly-posts")) == [
        (1, date(2020, 6, 8), 2, datetime(2020, 6, 3, tzinfo=UTC))
    ]
