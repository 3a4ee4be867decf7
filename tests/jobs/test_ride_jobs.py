import pytest

from paceline.jobs import (
    power_study,
    ride_backfill,
    ride_charts,
    ride_extracts,
    ride_merges,
)
from paceline.plans import power
from paceline.rides.extract import RideTables, find_pending_requests
from paceline.sources.ride_store import (
    open_effort_store,
    read_saved_efforts,
    open_summary_store,
)
from tests.samples import (
    make_effort_detail,
    make_activity_detail,
    make_response,
    make_saved_effort,
    make_activity_summary,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    stop_before_commit,
    collect_sorted_tuples,
)

KEY_COLUMNS = ("activity_id", "effort_id")


def make_ride_tables(spark, efforts_by_ride):
    """Build tables with efforts 0-29 on segments of grade 1 or 2; effort 13's segment is absent."""
    details = [
        make_effort_detail(i, segment_id=99 if i == 13 else 1 + i % 2)
        for i in range(30)
    ]
    return RideTables.from_fetches(
        make_df(
            spark,
            "activity_summaries",
            [make_activity_summary(ride) for ride in efforts_by_ride],
        ),
        make_df(
            spark,
            "activity_details",
            [make_activity_detail(*ride) for ride in efforts_by_ride.items()],
        ),
        make_df(spark, "effort_details", details * 2),
        make_df(spark, "road_segments", [(1, 1.0), (2, 2.0)]),
    )


@pytest.mark.parametrize("failing", [13, 77, None])
def test_extract_latest_saves_efforts_up_to_first_failed_lookup(
    spark, tmp_path, failing
):
    tables = make_ride_tables(spark, {1: [1], 2: [5, 4, 5, failing, 6]})
    saved = ride_extracts.extract_latest(tables, str(tmp_path))
    assert collect_sorted_tuples(saved, *KEY_COLUMNS, "dist") == [
        (2, 4, 1.0),
        (2, 5, 0.0),
    ]
    assert collect_sorted_tuples(
        open_summary_store(spark, f"{tmp_path}/summaries").read(), "activity_id"
    ) == [(2,)]


def test_rerun_overwrites_only_its_rides_and_output_feeds_comparison_chart(
    spark, tmp_path
):
    for efforts_by_ride in ({1: [1, 2], 2: [3, 4], 3: [5]}, {2: [4, 13, 7], 3: []}):
        ride_extracts.extract_road_rides(
            make_ride_tables(spark, efforts_by_ride), str(tmp_path)
        )
    stored = open_effort_store(spark, f"{tmp_path}/efforts").read()
    assert collect_sorted_tuples(stored, *KEY_COLUMNS) == [
        (1, 1),
        (1, 2),
        (2, 4),
        (2, 7),
    ]
    lines = ride_charts.build_comparison_chart(
        spark, f"{tmp_path}/efforts", f"{tmp_path}/summaries"
    )
    assert collect_sorted_tuples(lines) == [
        (ride, "2021-06-01", 2, 0.0, 200.0) for ride in (1, 2)
    ]


def test_backfill_starts_with_oldest_rides(spark, tmp_path):
    tables = make_ride_tables(spark, {1: [1, 2], 2: [], 3: [5], 4: [6], 5: [7]})
    saved = ride_extracts.backfill_road_rides(
        tables, str(tmp_path), "2021-01-01", batch_size=2, batches=2
    )
    assert collect_sorted_tuples(saved, "batch", "position", "effort_id") == [
        (1, 1, 1),
        (1, 1, 2),
        (2, 3, 5),
        (2, 4, 6),
    ]
    assert open_summary_store(spark, f"{tmp_path}/summaries").read().count() == 4


def test_trend_chart_has_points_for_dated_rides_and_bands_for_fitted_lines(
    spark, tmp_path
):
    ride_points = [
        (1, 1.0, 100.0),
        (1, 3.0, 300.0),
        (2, 1.0, 90.0),
        (3, 1.0, 80.0),
        (3, 2.0, 70.0),
    ]
    efforts = [
        make_saved_effort(i, *point, activity_id=ride)
        for i, (ride, *point) in enumerate(ride_points)
    ]
    make_df(spark, "saved_efforts", efforts).write.parquet(f"{tmp_path}/efforts")
    (tmp_path / "1.txt").write_text("Name: made up\nDate: 2021-06-01")
    (tmp_path / "2.txt").write_text("")
    lines = ride_charts.write_trend_chart(
        spark, f"{tmp_path}/efforts", str(tmp_path), f"{tmp_path}/out"
    )
    first, *_, last = rows = collect_sorted_tuples(lines)
    assert len(rows) == 100
    assert first == (1, "2021-06-01", 2, 0, 1, 100, 100, 100)
    assert last == (1, "2021-06-01", 2, 99, 3, 300, 300, 300)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/points"), "effort_id"
    ) == [(0,), (1,), (2,)]


def test_malformed_date_is_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError):
        ride_extracts.extract_road_rides(
            make_ride_tables(spark, {1: [1]}), str(tmp_path), before="1.3.22"
        )
    assert not list(tmp_path.iterdir())


def test_responses_are_extracted_quarantined_or_left_pending(spark, tmp_path):
    rows = [
        make_response(
            1, "/athlete/activities", [{"id": ride, "type": "Ride"} for ride in (1, 2)]
        ),
        make_response(
            2,
            "/activities/1",
            {"segment_efforts": [{"id": 10}, {"id": 11}, {"id": 12}, {}]},
        ),
        make_response(3, "/segment_efforts/10", {}, 429),
        make_response(4, "/segment_efforts/10", {"segment": {"id": 5}}),
        make_response(5, "/segment_efforts/11", {"segment": {"id": 6}}),
        make_response(6, "/segment_efforts/12", '{"segm'),
        make_response(7, "/segments/5", {"average_grade": 3}),
        make_response(8, "/segments/6", {}, 429),
        make_response(9, "/segments/6", None, None),
    ]
    responses = make_df(spark, "ride_responses", rows * 2)
    assert collect_sorted_tuples(
        ride_extracts.extract_responses(responses, str(tmp_path)), *KEY_COLUMNS
    ) == [(1, 10)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine"), "response_id"
    ) == [(3,), (6,), (8,), (9,)]
    assert RideTables.from_folder(spark, str(tmp_path)).efforts.count() == 2
    assert collect_sorted_tuples(find_pending_requests(responses)) == [
        ("/activities/2", 0, None, None),
        ("/segment_efforts/12", 1, 200, timestamp_at(6)),
        ("/segments/6", 2, None, timestamp_at(9)),
    ]


@pytest.mark.parametrize("stop_at", ["details.complete", "2-of-3"])
def test_backfill_resumes_after_interruption(spark, tmp_path, stop_at):
    tables = make_ride_tables(spark, {1: range(10), 2: range(10, 30)})
    store = open_effort_store(spark, f"{tmp_path}/store")

    def assert_readers_see_only_committed_rows():
        for path in (store.path, str(tmp_path)):
            assert_same_rows(read_saved_efforts(spark, path), store.read())

    store.upsert(make_df(spark, "saved_efforts", [make_saved_effort(3)]))
    with stop_before_commit(stop_at):
        ride_backfill.backfill(tables, store.path, batches=3)
    assert_readers_see_only_committed_rows()
    commits_before_resume = store.commits()
    loaded = ride_backfill.backfill(tables, store.path, batches=3)
    assert_readers_see_only_committed_rows()
    assert collect_sorted_tuples(loaded, "effort_id") == [
        (i,) for i in range(30) if i != 13
    ]
    assert store.commits()[: len(commits_before_resume)] == commits_before_resume
    assert len(store.commits()) == 4
    files = sorted(tmp_path.rglob("*"))
    ride_backfill.backfill(tables, store.path, batches=3)
    assert sorted(tmp_path.rglob("*")) == files


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    stored = [(1, 0.0), (2, 2.0), (3, None), (4, 4.0)]
    fetched = {1: -0.0, 2: None, 3: None, 5: 5.0}
    rows = [
        make_response(i, f"/segments/{i}", {"average_grade": grade})
        for i, grade in fetched.items()
    ]
    merge_args = (
        str(tmp_path),
        make_df(spark, "ride_responses", rows),
        make_df(spark, "road_segments", stored),
    )
    table = ride_merges.segment_table(spark, str(tmp_path))
    with stop_before_commit(".partial."):
        ride_merges.merge_segments(*merge_args)
    assert collect_sorted_tuples(table.read()) == stored
    assert collect_sorted_tuples(ride_merges.merge_segments(*merge_args)) == [
        (1, 0.0, 0.0, "kept"),
        (2, None, 2.0, "updated"),
        (3, None, None, "kept"),
        (4, 4.0, 4.0, "kept"),
        (5, 5.0, None, "inserted"),
    ]
    assert set(
        collect_sorted_tuples(ride_merges.merge_segments(*merge_args), "action")
    ) == {("kept",)}
    assert len(table.commits()) == 2


def test_merge_updates_activity_only_if_fetch_is_strictly_newer(spark, tmp_path):
    stored = [
        make_activity_summary(i, activity_name="old", fetched_at=timestamp_at(i))
        for i in (1, 2, 3)
    ]
    responses = [
        make_response(2, "/athlete/activities", [{"id": i} for i in (1, 2, 3, 4)])
    ]
    merged = ride_merges.merge_activities(
        str(tmp_path),
        make_df(spark, "ride_responses", responses),
        make_df(spark, "activity_summaries", stored),
    )
    assert collect_sorted_tuples(merged, "activity_id", "activity_name", "action") == [
        (1, None, "updated"),
        (2, "old", "kept"),
        (3, "old", "kept"),
        (4, None, "inserted"),
    ]


def test_power_study_returns_union_of_polynomial_and_log_curves(spark, tables):
    expected = power.polynomial_curve(spark, tables).union(
        power.log_curve(spark, tables)
    )
    assert_same_rows(power.power_profile_study(spark, tables), expected)


def test_power_study_writes_all_outputs_with_too_few_efforts(spark, tmp_path):
    efforts = [
        make_saved_effort(1, 1.0, 200.0),
        make_saved_effort(2, 2.0, 250.0),
        make_saved_effort(3, 3.0, None),
    ]
    make_df(spark, "saved_efforts", efforts).write.parquet(f"{tmp_path}/saved")
    curves = power_study.run(spark, f"{tmp_path}/saved", f"{tmp_path}/study")
    assert collect_sorted_tuples(curves.groupBy("model").count()) == [
        ("log", 2),
        ("poly1", 10),
    ]
    expected_counts = {
        "bounds": 2,
        "boxes": 2,
        "boxes_by_category": 2,
        "outliers": 0,
        "models/polynomial": 3,
        "models/log": 1,
        "models/logistic": 1,
        "curves/logistic": 0,
    }
    assert {
        name: spark.read.parquet(f"{tmp_path}/study/{name}").count()
        for name in expected_counts
    } == expected_counts
