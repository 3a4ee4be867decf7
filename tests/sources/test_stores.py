"""Tests use synthetic summary files and word lists, some of which are intentionally malformed."""

import pytest

from paceline.rides.activities import format_summaries
from paceline.sources import blog_store, ride_store
from tests.samples import make_saved_effort, make_activity_summary
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_read_saved_efforts_unions_tables_by_name(spark, tmp_path):
    legacy_df = make_df(
        spark, "avg_grade double, note string, effort_id long", [(1.5, "x", 1)] * 2
    )
    legacy_df.write.parquet(f"{tmp_path}/archive/2020")
    make_df(spark, "saved_efforts", [make_saved_effort(2)]).write.parquet(
        f"{tmp_path}/archive/2021"
    )
    (tmp_path / "archive" / "1.txt").write_text("not a table")
    store = ride_store.open_effort_store(spark, f"{tmp_path}/store")
    for power in (100.0, 300.0):
        store.upsert(
            make_df(spark, "saved_efforts", [make_saved_effort(3, 2.0, power)])
        )
    efforts_df = ride_store.read_saved_efforts(
        spark, f"{tmp_path}/archive, {tmp_path}/store"
    )
    assert collect_sorted_tuples(efforts_df, "effort_id", "avg_grade", "avg_power") == [
        (1, 1.5, None),
        (1, 1.5, None),
        (2, 1.0, 200.0),
        (3, 2.0, 300.0),
    ]
    assert_same_rows(ride_store.read_saved_efforts(spark, [str(tmp_path)]), efforts_df)
    assert "EqualTo(activity_id,1)" in get_physical_plan(
        store.read().where("activity_id = 1")
    )


@pytest.mark.parametrize("paths", ["", " , ", [], None])
def test_read_saved_efforts_requires_at_least_one_path(spark, paths):
    with pytest.raises(ValueError):
        ride_store.read_saved_efforts(spark, paths)


def test_sidecar_date_is_parsed_from_second_token_of_second_line(spark, tmp_path):
    files = {
        "1.txt": "Name: a\r\n\t Date: 2020-06-01 08:30:00 \r\n",
        "002.txt": "Name: two\nlines here\nDate: 2020-06-01",
        "3.txt": "Name: a\nDate: 2020-02-30\r\n",
        "4.txt": "Name: a\nDate:",
        "5.txt": "",
        "5 (copy).txt": "Name: a\nDate: 2020-06-01",
        f"{'1' * 19}.txt": "Name: a\nDate: 2020-06-02",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    assert collect_sorted_tuples(ride_store.read_sidecars(spark, str(tmp_path))) == [
        ("002.txt", 2, "here", False),
        ("1.txt", 1, "2020-06-01", True),
        ("3.txt", 3, "2020-02-30", False),
        ("4.txt", 4, None, False),
        ("5.txt", 5, None, False),
    ]
    ride_dates = collect_sorted_tuples(ride_store.read_ride_dates(spark, str(tmp_path)))
    assert [activity_id for activity_id, _ in ride_dates] == [1, 3, 4, 5, int("1" * 19)]


def test_ride_dates_match_between_store_and_exported_sidecars(spark, tmp_path):
    summaries_df = format_summaries(
        make_df(
            spark,
            "activity_summaries",
            [make_activity_summary(7, activity_name="a\nb")],
        )
    )
    ride_store.open_summary_store(spark, f"{tmp_path}/store").upsert(summaries_df)
    ride_store.export_sidecars(summaries_df, f"{tmp_path}/files")
    for subfolder in ("store", "files"):
        assert collect_sorted_tuples(
            ride_store.read_ride_dates(spark, f"{tmp_path}/{subfolder}")
        ) == [(7, "2021-06-01")]


@pytest.mark.parametrize("whole_platform", [False, True])
def test_corpus_round_trip(spark, tmp_path, whole_platform):
    rows = [
        (1, 2**60 + 1, 'a "b",\tc \\ 🙂'),
        (2, 2**60 + 1, ""),
        (3, -5, "same"),
        (4, -5, "same"),
    ]
    corpus_df = make_df(spark, "post_id long, blog_id long, text string", rows)
    blog_store.write_corpus(
        corpus_df, f"{tmp_path}/corpus", whole_platform=whole_platform
    )
    assert_same_rows(blog_store.read_corpus(spark, f"{tmp_path}/corpus"), corpus_df)
