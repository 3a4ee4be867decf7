"""Check model outputs on the sample tracks against reference implementations and lap labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, dayofmonth, isnotnull, when

from paceline.functions.times import utc_date
from paceline.jobs import training
from paceline.operators.skew import MAX_GROUP_ROWS_KEY
from paceline.plans import tracks
from paceline.sources.tables import read_table
from paceline.tracks.phases import detect_pace_phases
from paceline.tracks.points import parse_feed_points
from tests import brute_force
from tests.samples import make_northbound_track
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    to_pandas,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def feed(spark, tables):
    return parse_feed_points(read_table(spark, tables, "trackpoints"))


def test_pace_clusters_match_reference_two_means(spark, tables):
    steps_pdf = to_pandas(
        tracks.clean_track_steps(spark, tables).where("status = 'ok'")
    )
    speeds_by_activity = dict(
        list((steps_pdf.dist_m / steps_pdf.dt_s).groupby(steps_pdf.activity))
    )
    actual = {
        activity: values
        for activity, *values in collect_sorted_tuples(
            tracks.pace_two_means(spark, tables)
        )
    }
    assert actual == {
        activity: pytest.approx(brute_force.two_means(speeds.values))
        for activity, speeds in speeds_by_activity.items()
    }


def test_location_clusters_match_brute_force_connected_components(spark, tables, feed):
    sort_cols = ["activity", "point_time", "lat", "lon"]
    starts_pdf = (
        to_pandas(feed.select(sort_cols))
        .dropna()
        .sort_values(sort_cols)
        .drop_duplicates("activity")
    )
    component_ids = brute_force.find_connected_components(
        starts_pdf.lat.values, starts_pdf.lon.values, 200
    )
    expected = zip(
        starts_pdf.activity,
        starts_pdf.lat,
        starts_pdf.lon,
        starts_pdf.activity.values[component_ids],
        np.bincount(component_ids)[component_ids],
    )
    assert collect_sorted_tuples(tracks.training_locations(spark, tables)) == list(
        expected
    )


def test_classifier_has_high_recall_and_no_holdout_label_leakage(spark, feed, tmp_path):
    predictions_df = training.train_interval_classifier(feed, f"{tmp_path}/first")
    recalls = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/first/accuracy"), "lap_kind", "recall"
        )
    )
    assert min(recalls["work"], recalls["rest"]) > 0.85
    assert (
        predictions_df.count()
        == feed.select("activity", "point_time").dropna().distinct().count()
    )

    is_held_out = dayofmonth(utc_date("point_time")) % 4 == 0
    relabelled_df = feed.withColumn(
        "lap_kind", when(is_held_out, "work").otherwise(col("lap_kind"))
    )
    assert_same_rows(
        training.train_interval_classifier(relabelled_df, f"{tmp_path}/second"),
        predictions_df,
    )

    with settings(spark, {MAX_GROUP_ROWS_KEY: 400}):
        saved_model_predictions_df = training.label_recordings(
            feed.drop("lap_kind"), f"{tmp_path}/first/model"
        )
        assert_same_rows(saved_model_predictions_df, predictions_df)


@pytest.mark.usefixtures("either_plan")
def test_detects_phases_in_interval_and_steady_sessions(spark):
    sample_normal = np.random.default_rng(0).normal
    laps = [
        (2.5, 100),
        (4.5, 40),
        (2.2, 50),
        (4.4, 40),
        (2.2, 50),
        (4.6, 40),
        (2.4, 80),
    ]
    workout_speeds = np.concatenate(
        [sample_normal(speed, 0.25, seconds) for speed, seconds in laps]
    )
    rows = make_northbound_track("log", workout_speeds) + make_northbound_track(
        "log", sample_normal(3, 0.25, 300), first_second=90_000
    )
    phases_df = detect_pace_phases(make_df(spark, "trackpoints", rows))
    actual = collect_sorted_tuples(
        phases_df, "session", "phase", "kind", "recurrences", "time_s"
    )
    assert [phase[2:4] for phase in actual] == [
        ("warm-up", 1),
        *[("repetition", 3), ("recovery", 2)] * 2,
        ("repetition", 3),
        ("cool-down", 1),
        ("steady", 1),
    ]
    assert [phase[4] for phase in actual] == pytest.approx(
        [seconds for _, seconds in laps] + [300], abs=2
    )


def test_detected_repetitions_match_work_lap_labels(spark, tables, feed):
    phases_df = tracks.pace_phase_discovery(spark, tables)
    is_in_phase = (col("point_time") > col("started")) & (
        col("point_time") <= col("ended")
    )
    matches_label = (col("kind") == "repetition") == (col("lap_kind") == "work")
    labelled_df = (
        feed.where(isnotnull("lap_kind")).join(phases_df, "activity").where(is_in_phase)
    )
    recalls = dict(
        collect_sorted_tuples(
            labelled_df.groupBy("lap_kind").agg(avg(matches_label.cast("double")))
        )
    )
    assert min(recalls["work"], recalls["rest"]) > 0.85
