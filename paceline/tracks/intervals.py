"""Classify the intervals of a run as fast or slow.

A track is split into tumbling windows of a few steps. A window is fast (``cat`` 1) if its speed
exceeds the activity's mean by a margin. GPS noise can misclassify individual windows, so the final
class ``cat2`` is smoothed by a rolling vote over the current and preceding windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from paceline.functions.geo import (
    UNITS_PER_METRE,
    DistanceModel,
    format_pace_min_km,
    to_metres,
    to_rounded_metres,
    widen_units,
)
from paceline.functions.numbers import int_div
from paceline.operators.groups import OrderedGroups, count_of, max_of, min_of, sum_of
from paceline.scratch import materialize
from paceline.tracks.points import (
    PATH_ORDER,
    POINT_ORDER,
    build_point_series,
    compute_step_length,
)

REPORT_SCHEMA = (
    "activity string, cat2 int, dist_m double, time_s bigint, pace_min_km string"
)


@dataclass(frozen=True)
class IntervalSettings:
    """Settings for measuring and classifying windows."""

    model: DistanceModel | str = DistanceModel.TUNED
    window_steps: int = 3
    margin_m_s: float = 0.1
    vote_span: int = 7
    vote_threshold: int | None = None
    """A window is fast if its vote count exceeds this. Defaults to half of ``vote_span``."""

    def __post_init__(self) -> None:
        DistanceModel(self.model)
        if self.window_steps < 1 or self.vote_span < 1:
            raise ValueError("window_steps and vote_span must be at least 1")

    @property
    def votes_to_beat(self) -> int:
        """The effective vote threshold, which a window must exceed to be classified as fast."""
        return (
            self.vote_span // 2 if self.vote_threshold is None else self.vote_threshold
        )


DEFAULT_SETTINGS = IntervalSettings()


class DerivedZones(NamedTuple):
    """The distance windows, the interval report, and each activity's totals and speed threshold."""

    trusted: DataFrame
    refined: DataFrame
    totals: DataFrame


def activity_totals(
    points: DataFrame, settings: IntervalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each activity's point count, distance and fast-speed threshold (``mean_m_s``)."""
    totals = (
        build_point_series(points)
        .to_frame()
        .groupBy("activity")
        .agg(
            count("*").alias("points"),
            (count("*") - 1).alias("max_tot_s"),
            to_metres(F.sum(widen_units(compute_step_length(settings.model)))).alias(
                "dist_m"
            ),
            to_metres(
                F.sum(widen_units(compute_step_length(DistanceModel.HAVERSINE)))
            ).alias("true_m"),
        )
    )
    return totals.withColumn(
        "mean_m_s", settings.margin_m_s + try_divide("dist_m", "max_tot_s")
    )


def window_classes(
    points: DataFrame, settings: IntervalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each window's distance, raw class, fast vote count (``weight``) and smoothed class."""
    steps = _build_step_series(points, settings).with_running(
        so_far=sum_of(widen_units("step"))
    )
    distance_cols = (
        to_metres("so_far").alias("tot_m"),
        to_metres("window").alias("win_m"),
    )
    windows = _classify_window_ends(steps, settings).to_frame()
    return windows.select("activity", "tot_s", *distance_cols, "cat", "weight", "cat2")


def interval_report(
    points: DataFrame, settings: IntervalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report distance, time and pace of each activity's slow (0) and fast (1) windows."""
    return _report(
        _classify_window_ends(
            _build_step_series(points, settings), settings
        ).to_frame(),
        settings,
    )


def derive_zones(
    points: DataFrame, settings: IntervalSettings = DEFAULT_SETTINGS
) -> DerivedZones:
    """Compute all tables derived from the raw zone, sorting the points only once."""
    steps = _build_step_series(points, settings).with_running(
        so_far=sum_of(widen_units("step"))
    )
    classified = _classify_window_ends(steps, settings, keep_origin=True).to_frame()
    required_cols = (
        "activity",
        "tot_s",
        "recent",
        "so_far",
        "window",
        "cat2",
        "total",
        "step_count",
    )
    windows = materialize(classified.select(*required_cols))
    is_origin = col("tot_s") == 0
    trusted = windows.where(col("step_count") > 0).select(
        "activity",
        "tot_s",
        when(is_origin, 0.0).otherwise(to_metres("recent")).alias("dist_m"),
        when(is_origin, 0.0).otherwise(to_metres("so_far")).alias("tot_m"),
    )
    totals = windows.where(is_origin).select(
        "activity",
        (col("step_count") + 1).alias("points"),
        to_metres("total").alias("dist_m"),
        (settings.margin_m_s + try_divide(to_metres("total"), "step_count")).alias(
            "mean_m_s"
        ),
    )
    return DerivedZones(trusted, _report(windows.where(~is_origin), settings), totals)


def interval_bouts(
    points: DataFrame, settings: IntervalSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group consecutive windows of the same class into bouts, with pace and mean heart rate."""
    steps = _build_step_series(points, settings, POINT_ORDER)
    rolling_window = steps.window().rowsBetween(1 - settings.window_steps, 0)
    steps_with_hr = steps.with_columns(
        hr_sum=F.sum("hr").over(rolling_window),
        hr_count=count("hr").over(rolling_window),
    )
    bouts = (
        _classify_window_ends(steps_with_hr, settings)
        .with_columns(class_before=lag("cat2").over(steps.window()))
        .with_running(bout=count_of(~col("cat2").eqNullSafe(col("class_before"))))
        .to_frame()
        .groupBy("activity", "bout", "cat2")
        .agg(
            (F.min("tot_s") - settings.window_steps).alias("start_s"),
            F.max("tot_s").alias("end_s"),
            *_build_distance_time_aggs(settings),
            try_divide(F.sum("hr_sum"), F.sum("hr_count")).alias("mean_hr"),
        )
    )
    pace = format_pace_min_km("dist_m", "time_s").alias("pace_min_km")
    return bouts.select(
        "activity",
        "bout",
        "cat2",
        "start_s",
        "end_s",
        "dist_m",
        "time_s",
        pace,
        "mean_hr",
    )


def run_parameter_sweep(
    points: DataFrame,
    window_steps: Sequence[int] = (3, 5, 10),
    margins_cm_s: Sequence[int] = (0, 10, 30),
    vote_spans: Sequence[int] = (3, 7, 11),
    model: DistanceModel | str = DistanceModel.HAVERSINE,
) -> DataFrame:
    """Score every combination of settings against the ``lap_kind`` labels of the points.

    Each window takes the label of its last point. A prediction is correct if it is fast for
    ``work`` or slow for ``rest``. Points are sorted and measured once for all combinations.
    """
    max_settings = IntervalSettings(model, max(window_steps), vote_span=max(vote_spans))
    steps = _build_step_series(points, max_settings, (*POINT_ORDER, "lap_kind"))
    window_distances = [
        F.sum("step").over(steps.window().rowsBetween(1 - n, 0)) for n in window_steps
    ]
    window_sizes = array(*map(lit, window_steps))
    window_size = col("window_steps")
    windows = (
        steps.with_columns(
            length_by_size=map_from_arrays(window_sizes, array(*window_distances))
        )
        .with_columns(window_steps=explode(window_sizes))
        .where((col("tot_s") > 0) & (col("tot_s") % window_size == 0))
        .with_columns(
            window=_compute_window_distance(
                col("length_by_size")[window_size], window_size
            )
        )
    )
    prediction_cols, score_aggs = {}, []
    for i, (margin, span) in enumerate(product(margins_cm_s, vote_spans)):
        vote_window = windows.window("window_steps").rowsBetween(1 - span, 0)
        prediction_cols[f"fast_{i}"] = (
            F.sum(_is_fast(window_size, margin / 100)).over(vote_window) > span // 2
        )
        prediction = col(f"fast_{i}")
        score_aggs.append(
            struct(
                lit(margin).alias("margin_cm_s"),
                lit(span).alias("vote_span"),
                count("tot_s").alias("windows"),
                count_if(prediction).alias("fast_windows"),
                count("is_work").alias("labelled"),
                count_if(prediction == col("is_work")).alias("agreeing"),
            )
        )
    is_work = when(col("lap_kind").isin("work", "rest"), col("lap_kind") == "work")
    predictions = windows.with_columns(is_work=is_work, **prediction_cols).to_frame()
    # Add a placeholder row per window size so settings with no complete windows still appear.
    placeholders = points.sparkSession.range(1, numPartitions=1).select(
        explode(window_sizes).alias("window_steps")
    )
    return (
        predictions.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("window_steps")
        .agg(array(*score_aggs).alias("scores"))
        .select("window_steps", inline("scores"))
    )


def _build_step_series(
    points: DataFrame, settings: IntervalSettings, order_by: Sequence[str] = PATH_ORDER
) -> OrderedGroups:
    """Order points and add ``step`` and activity totals, with lookback for a full vote span."""
    return (
        build_point_series(
            points, order_by, lookback=settings.window_steps * (settings.vote_span + 1)
        )
        .with_columns(step=compute_step_length(settings.model))
        .with_totals(
            total=sum_of(widen_units("step")),
            step_count=max_of("tot_s"),
            first_known=min_of(when(isnotnull("step"), col("tot_s"))),
        )
    )


def _classify_window_ends(
    steps: OrderedGroups, settings: IntervalSettings, keep_origin: bool = False
) -> OrderedGroups:
    """Keep the last point of each window and add ``window``, ``cat``, ``weight`` and ``cat2``."""
    window_size = settings.window_steps
    step_sum = F.sum("step").over(steps.window().rowsBetween(1 - window_size, 0))
    fast_votes = F.sum("cat").over(
        steps.window().rowsBetween(1 - settings.vote_span, 0)
    )
    return (
        steps.with_columns(recent=step_sum)
        .where(
            (col("tot_s") >= (0 if keep_origin else window_size))
            & (col("tot_s") % window_size == 0)
        )
        .with_columns(window=_compute_window_distance(col("recent"), lit(window_size)))
        .with_columns(cat=_is_fast(lit(window_size), settings.margin_m_s))
        .with_columns(weight=fast_votes.cast("int"))
        .with_columns(cat2=(col("weight") > settings.votes_to_beat).cast("int"))
    )


def _compute_window_distance(step_sum: Column, window_size: Column) -> Column:
    """Compute the change in cumulative distance over a window without using a running sum.

    Cumulative distance is 0 at the origin and then null until the first non-null step.
    """
    end = col("tot_s")
    start = col("tot_s") - window_size
    both_ends_known = when(start == 0, end).otherwise(start) >= col("first_known")
    return when(both_ends_known, coalesce(step_sum, lit(0)))


def _is_fast(window_size: Column, margin_m_s: float) -> Column:
    """Return 1 if ``window`` exceeds the distance threshold, otherwise 0.

    ``window`` is an integer, so rounding the threshold down does not affect the comparison.
    """
    distance_at_mean_speed = int_div(col("total") * window_size, col("step_count"))
    threshold = distance_at_mean_speed + window_size * round(
        margin_m_s * UNITS_PER_METRE
    )
    return when(col("window") > threshold, 1).otherwise(0)


def _report(windows: DataFrame, settings: IntervalSettings) -> DataFrame:
    report = windows.groupBy("activity", "cat2").agg(
        *_build_distance_time_aggs(settings)
    )
    return report.withColumn("pace_min_km", format_pace_min_km("dist_m", "time_s"))


def _build_distance_time_aggs(settings: IntervalSettings) -> list[Column]:
    return [
        to_rounded_metres(F.sum(widen_units("window"))).alias("dist_m"),
        (count("window") * settings.window_steps).alias("time_s"),
    ]
