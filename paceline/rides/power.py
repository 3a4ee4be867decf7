"""Filter efforts for the power study and compute power distribution statistics.

:func:`filter_study_efforts` cleans efforts; other functions take its output as ``study_efforts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    when,
)

from paceline.functions.grades import (
    MIN_STEEP_WATTS,
    STEEP_GRADE,
    STUDY_GRADE_BOUNDS,
    effort_category,
    grade_between,
    round_grade,
)
from paceline.functions.numbers import nan_to_null
from paceline.operators.groups import (
    GroupedRows,
    group_rows,
    max_of,
    min_of,
    order_groups,
)
from paceline.operators.kmeans import with_clusters
from paceline.operators.quantiles import box_stats, with_fences
from paceline.scratch import materialize

PROFILE_KEYS = ("athlete_id", "category")
"""Grouping keys of a power profile: one athlete's efforts in one category."""

ALL_CATEGORIES = "all"

_SCOPED_BOX_KEYS = ("athlete_id", "scope", "grade")
_SCOPED_EFFORT_COLUMNS = ("effort_id", "scope", "athlete_id", "grade", "avg_power")
_PERCENTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def filter_by_grade(efforts: DataFrame, grade_bounds: tuple[float, float]) -> DataFrame:
    """Keep efforts strictly within ``grade_bounds``, add ``category`` and set NaN power to null."""
    return efforts.where(grade_between("avg_grade", grade_bounds)).withColumns(
        {"avg_power": nan_to_null("avg_power"), "category": effort_category("duration")}
    )


def filter_study_efforts(
    efforts: DataFrame,
    grade_bounds: tuple[float, float] = STUDY_GRADE_BOUNDS,
    steep_grade: float = STEEP_GRADE,
    min_steep_watts: float = MIN_STEEP_WATTS,
) -> DataFrame:
    """Keep plausible efforts within ``grade_bounds``, adding ``category`` and rounded ``grade``."""
    is_plausible = (col("avg_grade") < steep_grade) | (
        col("avg_power") > min_steep_watts
    )
    in_range = filter_by_grade(efforts, grade_bounds)
    return in_range.where(is_plausible).withColumn("grade", round_grade("avg_grade"))


def filter_has_power(efforts: DataFrame) -> DataFrame:
    """Keep the cleaned efforts that have a power reading."""
    return efforts.where(isnotnull("avg_power"))


def category_samples(study_efforts: DataFrame, category: str) -> DataFrame:
    """Return the grade and power points for one category's scatter plot."""
    category_efforts = filter_has_power(study_efforts).where(
        col("category") == category
    )
    return category_efforts.select("athlete_id", "avg_grade", "avg_power")


def value_bounds(study_efforts: DataFrame) -> DataFrame:
    """Compute each athlete's min and max grade and power, per category and overall (``all``)."""
    return (
        study_efforts.groupingSets([PROFILE_KEYS, ["athlete_id"]], *PROFILE_KEYS)
        .agg(
            count("*").alias("n"),
            F.min("avg_grade").alias("min_grade"),
            F.max("avg_grade").alias("max_grade"),
            F.min("avg_power").alias("min_power"),
            F.max("avg_power").alias("max_power"),
        )
        .fillna(ALL_CATEGORIES, ["category"])
    )


def power_boxes(
    study_efforts: DataFrame, by: Sequence[str] = ("athlete_id",)
) -> DataFrame:
    """Compute power quartiles, whiskers and outlier counts per rounded grade."""
    keys = [*by, "grade"]
    fenced = with_fences(study_efforts.select(*keys, "avg_power"), keys, "avg_power")
    return box_stats(fenced, keys, "avg_power")


def power_outliers(study_efforts: DataFrame) -> DataFrame:
    """Return efforts outside their athlete's box plot whiskers, overall or in their category."""
    return _select_outliers(_with_scoped_fences(study_efforts))


def power_distribution(study_efforts: DataFrame) -> dict[str, DataFrame]:
    """Return ``boxes``, ``boxes_by_category`` and ``outliers``, computing the fences only once."""
    fenced = materialize(_with_scoped_fences(study_efforts))
    boxes = box_stats(fenced, _SCOPED_BOX_KEYS, "avg_power")
    is_overall = col("scope") == ALL_CATEGORIES
    return {
        "boxes": boxes.where(is_overall).drop("scope"),
        "boxes_by_category": boxes.where(~is_overall).withColumnRenamed(
            "scope", "category"
        ),
        "outliers": _select_outliers(fenced),
    }


def max_power_points(study_efforts: DataFrame) -> DataFrame:
    """Return the maximum power per profile and exact grade, materialized for downstream fits."""
    grade = (col("avg_grade") + 0.0).alias("avg_grade")
    max_power = (
        filter_has_power(study_efforts)
        .groupBy(*PROFILE_KEYS, grade)
        .agg(F.max("avg_power").alias("avg_power"))
    )
    return materialize(max_power)


def with_shifted_grade(profiles: GroupedRows) -> GroupedRows:
    """Add the minimum grade ``x_min`` and a ``shifted_grade`` starting at 1, so its log exists."""
    return profiles.with_totals(x_min=min_of("avg_grade")).with_columns(
        shifted_grade=col("avg_grade") - col("x_min") + 1
    )


def best_power(study_efforts: DataFrame) -> DataFrame:
    """Return the output of :func:`max_power_points` with ``shifted_grade`` added."""
    return (
        with_shifted_grade(group_rows(max_power_points(study_efforts), PROFILE_KEYS))
        .to_frame()
        .drop("x_min")
    )


def find_personal_bests(study_efforts: DataFrame) -> DataFrame:
    """Return the efforts that set a power record for their athlete, category and rounded grade."""
    keys = [*PROFILE_KEYS, "grade"]
    order_by = ["effort_date", "effort_id"]
    columns = ["effort_id", *keys, "effort_date", "avg_power"]
    efforts = order_groups(
        filter_has_power(study_efforts).select(*columns), keys, order_by, lookback=1
    )
    is_personal_best = coalesce(col("avg_power") > col("previous_power"), lit(True))
    personal_bests = (
        efforts.with_columns(power_before=lag("avg_power").over(efforts.window()))
        .with_running(previous_power=max_of("power_before"))
        .to_frame()
        .where(is_personal_best)
        .select(*columns, "previous_power")
    )
    ordered_bests = order_groups(
        personal_bests, keys, order_by, lookahead=1, hot=efforts.hot
    )
    beaten_on = lead("effort_date").over(ordered_bests.window())
    return ordered_bests.with_columns(beaten_on=beaten_on).drop("position").to_frame()


def pooled_percentiles(study_efforts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate power percentiles across all athletes, with a rank error of ``1 / accuracy``."""
    estimates = percentile_approx("avg_power", list(_PERCENTILES.values()), accuracy)
    percentiles = (estimates[i].alias(name) for i, name in enumerate(_PERCENTILES))
    return (
        filter_has_power(study_efforts)
        .groupBy("category", "grade")
        .agg(count("*").alias("n"), *percentiles)
    )


def cluster_riders(study_efforts: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster athletes by mean power on gentle and steep grades, dropping those missing either."""
    is_steep = col("avg_grade") >= STEEP_GRADE
    power = col("avg_power")
    athlete_features = study_efforts.groupBy("athlete_id").agg(
        avg(when(~is_steep, power)).alias("gentle_watts"),
        avg(when(is_steep, power)).alias("steep_watts"),
    )
    clustered = with_clusters(
        materialize(athlete_features.dropna()),
        ["gentle_watts", "steep_watts"],
        num_clusters,
    )
    centroid_columns = {
        "centre_gentle": col("centre")[0],
        "centre_steep": col("centre")[1],
    }
    return clustered.withColumns(centroid_columns).drop("centre")


def _with_scoped_fences(study_efforts: DataFrame) -> DataFrame:
    """Explode each effort into two rows, with per-category and overall outlier fences."""
    scope = explode(array(lit(ALL_CATEGORIES), "category"))
    scoped = study_efforts.withColumn("scope", scope).select(*_SCOPED_EFFORT_COLUMNS)
    return with_fences(scoped, _SCOPED_BOX_KEYS, "avg_power")


def _select_outliers(fenced: DataFrame) -> DataFrame:
    return (
        fenced.where(isnotnull("side"))
        .select(*_SCOPED_EFFORT_COLUMNS, "side")
        .distinct()
    )
