"""Queries on power and grade, based on the saved efforts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paceline.jobs import power_study, ride_charts, training
from paceline.rides import coverage, curves, power, trends
from paceline.rides.extract import join_segment_grades
from paceline.scratch import new_scratch_path
from paceline.sources.tables import read_table, table_path


def power_grade_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return power bar chart data, with one bar per effort on a relevant grade."""
    return ride_charts.build_bar_chart(spark, [table_path(tables, "saved_efforts")])


def ride_linear_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression of power on grade for each ride."""
    return trends.fit_ride_lines(_read_saved_efforts(spark, tables))


def ride_linear_band(spark: SparkSession, tables: str) -> DataFrame:
    """Return each ride's regression line with its 95% bootstrap confidence band."""
    return trends.ride_confidence_bands(_read_saved_efforts(spark, tables))


def ride_effort_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each ride's overlapping efforts into contiguous track intervals."""
    return coverage.merge_overlapping_efforts(_read_saved_efforts(spark, tables))


def study_efforts(spark: SparkSession, tables: str) -> DataFrame:
    """Select the plausible efforts, with their category and integer grade."""
    return _load_study_efforts(spark, tables).select(
        "athlete_id",
        "activity_id",
        "effort_id",
        "category",
        "grade",
        "avg_grade",
        "avg_power",
    )


def value_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's grade and power ranges."""
    return power.value_bounds(_load_study_efforts(spark, tables))


def power_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of power by athlete and integer grade."""
    return power.power_boxes(_load_study_efforts(spark, tables))


def power_box_stats_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of power by athlete, category and integer grade."""
    return power.power_boxes(_load_study_efforts(spark, tables), power.PROFILE_KEYS)


def power_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the efforts whose power lies outside the box plot whiskers."""
    return power.power_outliers(_load_study_efforts(spark, tables))


def power_quartiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate power percentiles across all athletes."""
    return power.pooled_percentiles(_load_study_efforts(spark, tables))


def best_power(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's maximum power per category and exact grade."""
    return power.best_power(_load_study_efforts(spark, tables))


def personal_best_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each athlete's history of personal bests."""
    return power.find_personal_bests(_load_study_efforts(spark, tables))


def rider_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster athletes into four rider types."""
    return power.cluster_riders(_load_study_efforts(spark, tables))


def polynomial_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit polynomials of degree 1 to 3 per athlete and category."""
    return curves.fit_polynomial_models(_load_study_efforts(spark, tables)).drop(
        "min_grade", "max_grade"
    )


def polynomial_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the fitted polynomials at 0.1% grade increments."""
    return curves.evaluate_polynomial_curves(
        curves.fit_polynomial_models(_load_study_efforts(spark, tables))
    )


def polynomial_degree_choice(spark: SparkSession, tables: str) -> DataFrame:
    """Select each profile's polynomial degree by cross-validation on held-out rides."""
    return curves.cross_validate_degrees(_load_study_efforts(spark, tables))


def log_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logarithmic curve to each profile's maximum power."""
    return curves.fit_log_models(_load_best_points(spark, tables))


def log_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the logarithmic curves at the observed grades."""
    return curves.fit_log_curves(_load_best_points(spark, tables))


def logistic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a logistic curve to each profile's maximum power."""
    return curves.fit_logistic_models(_load_best_points(spark, tables))


def logistic_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the logistic curves across each athlete's grade range."""
    return curves.evaluate_logistic_curves(
        logistic_fit(spark, tables), value_bounds(spark, tables)
    )


def pooled_logistic_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit one logistic curve per category, pooling all athletes."""
    return curves.fit_pooled_logistic_models(_load_study_efforts(spark, tables))


def robust_power_line(spark: SparkSession, tables: str) -> DataFrame:
    """Fit regression lines that are robust to outliers from coasting and power meter spikes."""
    return curves.fit_robust_lines(_read_saved_efforts(spark, tables))


def new_effort_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score efforts that are not yet archived against the curves fitted to the archive."""
    fetched_df = read_table(spark, tables, "effort_details").dropDuplicates(
        ["effort_id"]
    )
    archived_ids_df = _read_saved_efforts(spark, tables).select("effort_id").distinct()
    new_efforts_df = fetched_df.join(archived_ids_df, "effort_id", "left_anti")
    enriched_df = join_segment_grades(
        new_efforts_df, read_table(spark, tables, "road_segments")
    )
    return curves.score_efforts(enriched_df, log_fit(spark, tables)).withColumnsRenamed(
        {"avg_grade": "average_grade", "avg_power": "average_watts"}
    )


def missing_power_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model on efforts with power data and predict power for all efforts."""
    output_path = new_scratch_path(spark, "power-model")
    return training.train_missing_power_model(
        _read_saved_efforts(spark, tables), output_path
    )


def power_profile_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full power study and return its polynomial and logarithmic curves."""
    efforts_path = table_path(tables, "saved_efforts")
    curves_df = power_study.run(
        spark, efforts_path, new_scratch_path(spark, "power-study")
    )
    return curves_df.where(col("model") != "logistic")


def _read_saved_efforts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "saved_efforts")


def _load_study_efforts(spark: SparkSession, tables: str) -> DataFrame:
    return power.filter_study_efforts(_read_saved_efforts(spark, tables))


def _load_best_points(spark: SparkSession, tables: str) -> DataFrame:
    return power.max_power_points(_load_study_efforts(spark, tables))
