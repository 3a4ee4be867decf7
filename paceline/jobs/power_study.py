"""Job that runs the full power-versus-grade study for every athlete."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paceline.jobs.outputs import run_concurrently, save
from paceline.rides import curves, power
from paceline.sources.ride_store import read_saved_efforts

_STUDY_COLUMNS = ("effort_id", *power.PROFILE_KEYS, "grade", "avg_grade", "avg_power")


def run(spark: SparkSession, efforts_dir: str, output_dir: str) -> DataFrame:
    """Write the study results as Parquet tables under ``output_dir``, and return all curves.

    * ``efforts`` and ``bounds``: the input data points and their value ranges.
    * ``boxes``, ``boxes_by_category`` and ``outliers``: power distribution statistics.
    * ``models`` and ``curves``, each with ``polynomial``, ``log`` and ``logistic``: the fitted
      models and curves. A profile with too few grades has a null model and no curve.
    """
    cleaned = power.filter_study_efforts(read_saved_efforts(spark, efforts_dir))
    efforts = save(cleaned.select(*_STUDY_COLUMNS), f"{output_dir}/efforts")
    typical_curves, max_power_curves, _ = run_concurrently(
        spark,
        lambda: _fit_typical_power(efforts, output_dir),
        lambda: _fit_best_power(efforts, output_dir),
        lambda: _write_power_stats(efforts, output_dir),
    )
    return typical_curves.unionByName(max_power_curves)


def _write_power_stats(efforts: DataFrame, output_dir: str) -> None:
    tables = power.power_distribution(efforts)
    writes = (partial(save, df, f"{output_dir}/{name}") for name, df in tables.items())
    run_concurrently(efforts.sparkSession, *writes)


def _fit_typical_power(efforts: DataFrame, output_dir: str) -> DataFrame:
    models = save(
        curves.fit_polynomial_models(efforts), f"{output_dir}/models/polynomial"
    )
    return save(
        curves.evaluate_polynomial_curves(models), f"{output_dir}/curves/polynomial"
    )


def _fit_best_power(efforts: DataFrame, output_dir: str) -> DataFrame:
    max_power = power.max_power_points(efforts)
    bounds, logistic_models, log_curves = run_concurrently(
        efforts.sparkSession,
        lambda: save(power.value_bounds(efforts), f"{output_dir}/bounds"),
        lambda: save(
            curves.fit_logistic_models(max_power), f"{output_dir}/models/logistic"
        ),
        lambda: _fit_log_curves(max_power, output_dir),
    )
    points = curves.evaluate_logistic_curves(logistic_models, bounds).withColumn(
        "model", lit("logistic")
    )
    logistic_curves = save(
        points.select(*log_curves.columns), f"{output_dir}/curves/logistic"
    )
    return log_curves.unionByName(logistic_curves)


def _fit_log_curves(max_power: DataFrame, output_dir: str) -> DataFrame:
    models, points = curves.fit_log_models_and_curves(max_power)
    saved_points, _ = run_concurrently(
        max_power.sparkSession,
        lambda: save(points, f"{output_dir}/curves/log"),
        lambda: save(models, f"{output_dir}/models/log"),
    )
    return saved_points
