"""Predict power for efforts recorded without a power meter.

Power is modelled as a road demand term, shared by all athletes, times a per-athlete strength
factor. Demand is a linear regression with a few weights. Strengths are a DataFrame with one row
per athlete, so the model scales with the data and does not need to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from paceline.functions.grades import (
    ANAEROBIC_BELOW_S,
    MIN_STEEP_WATTS,
    STEEP_GRADE,
    STUDY_GRADE_BOUNDS,
)
from paceline.functions.numbers import nan_to_null
from paceline.operators import linear_model
from paceline.rides.power import filter_by_grade

# Rides whose id is divisible by this value are held out as the test set.
TEST_RIDE_MODULUS = 5

# Knots of the piecewise linear demand curve: the grades at which its slope may change.
_GRADE_KNOTS = (-2, 0, 2, 4, 6, 8, 12)

# Prior that shrinks each athlete's strength towards 1, weighted like a few typical efforts.
_PRIOR_WATTS = 400.0

_TYPICAL_DISTANCE_M = 750


@dataclass(frozen=True)
class PowerModel:
    """Demand curve weights and a DataFrame of ``athlete_id`` and ``strength``."""

    demand: linear_model.Weights
    strengths: DataFrame

    def predict(self, efforts: DataFrame) -> DataFrame:
        """Add ``predicted_power``. Athletes not seen in training default to a strength of 1."""
        power = _predict_watts(self.demand) * coalesce("strength", lit(1.0))
        with_features = efforts.withColumns(_build_features()).join(
            self.strengths, "athlete_id", "left"
        )
        return with_features.select(*efforts.columns, power.alias("predicted_power"))

    def save(self, path: str) -> None:
        """Write the model to a folder."""
        linear_model.write_weights(
            self.strengths.sparkSession, self.demand, f"{path}/demand"
        )
        self.strengths.write.mode("overwrite").parquet(f"{path}/strengths")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PowerModel:
        """Load a saved model."""
        reader = spark.read.schema("athlete_id bigint, strength double")
        demand = linear_model.read_weights(spark, f"{path}/demand")
        return cls(demand, reader.parquet(f"{path}/strengths"))


def with_roles(efforts: DataFrame) -> DataFrame:
    """Filter efforts to the study's grade bounds, deduplicate them and add a ``role`` column.

    ``role`` is ``missing`` if power is null, ``implausible`` if it is too low for a steep grade,
    and otherwise ``test`` or ``train``.
    """
    power = col("avg_power")
    role = (
        when(power.isNull(), "missing")
        .when(
            (col("avg_grade") >= STEEP_GRADE) & (power <= MIN_STEEP_WATTS),
            "implausible",
        )
        .when(col("activity_id") % TEST_RIDE_MODULUS == 0, "test")
        .otherwise("train")
    )
    in_range = filter_by_grade(efforts, STUDY_GRADE_BOUNDS).drop("category")
    return in_range.dropDuplicates(["effort_id"]).withColumn("role", role)


def train_power_model(efforts: DataFrame) -> PowerModel:
    """Fit the model on efforts whose role is ``train``. The input is scanned several times."""
    features = _build_features()
    train_df = efforts.where(col("role") == "train").withColumns(features)
    estimator = LinearRegression(regParam=1e-2, solver="normal")
    demand = linear_model.train_weights(
        train_df, list(features), col("avg_power"), estimator
    )
    ratio = (F.sum("avg_power") + _PRIOR_WATTS) / (
        F.sum(_predict_watts(demand)) + _PRIOR_WATTS
    )
    strength = greatest(F.round(ratio, 6), lit(0.0)).alias("strength")
    return PowerModel(demand, train_df.groupBy("athlete_id").agg(strength))


def evaluate_test_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a training-mean baseline."""
    test_power = when(col("role") == "test", col("avg_power"))
    training_mean = avg(when(col("role") == "train", col("avg_power")))
    return predictions.agg(
        count(test_power).alias("test_efforts"),
        sqrt(avg((test_power - col("predicted_power")) ** 2)).alias("model_rmse"),
        sqrt(var_pop(test_power) + (avg(test_power) - training_mean) ** 2).alias(
            "mean_rmse"
        ),
    )


def _build_features() -> dict[str, Column]:
    """Build the feature columns, imputing a typical value for missing duration or distance."""
    grade = col("avg_grade")
    duration = col("duration")
    features = {
        "_grade": grade,
        **{
            f"_bend_{i}": greatest(grade - knot, lit(0.0))
            for i, knot in enumerate(_GRADE_KNOTS)
        },
        "_short": (duration < ANAEROBIC_BELOW_S).cast("double"),
        "_log_duration": log(duration / ANAEROBIC_BELOW_S),
        "_log_distance": log(nan_to_null("dist") / _TYPICAL_DISTANCE_M),
    }
    return {name: coalesce(value, lit(0.0)) for name, value in features.items()}


def _predict_watts(demand: linear_model.Weights) -> Column:
    watts = linear_model.weighted_sum(demand)
    return when(watts < 0, 0.0).otherwise(watts)
