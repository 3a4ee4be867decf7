"""Linear models trained with MLlib and scored with native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

Weights = dict[str, float]
"""Maps each feature column to its coefficient, and :data:`INTERCEPT` to the intercept."""

INTERCEPT = "intercept"

# Training sums partitions in completion order, which introduces floating-point noise. Rounding the
# weights keeps predictions reproducible.
_WEIGHT_DECIMALS = 4


def train_weights(
    training_df: DataFrame,
    features: Sequence[str],
    label: Column,
    estimator: LinearRegression | LogisticRegression,
) -> Weights:
    """Fit ``estimator`` on ``features``, which must be non-null. Return ``{}`` for empty input."""
    if training_df.isEmpty():
        return {}
    feature_vector = array_to_vector(array(*features)).alias("features")
    model = estimator.fit(
        training_df.select(feature_vector, label.cast("double").alias("label"))
    )
    coefficients = zip(
        [INTERCEPT, *features], [model.intercept, *model.coefficients.toArray()]
    )
    return {name: round(float(value), _WEIGHT_DECIMALS) for name, value in coefficients}


def weighted_sum(weights: Weights) -> Column:
    """Return the model's linear predictor as a column; null if ``weights`` is empty."""
    terms = (
        col(name) * weight
        for name, weight in sorted(weights.items())
        if name != INTERCEPT
    )
    return sum(terms, lit(weights.get(INTERCEPT)).cast("double"))


def write_weights(spark: SparkSession, weights: Weights, path: str) -> None:
    """Save the weights as one JSON line per feature."""
    features = pa.array(weights, pa.string())
    values = pa.array(weights.values(), pa.float64())
    weights_df = spark.createDataFrame(
        pa.table({"feature": features, "weight": values})
    )
    weights_df.coalesce(1).write.mode("overwrite").json(path)


def read_weights(spark: SparkSession, path: str) -> Weights:
    """Load weights saved by :func:`write_weights`."""
    return dict(spark.read.schema("feature string, weight double").json(path).collect())
