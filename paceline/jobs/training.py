"""Training and inference jobs. Training saves ``model`` and ``accuracy`` under ``output_path``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from paceline.jobs.outputs import save
from paceline.operators.linear_model import read_weights, write_weights
from paceline.rides.power_model import (
    PowerModel,
    evaluate_test_error,
    train_power_model,
    with_roles,
)
from paceline.scratch import materialize
from paceline.tracks import classifier

log = logging.getLogger(__name__)


def train_interval_classifier(points: DataFrame, output_path: str) -> DataFrame:
    """Train a work/rest classifier on labelled points and return its per-timestamp predictions."""
    features = materialize(classifier.build_point_features(points))
    weights = classifier.train_classifier(features)
    write_weights(points.sparkSession, weights, f"{output_path}/model")
    predictions = classifier.classify_points(features, weights)
    _report(classifier.compute_holdout_recall(predictions), output_path)
    return predictions.drop("lap_kind")


def label_recordings(points: DataFrame, model_path: str) -> DataFrame:
    """Label each timestamp in new recordings with a saved interval classifier."""
    weights = read_weights(points.sparkSession, model_path)
    return classifier.classify_points(
        classifier.build_point_features(points), weights
    ).drop("lap_kind")


def train_missing_power_model(efforts: DataFrame, output_path: str) -> DataFrame:
    """Train a model on efforts with measured power and predict power for all efforts."""
    efforts_with_roles = materialize(with_roles(efforts))
    train_power_model(efforts_with_roles).save(f"{output_path}/model")
    predictions = PowerModel.load(efforts.sparkSession, f"{output_path}/model").predict(
        efforts_with_roles
    )
    _report(evaluate_test_error(predictions), output_path)
    return _select_power_estimates(predictions)


def estimate_power(efforts: DataFrame, model_path: str) -> DataFrame:
    """Predict the power of new efforts with a saved model."""
    model = PowerModel.load(efforts.sparkSession, model_path)
    return _select_power_estimates(model.predict(with_roles(efforts)))


def _select_power_estimates(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "effort_id", "athlete_id", "role", "avg_power", "predicted_power"
    )


def _report(metrics: DataFrame, output_path: str) -> None:
    for row in save(metrics, f"{output_path}/accuracy").collect():
        log.info("On held-out data: %s", row.asDict())
