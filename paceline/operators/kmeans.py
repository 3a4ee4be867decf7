"""Low-dimensional k-means that is robust to poor initialization.

A single k-means run often converges to a poor local optimum, and each restart costs many passes
over the data. The rows are therefore first aggregated onto a fixed grid, where restarts are cheap,
and only the best result is refined on the full dataset.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    when,
)

log = logging.getLogger(__name__)

_GRID_CELLS = 4096
_NUM_RESTARTS = 100
_MAX_ITERATIONS = 100


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add each row's ``cluster`` ID and that cluster's centroid, as the array column ``centre``.

    Produces ``k`` clusters, or one per distinct point if that is fewer. ``df`` is scanned once per
    iteration and should be materialized.
    """
    centroids = means = _init_centroids(df, features, k, np.random.default_rng(seed))
    for _ in range(_MAX_ITERATIONS):
        centroids = means
        means = _update_centroids(df, features, centroids, k)
        if means.shape == centroids.shape and np.allclose(
            means, centroids, rtol=1e-6, atol=0
        ):
            break
    else:
        log.warning("The clusters had not settled after %d passes", _MAX_ITERATIONS)
    centroid = array(*(array(*map(lit, mean)) for mean in means.tolist()))[
        col("cluster")
    ]
    return df.withColumn("cluster", _nearest_centroid(features, centroids)).withColumn(
        "centre", centroid
    )


def _init_centroids(
    df: DataFrame, features: Sequence[str], k: int, rng: np.random.Generator
) -> np.ndarray:
    bounds = df.agg(*(array(F.min(name), F.max(name)) for name in features)).first()
    if bounds[0][0] is None:
        return np.zeros((1, len(features)))
    max_cell_index = round(_GRID_CELLS ** (1 / len(features))) - 1
    cell_cols = [
        floor((col(name) - low) / ((high - low) or 1) * max_cell_index).alias(
            f"_cell_{name}"
        )
        for name, (low, high) in zip(features, bounds)
    ]
    cells_df = df.groupBy(*cell_cols).agg(count("*"), *map(avg, features))
    cells = np.array(sorted(cells_df.collect()))[:, len(features) :]
    runs = (
        _run_weighted_kmeans(cells[:, 1:], cells[:, 0], k, rng)
        for _ in range(_NUM_RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    return np.unique(centroids, axis=0)


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the cost and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        membership = (assignments == np.unique(assignments)[:, None]) * weights
        centroids, previous = (
            membership @ points / membership.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _update_centroids(
    df: DataFrame, features: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Run one Lloyd iteration, splitting clusters with distinct points if under ``k`` remain."""
    point = array(*features)
    clusters = sorted(
        df.groupBy(_nearest_centroid(features, centroids).alias("cluster"))
        .agg(
            array(*map(avg, features)).alias("mean"),
            when(F.min(point) < F.max(point), F.max(point)).alias("spare"),
        )
        .collect()
    )
    means = [cluster.mean for cluster in clusters]
    split_candidates = [cluster.spare for cluster in clusters if cluster.spare]
    return np.array((means + split_candidates)[:k]) if clusters else centroids


def _nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = array(
        *(
            sum((col(name) - value) ** 2 for name, value in zip(features, centroid))
            for centroid in centroids.tolist()
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
