"""Brute-force reference implementations used to verify the distributed numerical methods."""

from __future__ import annotations

import numpy as np

from paceline.functions.geo import EARTH_RADIUS_M


def logistic(x, amplitude, x0, k, base):
    with np.errstate(over="ignore"):
        return amplitude / (1 + np.exp(-k * (x - x0))) + base


def find_min_logistic_error(x, y):
    """Grid-search midpoint and steepness, coarse to fine; the other two parameters are linear."""
    grades, group_ids, counts = np.unique(x, return_inverse=True, return_counts=True)
    centred_sums = np.bincount(group_ids, y - y.mean())
    centre = np.array([10.0, 0.0])
    span = np.array([40.0, 6.0])
    for grid_size in (161, *[21] * 12):
        x0, log_k = np.meshgrid(*np.linspace(centre - span, centre + span, grid_size).T)
        curves = logistic(grades, 1, x0.reshape(-1, 1), np.exp(log_k).reshape(-1, 1), 0)
        curves -= np.average(curves, axis=1, weights=counts)[:, None]
        explained_ss = (curves @ centred_sums) ** 2 / (curves**2 @ counts + 1e-18)
        best_idx = explained_ss.argmax()
        centre = np.array([x0.flat[best_idx], log_k.flat[best_idx]])
        span = span * 6 / grid_size
    return ((y - y.mean()) ** 2).sum() - explained_ss[best_idx]


def huber_loss(residuals, delta=25.0):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= delta, abs_error**2 / 2, delta * (abs_error - delta / 2)
    ).sum()


def find_min_huber_loss(x, y, delta=25.0):
    weights = np.ones_like(x)
    for _ in range(500):
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights)), x)
        weights = delta / np.maximum(np.abs(residuals), delta)
    return huber_loss(residuals, delta)


def two_means(values):
    """Run 1-D 2-means; return the total count, high-cluster count, both means and threshold."""
    is_high = values > values.mean() + 1e-9
    if not is_high.any():
        return [len(values), 0, values.mean(), None, values.mean()]
    while True:
        means = values[~is_high].mean(), values[is_high].mean()
        is_high, prev_is_high = values > np.mean(means) + 1e-9, is_high
        if (is_high == prev_is_high).all():
            return [len(values), is_high.sum(), *means, np.mean(means)]


def compute_bootstrap_ranks(x, y, band, resamples=5000):
    """Return the fractions of bootstrap regression lines below ``band.lo`` and ``band.hi``."""
    indices = np.random.default_rng(0).integers(len(x), size=(resamples, len(x)))
    indices = indices[np.ptp(x[indices], axis=1) > 0]
    xs, ys = x[indices], y[indices]
    centred_xs = xs - xs.mean(axis=1, keepdims=True)
    slopes = (centred_xs * ys).sum(axis=1) / (centred_xs**2).sum(axis=1)
    predictions = ys.mean(axis=1) + slopes * (
        band.x.to_numpy()[:, None] - xs.mean(axis=1)
    )
    return [
        (predictions < bound.to_numpy()[:, None]).mean(axis=1)
        for bound in (band.lo, band.hi)
    ]


def find_min_kmeans_cost(points, k, restarts=300):
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            centroids = np.array(
                [points[nearest == c].mean(axis=0) for c in np.unique(nearest)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def find_connected_components(lat, lon, max_distance_m):
    """Label each point with the lowest index in its component, using all pairwise distances."""
    lat = np.radians(lat)[:, None]
    lon = np.radians(lon)[:, None]
    lon_term = np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    haversine = np.minimum(np.sin((lat - lat.T) / 2) ** 2 + lon_term, 1)
    adjacency = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine)) <= max_distance_m
    labels = np.arange(len(lat))
    while True:
        labels, prev_labels = np.where(adjacency, labels, len(lat)).min(axis=1), labels
        if (labels == prev_labels).all():
            return labels
