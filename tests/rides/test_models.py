"""Check model fits and estimates on the sample efforts against NumPy and brute-force search."""

import numpy as np
import pytest
from numpy.polynomial import polynomial
from pyspark.sql.functions import col, when

from paceline.jobs import training
from paceline.plans import power, rides
from paceline.rides.curves import LOGISTIC_COLUMNS
from paceline.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, to_pandas, collect_sorted_tuples

PROFILE_KEYS = ["athlete_id", "category"]


@pytest.fixture(scope="module")
def result(spark, tables):
    return lambda query: to_pandas(query(spark, tables))


@pytest.fixture(scope="module")
def study(result):
    return result(power.study_efforts).dropna()


def group_points_by(efforts, keys):
    return {
        key: (rows.avg_grade.values, rows.avg_power.values)
        for key, rows in efforts.groupby(keys)
    }


def test_polynomial_fits_and_curves_match_numpy(result, study):
    profiles = group_points_by(study, PROFILE_KEYS)
    models = result(power.polynomial_fit)
    curves = dict(
        list(
            result(power.polynomial_curve)
            .sort_values("i")
            .groupby([*PROFILE_KEYS, "model"])
        )
    )
    assert len(models) == 3 * len(profiles)
    for model in models.itertuples():
        x, y = profiles[model.athlete_id, model.category]
        curve = curves.get((model.athlete_id, model.category, f"poly{model.degree}"))
        expected = np.full(5, np.nan)
        if len(set(x)) > model.degree:
            coefficients = expected[: model.degree + 1] = polynomial.polyfit(
                x, y, model.degree
            )
            expected[4] = np.sqrt(
                np.mean((y - polynomial.polyval(x, coefficients)) ** 2)
            )
            grid = np.arange(x.min(), x.max(), 0.1)
            np.testing.assert_allclose(
                [curve.x, curve.y],
                [grid, polynomial.polyval(grid, coefficients)],
                atol=1e-8,
            )
        else:
            assert curve is None
        np.testing.assert_allclose(
            model[-6:], [len(x), *expected], rtol=1e-9, atol=1e-8
        )


def test_degree_selection_matches_numpy_cross_validation(result, study):
    cv_results = dict(
        list(
            result(power.polynomial_degree_choice)
            .sort_values("degree")
            .groupby(PROFILE_KEYS)
        )
    )
    for profile, rows in study.groupby(PROFILE_KEYS):
        x, y = rows.avg_grade.values, rows.avg_power.values
        fold_masks = [rows.activity_id.values % 5 == fold for fold in range(5)]
        if min(len(set(x[~held_out])) for held_out in fold_masks) < 4:
            assert profile not in cv_results
            continue
        residuals = [
            np.concatenate(
                [
                    np.polyval(np.polyfit(x[~held_out], y[~held_out], d), x[held_out])
                    - y[held_out]
                    for held_out in fold_masks
                ]
            )
            for d in (1, 2, 3)
        ]
        expected_rmse = np.sqrt(np.mean(np.square(residuals), axis=1))
        np.testing.assert_allclose(cv_results[profile].cv_rmse, expected_rmse)
        assert list(cv_results[profile].chosen) == list(
            expected_rmse == expected_rmse.min()
        )
        assert set(cv_results[profile].n) == {len(rows)}


def test_logistic_fits_report_correct_sse_and_are_near_optimal(result):
    profiles = group_points_by(result(power.best_power), PROFILE_KEYS)
    near_optimal = []
    models = result(power.logistic_fit)
    assert len(models) == len(profiles)
    assert list(models.sse.isna()) == list(models.n < 4)
    for model in models.dropna().itertuples():
        x, y = profiles[model.athlete_id, model.category]
        fitted = brute_force.logistic(
            x, model.amplitude, model.x0, model.k, model.base_power
        )
        assert model.sse == pytest.approx(((y - fitted) ** 2).sum())
        assert (
            model.sse
            <= ((y - brute_force.logistic(x, np.ptp(y), 0, 0.1, y.min())) ** 2).sum()
        )
        near_optimal.append(
            model.converged
            and model.sse <= 1.01 * brute_force.find_min_logistic_error(x, y)
        )
    assert np.mean(near_optimal) > 0.9


def test_logistic_curves_span_full_grade_range_per_athlete(result):
    bounds = (
        result(power.value_bounds).query("category == 'all'").drop(columns="category")
    )
    curves = result(power.logistic_curve).merge(bounds, on="athlete_id")
    assert set(curves.groupby(PROFILE_KEYS).size()) == {100}
    expected_x = (
        curves.min_grade + curves.i * (curves.max_grade - curves.min_grade) / 99
    )
    np.testing.assert_allclose(curves.x, expected_x, atol=1e-9)
    parameters = (curves[name] for name in LOGISTIC_COLUMNS)
    np.testing.assert_allclose(curves.y, brute_force.logistic(curves.x, *parameters))


def test_pooled_logistic_fits_minimize_squared_error(result, study):
    categories = group_points_by(study, "category")
    models = result(power.pooled_logistic_fit)
    assert set(models.category) == set(categories)
    for _, category, n, *parameters, rmse in models.itertuples():
        x, y = categories[category]
        assert n * rmse**2 == pytest.approx(
            ((y - brute_force.logistic(x, *parameters)) ** 2).sum()
        )
        assert n * rmse**2 == pytest.approx(
            brute_force.find_min_logistic_error(x, y), rel=1e-9
        )


def test_robust_linear_fits_minimize_huber_loss(spark, tables, result):
    efforts = to_pandas(read_table(spark, tables, "saved_efforts")).query(
        "-5 < avg_grade < 25"
    )
    efforts = efforts.assign(
        category=np.where(efforts.duration < 120, "anaerobic", "aerobic")
    )
    profiles = group_points_by(efforts.dropna(subset="avg_power"), PROFILE_KEYS)
    models = result(power.robust_power_line)
    assert len(models) == len(profiles)
    for model in models.dropna().itertuples():
        x, y = profiles[model.athlete_id, model.category]
        assert model.loss == pytest.approx(
            brute_force.huber_loss(y - model.slope * x - model.intercept)
        )
        assert model.loss <= brute_force.find_min_huber_loss(x, y) + 1e-6


def test_ride_confidence_bands_match_bootstrap_percentiles(result):
    points_by_ride = group_points_by(
        result(power.power_grade_bars).dropna(), "activity_id"
    )
    bands = dict(list(result(power.ride_linear_band).groupby("activity_id")))
    assert set(bands) == {
        ride_id for ride_id, (x, _) in points_by_ride.items() if len(set(x)) > 1
    }
    eligible_ride_ids = [
        ride_id for ride_id, (x, _) in points_by_ride.items() if len(set(x)) >= 10
    ]
    lo, hi = np.hstack(
        [
            brute_force.compute_bootstrap_ranks(*points_by_ride[r], bands[r], 2000)
            for r in eligible_ride_ids
        ]
    )
    assert np.mean((0.005 <= lo) & (lo <= 0.055) & (0.945 <= hi) & (hi <= 0.995)) > 0.99


def test_approx_percentiles_are_within_rank_error_tolerance(result, study):
    groups = group_points_by(study, ["category", "grade"])
    estimates = result(power.power_quartiles_approx)
    assert len(estimates) == len(groups)
    for _, category, grade, n, *percentiles in estimates.itertuples():
        _, powers = groups[category, grade]
        assert n == len(powers)
        for level, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), percentiles):
            assert (powers < estimate).sum() <= (level + 0.002) * n + 1
            assert (powers <= estimate).sum() >= (level - 0.002) * n - 1


def test_approx_rider_counts_are_close_to_exact_distinct_counts(spark, tables, result):
    efforts = to_pandas(
        read_table(spark, tables, "effort_details").dropna(subset="segment_id")
    )
    efforts["period"] = [
        [f"{start:%Y-%m}", "all"] for start in efforts.start_date_local
    ]
    grouped_efforts = efforts.explode("period").groupby(["segment_id", "period"])
    estimates = result(rides.segment_riders_approx).sort_values(
        ["segment_id", "period"]
    )
    np.testing.assert_allclose(
        estimates.riders, grouped_efforts.athlete_id.nunique(), rtol=0.03
    )
    np.testing.assert_allclose(
        estimates.best_watts, grouped_efforts.average_watts.max()
    )


def test_estimated_grades_beat_mean_baseline_on_held_out_segments(result):
    audit = result(rides.segment_grade_audit)
    train, test = (audit[audit.role == role] for role in ("train", "test"))
    model_error, baseline_error = (
        np.linalg.norm(test.average_grade - prediction)
        for prediction in (test.estimated_grade, train.average_grade.mean())
    )
    assert (
        model_error <= 0.5 * baseline_error and np.isfinite(audit.estimated_grade).all()
    )
    assert list(audit.suspect) == list(
        abs(audit.estimated_grade - audit.average_grade) > 10
    )


def test_rider_clusters_have_near_optimal_kmeans_cost(result):
    riders = result(power.rider_clusters)
    watts = riders[["gentle_watts", "steep_watts"]]
    centroids = riders[["centre_gentle", "centre_steep"]].values
    assert set(riders.cluster) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        centroids, watts.groupby(riders.cluster).transform("mean")
    )
    squared_distances = ((watts.values[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        squared_distances.diagonal(), squared_distances.min(axis=1)
    )
    assert squared_distances.trace() <= 1.01 * brute_force.find_min_kmeans_cost(
        watts.values, 4
    )


def test_power_model_beats_mean_baseline_without_label_leakage(spark, tables, tmp_path):
    efforts_df = read_table(spark, tables, "saved_efforts")
    predictions_df = training.train_missing_power_model(efforts_df, f"{tmp_path}/first")
    ((_, model_rmse, baseline_rmse),) = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/first/accuracy")
    )
    assert model_rmse < 0.6 * baseline_rmse
    assert to_pandas(predictions_df).predicted_power.between(0, 2000).all()

    masked_df = efforts_df.withColumn(
        "avg_power", when(col("activity_id") % 5 != 0, col("avg_power"))
    )
    retrained_predictions_df = training.train_missing_power_model(
        masked_df, f"{tmp_path}/second"
    )
    reloaded_predictions_df = training.estimate_power(
        masked_df, f"{tmp_path}/first/model"
    )
    for actual_df in (retrained_predictions_df, reloaded_predictions_df):
        assert_same_rows(
            actual_df.drop("role", "avg_power"),
            predictions_df.drop("role", "avg_power"),
        )
