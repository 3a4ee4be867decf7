import numpy as np
import pytest
from pyspark.sql.functions import lit

from paceline.operators.bootstrap import bootstrap_confidence_band
from paceline.operators.groups import group_rows
from paceline.operators.huber import fit_huber_line
from paceline.operators.kmeans import with_clusters
from paceline.operators.logistic import fit_logistic
from paceline.operators.polynomial import with_polynomials
from paceline.operators.skew import MAX_GROUP_ROWS_KEY
from paceline.operators.two_means import fit_two_means
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    settings,
    to_pandas,
    collect_sorted_tuples,
)


def make_points_df(spark, **groups):
    rows = [
        (key, float(x), float(y))
        for key, (xs, ys) in groups.items()
        for x, y in zip(xs, ys)
    ]
    return make_df(spark, "key string, x double, y double", rows)


@pytest.mark.usefixtures("either_plan")
def test_polynomial_fit_recovers_coefficients_even_when_ill_conditioned(spark):
    def make_cubic_points(x):
        return x, 1 + 2 * x + 3 * x**2 - 0.5 * x**3

    points_df = make_points_df(
        spark,
        crowded=make_cubic_points(20 + np.arange(9) / 10),
        few=make_cubic_points(np.arange(3)),
        wide=make_cubic_points(np.arange(20)),
    )
    fitted = with_polynomials(
        group_rows(points_df, ["key"]), "x", "y", lit(1.0), 3
    ).to_frame()
    models = {row.key: row for row in fitted.collect()}
    assert models["wide"].coefficients_3 == pytest.approx([1, 2, 3, -0.5], abs=1e-10)
    assert models["crowded"].coefficients_3 == pytest.approx([1, 2, 3, -0.5], abs=1e-6)
    assert models["crowded"].residual_3 == pytest.approx(0, abs=1e-10)
    assert models["few"].coefficients_2 == pytest.approx([1, 3, 1.5])
    assert models["few"].coefficients_3 is None


def test_logistic_fit_recovers_known_parameters(spark):
    x = np.linspace(-4, 24, 40)
    points_df = make_points_df(
        spark,
        falling=(x, brute_force.logistic(x, -80, 15, 2.0, 300)),
        few=(x[:3], x[:3]),
        flat=(x, np.full(40, 150)),
        rising=(x, brute_force.logistic(x, 200, 4, 0.4, 110)),
    )
    fits = collect_sorted_tuples(
        fit_logistic(points_df.withColumn("w", lit(1)), ["key"], "x", "y", "w")
    )
    falling, few, flat, rising = (fit[1:] for fit in fits)
    assert falling == pytest.approx((40, -80, 15, 2.0, 300, 0, True), abs=1e-6)
    assert rising == pytest.approx((40, 200, 4, 0.4, 110, 0, True), abs=1e-6)
    assert few == (3, None, None, None, None, None, False)
    assert flat[-2:] == pytest.approx((0, True))


@pytest.mark.usefixtures("either_plan")
def test_weighted_logistic_fit_minimizes_squared_error(spark):
    rng = np.random.default_rng(2)
    x = np.linspace(-4, 24, 60)
    weights = rng.integers(1, 5, 60)
    y = brute_force.logistic(x, 200, 8, 0.6, 110) + rng.normal(0, 3, 60)
    points_df = make_df(
        spark,
        "key int, x double, y double, w long",
        [(1, *r) for r in zip(x, y, weights)],
    )
    ((sse, converged),) = collect_sorted_tuples(
        fit_logistic(points_df, ["key"], "x", "y", "w"), "sse", "converged"
    )
    assert converged
    assert sse == pytest.approx(
        brute_force.find_min_logistic_error(*np.repeat([x, y], weights, 1))
    )


@pytest.mark.usefixtures("either_plan")
def test_huber_fit_is_robust_to_outliers(spark):
    x = np.arange(30.0)
    y = 150 + 10 * x + np.random.default_rng(3).normal(0, 5, 30)
    y[[4, 27, 28]] = 1500, 0, 0
    points_df = make_points_df(
        spark, spiky=(x, y), two=([0, 1], [0, 900]), upright=([2] * 9, range(9))
    )
    outlier_fit, two_point_fit, vertical_fit = collect_sorted_tuples(
        fit_huber_line(points_df, ["key"], "x", "y", 25.0)
    )
    assert outlier_fit[2] == pytest.approx(10, abs=0.7)
    assert outlier_fit[4] == pytest.approx(
        brute_force.find_min_huber_loss(x, y), rel=1e-9
    )
    assert two_point_fit[1:] == pytest.approx((2, 900, 0, 0), abs=1e-6)
    assert vertical_fit[1:] == (9, None, None, None)


@pytest.mark.usefixtures("either_plan")
def test_two_means_handles_groups_spanning_arrow_batches(spark):
    rng = np.random.default_rng(4)
    samples = {
        f"g{i}": rng.gamma(2, size=size) for i, size in enumerate([1, 2, 40, 5, 23, 6])
    }
    samples["steady"] = np.full(10, 0.1)
    points_df = make_points_df(
        spark, **{key: (values, values) for key, values in samples.items()}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        results = collect_sorted_tuples(fit_two_means(points_df, ["key"], "x"))
    assert [key for key, *_ in results] == list(samples)
    for key, *actual in results:
        assert actual == pytest.approx(brute_force.two_means(samples[key]))


@pytest.mark.parametrize("block_rows", [2000, 7])
def test_confidence_bands_match_reference_bootstrap_regardless_of_plan(
    spark, block_rows
):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 12, 80).round()
    y = 150 + 12 * x + rng.normal(0, 30, 80).round(-1)
    points_df = make_points_df(
        spark, ride=(x, y), pair=([1, 3], [10, 30]), upright=([2] * 9, range(9))
    )
    bands = bootstrap_confidence_band(
        points_df, "key", "x", "y", block_rows=block_rows
    ).toArrow()
    with settings(spark, {MAX_GROUP_ROWS_KEY: 7, "spark.sql.shuffle.partitions": 3}):
        repartitioned_bands = bootstrap_confidence_band(
            points_df.repartition(3), "key", "x", "y", block_rows=block_rows
        )
        assert_same_rows(bands, repartitioned_bands)
    by_key = dict(list(bands.to_pandas().sort_values("i").groupby("key")))
    assert set(by_key) == {"ride", "pair"}
    np.testing.assert_allclose(
        by_key["pair"][["fit", "lo", "hi"]].T, [np.linspace(10, 30, 100)] * 3
    )
    ride = by_key["ride"]
    np.testing.assert_allclose(ride.fit, np.polyval(np.polyfit(x, y, 1), ride.x))
    below_lo, below_hi = brute_force.compute_bootstrap_ranks(x, y, ride)
    assert np.all(
        (0.005 < below_lo)
        & (below_lo < 0.055)
        & (0.945 < below_hi)
        & (below_hi < 0.995)
    )


def test_kmeans_separates_points_in_same_grid_cell(spark):
    points_df = make_points_df(spark, all=([0, 0, 0.001, 0.002, 5000], [0] * 5))
    clustered = to_pandas(with_clusters(points_df, ["x", "y"], 4))
    assert sorted(clustered.groupby("cluster").size()) == [1, 1, 1, 2]
    assert [centroid[0] for centroid in clustered.centre] == list(clustered.x)


def test_kmeans_caps_cluster_count_at_distinct_point_count(spark):
    points_df = make_points_df(spark, all=([0.1, 0.1, 0.1, 7], [1, 1, 1, 1]))
    assert collect_sorted_tuples(
        with_clusters(points_df, ["x", "y"], 4).select("cluster").distinct()
    ) == [(0,), (1,)]
