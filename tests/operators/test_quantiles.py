from datetime import date

import numpy as np
import pytest

from paceline.operators.grids import expand_linspace_grid, expand_step_grid
from paceline.operators.quantiles import box_stats, quantiles_from_counts, with_fences
from paceline.operators.weeks import fill_empty_weeks
from tests.support import make_df, collect_sorted_tuples


@pytest.mark.usefixtures("either_plan")
def test_quantiles_from_counts_match_numpy(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=40)
    counts = rng.integers(1, 9, size=40)
    rows = [("many", *row) for row in zip(values, counts)] + [
        ("one", 5.0, 1),
        ("one", None, 9),
    ]
    levels = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "highest": 1.0}
    counts_df = make_df(spark, "key string, value double, count long", rows)
    multi_value_row, single_value_row = collect_sorted_tuples(
        quantiles_from_counts(counts_df, ["key"], "value", levels)
    )
    assert multi_value_row[2:] == pytest.approx(
        np.quantile(np.repeat(values, counts), [*levels.values()])
    )
    assert single_value_row == ("one", 1, 5.0, 5.0, 5.0, 5.0)


@pytest.mark.usefixtures("either_plan")
def test_box_stats_and_outlier_fences(spark):
    samples = {
        "outliers": [100, 200, 210, 220, 230, 500, None],
        "on the fence": [7, 10, 10, 10, 11, 12, 12, 12, 15],
        "whisker inside the box": [0, 100, 100, 100],
    }
    rows = [(key, value) for key, values in samples.items() for value in values]
    fences_df = with_fences(
        make_df(spark, "key string, value double", rows), ["key"], "value"
    )
    assert collect_sorted_tuples(fences_df.dropna(), "value", "side") == [
        (500, "high"),
        (0, "low"),
        (100, "low"),
    ]
    assert collect_sorted_tuples(box_stats(fences_df, ["key"], "value")) == [
        ("on the fence", 9, 10, 11, 12, 7, 15, 0),
        ("outliers", 6, 202.5, 215, 227.5, 200, 230, 2),
        ("whisker inside the box", 4, 75, 100, 100, 75, 100, 1),
    ]


@pytest.mark.parametrize(
    ("low", "high"), [(0.0, 1.0), (1.0, 1.3), (2.0, 2.0), (-4.9, 24.9)]
)
def test_grids_match_numpy(spark, low, high):
    bounds_df = make_df(spark, "low double, high double", [(low, high)])
    step_grid = [
        x
        for _, x in collect_sorted_tuples(
            expand_step_grid(bounds_df, "low", "high"), "i", "x"
        )
    ]
    linspace_grid = [
        x
        for _, x in collect_sorted_tuples(
            expand_linspace_grid(bounds_df, "low", "high"), "i", "x"
        )
    ]
    assert step_grid == pytest.approx(np.arange(low, high, 0.1), abs=1e-9)
    assert linspace_grid == pytest.approx(np.linspace(low, high, 100), abs=1e-9)


def test_empty_weeks_are_filled_per_group(spark):
    rows = [
        (1, date(2020, 6, 1), 2, 0.5),
        (1, date(2020, 6, 22), 1, 0.7),
        (2, date(2020, 6, 8), 4, None),
    ]
    weekly_df = make_df(spark, "key int, week_end date, n long, mean double", rows)
    assert [
        (key, week.day, n, mean)
        for key, week, n, mean in collect_sorted_tuples(
            fill_empty_weeks(weekly_df, ["key"], ["n"])
        )
    ] == [
        (1, 1, 2, 0.5),
        (1, 8, 0, None),
        (1, 15, 0, None),
        (1, 22, 1, 0.7),
        (2, 8, 4, None),
    ]
