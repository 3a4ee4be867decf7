"""Check that model-fitting and iterative queries handle empty and single-row tables."""

import pyarrow.parquet as pq
import pytest

from paceline.jobs.outputs import run_concurrently
from paceline.plans import posts, power, tracks
from paceline.sources.tables import table_path
from tests.samples import make_post_body, make_point, make_saved_effort
from tests.support import make_df

SINGLE_ROW_INPUTS = {
    "trackpoints": make_point("run", 0, lap_kind="work"),
    "saved_efforts": make_saved_effort(1),
    "post_bodies": make_post_body(1, "hill"),
    "stopword_files": ("base.txt", "the"),
}

SINGLE_ROW_EXPECTED_COUNTS = {
    tracks.training_locations: 1,
    tracks.interval_classifier: 1,
    tracks.pace_phase_discovery: 0,
    power.missing_power_model: 1,
    power.pooled_logistic_fit: 1,
    power.robust_power_line: 1,
    power.rider_clusters: 0,
    power.ride_linear_band: 0,
    posts.post_topics: 0,
}


@pytest.mark.parametrize("size", [0, 1])
def test_queries_handle_empty_and_single_row_tables(spark, tmp_path, size):
    for name, row in SINGLE_ROW_INPUTS.items():
        pq.write_table(
            make_df(spark, name, [row] * size).toArrow(),
            table_path(str(tmp_path), name),
        )
    tasks = (
        lambda query=query: query(spark, str(tmp_path)).toArrow()
        for query in SINGLE_ROW_EXPECTED_COUNTS
    )
    results = run_concurrently(spark, *tasks)
    assert [len(result) for result in results] == [
        size * n for n in SINGLE_ROW_EXPECTED_COUNTS.values()
    ]
