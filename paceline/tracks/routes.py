"""Compare each activity with the most recent earlier activity on the same route.

A route is the set of grid cells that an activity visited. Matching uses prefix filtering: two
routes with enough overlap must share one of their rarest cells, so each activity scans only the
earlier activities indexed under those cells and stops once it finds its match. A popular route
therefore costs no more per run than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    sequence,
    struct,
    unix_micros,
)

from paceline.functions.geo import to_metres
from paceline.functions.times import to_seconds
from paceline.operators.groups import add_row_number
from paceline.scratch import materialize
from paceline.tracks.clock import build_fix_series

CELLS_PER_DEGREE = 500

_INITIAL_LOOKBACK = 32
_LOOKBACK_GROWTH_FACTOR = 8


def compare_with_previous(points: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Return each activity with its ``previous_activity``, ``overlap`` and ``gain_m_s``.

    The overlap is the Jaccard similarity of the two routes' cell sets. The previous activity is the
    latest one that started strictly earlier and has at least ``min_overlap``; ties are broken by
    ascending name. Only valid steps are used, and the three columns are null if there is no match.
    """
    cell = struct(*(floor(col(axis) * CELLS_PER_DEGREE) for axis in ("lat", "lon")))
    agg_exprs = [F.min("point_time").alias("point_time")]
    agg_exprs += [F.sum(name).alias(name) for name in ("step", "micros")]
    valid_steps = build_fix_series(points).to_frame().where(col("status") == "ok")
    visits = materialize(
        valid_steps.groupBy("activity", cell.alias("cell")).agg(*agg_exprs)
    )
    # The struct's field order sorts runs by start time descending, then by name.
    run = struct(
        (-unix_micros("point_time")).alias("age"),
        "activity",
        col("point_time").alias("started"),
        "cells",
        (to_metres("step") / to_seconds("micros")).alias("speed_m_s"),
    )
    activity_totals = visits.groupBy("activity").agg(
        count("*").alias("cells"), *agg_exprs
    )
    runs = materialize(activity_totals.select("activity", run.alias("run")))
    matches = _find_latest_matches(visits.select("activity", "cell"), runs, min_overlap)
    return runs.join(matches, "activity", "left").select(
        "activity",
        "run.started",
        "run.cells",
        "run.speed_m_s",
        col("match.other.activity").alias("previous_activity"),
        "match.overlap",
        (col("run.speed_m_s") - col("match.other.speed_m_s")).alias("gain_m_s"),
    )


def _find_latest_matches(
    visits: DataFrame, runs: DataFrame, min_overlap: float
) -> DataFrame:
    """Expand each cell's lookback window until no remaining candidate can beat the best match."""
    pending = prefix_index = _build_prefix_index(visits, runs, min_overlap)
    lookup = prefix_index.select(
        "cell", col("place").alias("asked"), col("run").alias("other")
    )
    best_matches = None
    scanned = 0
    lookback = _INITIAL_LOOKBACK
    while best_matches is None or not pending.isEmpty():
        position = explode(
            sequence(col("place") + scanned + 1, col("place") + lookback)
        )
        pairs = materialize(
            pending.withColumn("asked", position).join(lookup, ["cell", "asked"])
        )
        matches = _filter_by_overlap(pairs, visits, min_overlap)
        matches = matches if best_matches is None else matches.union(best_matches)
        best_matches = materialize(
            matches.groupBy("activity").agg(F.min("match").alias("match"))
        )
        pending = materialize(
            pairs.where(col("asked") == col("place") + lookback)
            .join(best_matches, "activity", "left")
            .where(isnull("match") | (col("other") < col("match.other")))
            .select(prefix_index.columns)
        )
        scanned = lookback
        lookback = lookback * _LOOKBACK_GROWTH_FACTOR
    return best_matches


def _build_prefix_index(
    visits: DataFrame, runs: DataFrame, min_overlap: float
) -> DataFrame:
    """Index each run by its prefix of rarest cells; ``place`` ranks a cell's runs by recency."""
    with_counts = materialize(
        visits.join(materialize(visits.groupBy("cell").count()), "cell")
    )
    by_rarity = add_row_number(with_counts, ["activity"], ["count", "cell"], "rarity")
    prefix_length = col("run.cells") - floor(col("run.cells") * min_overlap)
    prefix_cells = by_rarity.join(runs, "activity").where(
        col("rarity") <= prefix_length
    )
    index_entries = materialize(prefix_cells.select("activity", "cell", "run"))
    return materialize(add_row_number(index_entries, ["cell"], ["run"], "place"))


def _filter_by_overlap(
    pairs: DataFrame, visits: DataFrame, min_overlap: float
) -> DataFrame:
    run_size = col("run.cells")
    other_size = col("other.cells")
    overlap = (col("count") / (run_size + other_size - col("count"))).alias("overlap")
    return (
        pairs.where(col("other.age") > col("run.age"))
        .where(
            least(run_size, other_size) / greatest(run_size, other_size) >= min_overlap
        )
        .select("activity", "run", "other")
        .distinct()
        .join(visits, "activity")
        .withColumn("activity", col("other.activity"))
        .join(visits, ["activity", "cell"], "left_semi")
        .groupBy("run", "other")
        .count()
        .select("run.activity", struct("other", overlap).alias("match"))
        .where(col("match.overlap") >= min_overlap)
    )
