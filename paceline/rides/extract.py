"""Build effort records by joining activity effort lists to effort details and road segments.

Road segments are joined without a hint. Spark broadcasts them when their runtime size allows it,
and otherwise splits the skewed partitions of popular segments.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    struct,
    when,
)

from paceline.operators.ranking import get_latest_records
from paceline.operators.skew import KeySet
from paceline.rides.activities import (
    get_latest_summaries,
    recency_order,
    filter_road_rides,
)
from paceline.scratch import materialize
from paceline.sources import ride_api
from paceline.sources.tables import read_table, table_columns


@dataclass(frozen=True)
class RideTables:
    """Deduplicated ride tables, with one row per activity, effort list, effort and segment."""

    summaries: DataFrame
    details: DataFrame
    efforts: DataFrame
    segments: DataFrame

    @classmethod
    def from_fetches(
        cls,
        summaries: DataFrame,
        details: DataFrame,
        efforts: DataFrame,
        segments: DataFrame,
    ) -> RideTables:
        """Deduplicate tables with one row per fetch, keeping each activity's latest fetch."""
        return cls(
            get_latest_summaries(summaries),
            get_latest_records(details, "activity_id", "fetched_at"),
            efforts.dropDuplicates(["effort_id"]),
            segments,
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> RideTables:
        """Load the ride tables from a folder of input tables."""
        table_names = (
            "activity_summaries",
            "activity_details",
            "effort_details",
            "road_segments",
        )
        return cls.from_fetches(
            *(read_table(spark, folder, name) for name in table_names)
        )

    @classmethod
    def from_responses(cls, responses: DataFrame) -> RideTables:
        """Parse the ride tables from the raw API response log."""
        return cls(
            ride_api.activity_summaries(responses),
            ride_api.activity_details(responses),
            ride_api.effort_details(responses),
            ride_api.segments(responses),
        )

    def narrowed_to(self, activities: DataFrame) -> RideTables:
        """Return a copy with the details and efforts filtered to ``activities``.

        When the key sets are small, Spark applies the filter at the scan, so other rows are
        never shuffled or deduplicated.
        """
        details = materialize(
            KeySet.of(activities.select("activity_id")).pick(self.details)
        )
        effort_keys = KeySet.of(
            explode_effort_lists(activities, details).select("effort_id")
        )
        return replace(self, details=details, efforts=effort_keys.pick(self.efforts))


def explode_effort_lists(activities: DataFrame, details: DataFrame) -> DataFrame:
    """Explode effort lists to one row per activity and effort id.

    ``position`` and ``dist`` come from the id's first entry. Entries without an id collapse into
    one row with a null ``effort_id``.
    """
    activity_athletes = activities.select("athlete_id", "activity_id")
    return _explode_distinct_entries(activity_athletes.join(details, "activity_id"))


def get_all_listed_efforts(tables: RideTables) -> DataFrame:
    """Return all listed efforts with an id. ``athlete_id`` is null if the summary is missing."""
    activity_athletes = tables.summaries.select("athlete_id", "activity_id")
    effort_lists = tables.details.join(activity_athletes, "activity_id", "left")
    return _explode_distinct_entries(effort_lists).dropna(subset="effort_id")


def join_segment_grades(effort_details: DataFrame, segments: DataFrame) -> DataFrame:
    """Inner join efforts to their segment's grade and apply the ``saved_efforts`` column names."""
    return effort_details.join(segments, "segment_id").withColumnsRenamed(
        {
            "average_grade": "avg_grade",
            "start_date_local": "effort_date",
            "average_watts": "avg_power",
            "elapsed_time": "duration",
        }
    )


def join_efforts(
    listed_efforts: DataFrame,
    effort_details: DataFrame,
    segments: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join the output of :func:`explode_effort_lists` to effort details and segment grades."""
    efforts_with_grade = join_segment_grades(effort_details, segments).drop(
        "athlete_id"
    )
    return listed_efforts.join(efforts_with_grade, "effort_id", how)


def get_ride_efforts(activities: DataFrame, tables: RideTables) -> DataFrame:
    """Return the efforts of ``activities``, dropping those with no matching detail or segment."""
    listed_efforts = explode_effort_lists(activities, tables.details)
    return _select_saved_columns(
        join_efforts(listed_efforts, tables.efforts, tables.segments)
    )


def efforts_before_first_gap(activities: DataFrame, tables: RideTables) -> DataFrame:
    """Return each activity's efforts that precede the first failed lookup in its effort list."""
    listed_efforts = explode_effort_lists(activities, tables.details)
    joined = join_efforts(listed_efforts, tables.efforts, tables.segments, "left")
    # Each window partition is bounded: it holds one effort list, which already fit in one row.
    first_gap = F.min(when(isnull("segment_id"), col("position")))
    with_gap = joined.withColumn(
        "gap", first_gap.over(Window.partitionBy("activity_id"))
    )
    return _select_saved_columns(
        with_gap.where(isnull("gap") | (col("position") < col("gap")))
    )


def cumulative_effort_snapshots(batch: DataFrame, tables: RideTables) -> DataFrame:
    """Build one snapshot per ride, with its efforts and those of the athlete's more recent rides.

    ``batch`` holds a few rides per athlete. Its size bounds how often an effort is duplicated.
    """
    window = Window.partitionBy("athlete_id").orderBy(*recency_order())
    snapshot = struct(col("activity_id").alias("snapshot_id"), "ride_rank")
    snapshots = collect_list(snapshot).over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    ride_snapshots = batch.withColumn("ride_rank", row_number().over(window)).select(
        "activity_id", snapshots.alias("snapshots")
    )
    efforts = get_ride_efforts(batch, tables).join(ride_snapshots, "activity_id")
    return efforts.select(
        "athlete_id",
        inline("snapshots"),
        "activity_id",
        "effort_id",
        "avg_grade",
        "avg_power",
    )


def count_missing_lookups(tables: RideTables) -> DataFrame:
    """Count each activity's listed efforts by the first lookup that fails for them."""
    lookup_outcome = (
        when(isnull("is_known"), "no_segment")
        .when(isnull("average_grade") | isnull("average_watts"), "no_values")
        .otherwise("usable")
    )
    segments = tables.segments.withColumn("is_known", lit(True))
    outcomes = tables.efforts.join(segments, "segment_id", "left").select(
        "effort_id", lookup_outcome.alias("outcome")
    )
    effort_ids = array_distinct(array_compact("segment_efforts.id"))
    effort_lists = tables.details.select("activity_id", effort_ids.alias("ids"))
    outcome = coalesce("outcome", lit("no_effort"))
    outcome_names = ("no_effort", "no_segment", "no_values", "usable")
    counts = (
        effort_lists.select("activity_id", explode("ids").alias("effort_id"))
        .join(outcomes, "effort_id", "left")
        .groupBy("activity_id")
        .agg(
            count("*").alias("listed"),
            *(count_if(outcome == n).alias(n) for n in outcome_names),
        )
    )
    return (
        tables.summaries.select("activity_id", "athlete_id")
        .join(
            effort_lists.select("activity_id", lit(True).alias("has_detail")),
            "activity_id",
            "left",
        )
        .join(counts, "activity_id", "left")
        .fillna(False)
        .fillna(0)
    )


def find_pending_requests(responses: DataFrame) -> DataFrame:
    """Return the API requests still needed for road rides, with attempt count and last status."""
    tables = RideTables.from_responses(responses)
    details = materialize(tables.details.select("activity_id", "segment_efforts.id"))
    efforts = materialize(tables.efforts.select("effort_id", "segment_id"))
    ride_ids = filter_road_rides(tables.summaries).select("activity_id")
    effort_ids = ride_ids.join(details, "activity_id").select(
        explode("id").alias("effort_id")
    )
    segment_ids = (
        efforts.join(effort_ids, "effort_id", "left_semi")
        .select("segment_id")
        .distinct()
    )

    def find_missing_paths(
        endpoint: str, required_ids: DataFrame, fetched: DataFrame
    ) -> DataFrame:
        (join_key,) = required_ids.columns
        path = concat(lit(endpoint), col(join_key).cast("string")).alias("request_path")
        return required_ids.dropna().join(fetched, join_key, "left_anti").select(path)

    pending = (
        find_missing_paths(ride_api.ACTIVITY_ENDPOINT, ride_ids, details)
        .union(find_missing_paths(ride_api.EFFORT_ENDPOINT, effort_ids, efforts))
        .union(
            find_missing_paths(ride_api.SEGMENT_ENDPOINT, segment_ids, tables.segments)
        )
        .distinct()
    )
    attempts = responses.groupBy("request_path").agg(
        count_distinct("response_id").alias("attempts"),
        max_by("http_status", struct(*ride_api.RECENCY_COLUMNS)).alias("last_status"),
        F.max("fetched_at").alias("last_attempt"),
    )
    return pending.join(attempts, "request_path", "left").fillna(0, ["attempts"])


def _explode_distinct_entries(effort_lists: DataFrame) -> DataFrame:
    return (
        effort_lists.select(
            "*", posexplode("segment_efforts").alias("position", "entry")
        )
        .groupBy("athlete_id", "activity_id", col("entry.id").alias("effort_id"))
        .agg(
            F.min("position").alias("position"),
            min_by("entry.distance", "position").alias("dist"),
        )
    )


def _select_saved_columns(efforts: DataFrame) -> DataFrame:
    return efforts.select(*table_columns("saved_efforts"))
