"""Storage for the efforts and summary texts of extracted rides."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    lit,
    regexp_extract,
    split,
)

from paceline.functions.numbers import parse_id, nan_to_null
from paceline.functions.text import strip
from paceline.functions.times import is_calendar_date
from paceline.sources import folders
from paceline.sources.keyed_table import (
    DATA_PATH_PART,
    KeyedTable,
    is_keyed_table,
    find_owning_tables,
)
from paceline.sources.tables import SCHEMAS
from paceline.sources.text_files import read_text_files, write_text_files

SIDECAR_SUFFIX = ".txt"


def open_effort_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of unique efforts. An ``activity_id`` filter reads only that ride's files."""
    keys = ("activity_id", "effort_id")
    return KeyedTable(spark, path, SCHEMAS["saved_efforts"], keys, cluster_by=keys)


def open_summary_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the per-ride summary table. An ``activity_id`` filter reads only that ride's file."""
    keys = ("activity_id",)
    return KeyedTable(
        spark, path, "activity_id bigint, summary string", keys, cluster_by=keys
    )


def read_saved_efforts(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read and union saved effort tables, given as a list or a comma-separated string.

    Each path is an effort store, a Parquet table, or a folder with such tables at any depth.
    Columns are matched by name, and missing columns are filled with null.
    """
    table_paths = [
        path.strip()
        for path in (paths.split(",") if isinstance(paths, str) else paths or ())
    ]
    if not any(table_paths):
        raise ValueError("name at least one saved effort table")
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    raw_df = reader.schema(SCHEMAS["saved_efforts"]).parquet(*filter(None, table_paths))
    store_paths = find_owning_tables(folders.input_files(raw_df))
    if not store_paths:
        return raw_df
    # A store's files also contain superseded and uncommitted rows, so read it through KeyedTable.
    plain_parquet_df = raw_df.where(
        ~col("_metadata.file_path").contains(DATA_PATH_PART)
    )
    store_dfs = (
        open_effort_store(spark, path).read().dropna(subset="effort_id")
        for path in store_paths
    )
    return reduce(DataFrame.unionByName, store_dfs, plain_parquet_df)


def replace_nan_with_null(efforts_df: DataFrame) -> DataFrame:
    """Replace NaN, which legacy extracts used for missing values, with null."""
    double_cols = [name for name, dtype in efforts_df.dtypes if dtype == "double"]
    return efforts_df.withColumns({name: nan_to_null(name) for name in double_cols})


def export_sidecars(summaries_df: DataFrame, folder: str) -> None:
    """Write each summary to ``<activity_id>.txt``, for tools that expect sidecar files."""
    file_name = concat(col("activity_id").cast("string"), lit(SIDECAR_SUFFIX))
    write_text_files(
        summaries_df.select(file_name, "summary").toDF("file_name", "file_text"), folder
    )


def read_sidecars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the id and date from each ``<digits>.txt`` file, and flag whether the date is valid."""
    id_digits = regexp_extract("file_name", r"^(\d{1,18})\.txt\z", 1)
    return (
        read_text_files(spark, folder, SIDECAR_SUFFIX, keep_empty=True)
        .select(
            "file_name",
            id_digits.try_cast("long").alias("activity_id"),
            _extract_summary_date("file_text"),
        )
        .where(isnotnull("activity_id"))
        .withColumn("date_valid", is_calendar_date(col("activity_date")))
    )


def read_ride_dates(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``activity_date`` per ``activity_id`` from a summary store or a sidecar folder."""
    if is_keyed_table(spark, path):
        return (
            open_summary_store(spark, path)
            .read()
            .select("activity_id", _extract_summary_date("summary"))
        )
    activity_id = parse_id("file_name", suffix=SIDECAR_SUFFIX)
    files_df = read_text_files(spark, path, SIDECAR_SUFFIX, keep_empty=True).where(
        activity_id.isNotNull()
    )
    return files_df.select(
        activity_id.alias("activity_id"), _extract_summary_date("file_text")
    )


def _extract_summary_date(summary_col: str) -> Column:
    """Extract the unparsed date, which is the second word of the summary's second line."""
    date_line = strip(get(split(summary_col, "\n", 3), 1))
    return get(split(date_line, " ", 3), 1).alias("activity_date")
