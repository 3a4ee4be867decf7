"""Parse track points from GPX files.

Devices and uploads can truncate files, so a file is not parsed as a single document. Complete
``trkpt`` elements are extracted and parsed individually, so only corrupt points are lost.
"""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    from_xml,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BooleanType

from paceline.functions.numbers import parse_number
from paceline.functions.times import parse_timestamp
from paceline.operators.groups import add_row_number
from paceline.operators.ranking import get_latest_records
from paceline.scratch import materialize
from paceline.sources.text_files import read_text_files

GPX_SUFFIX = ".gpx"
LARGE_FILE_BYTES = 8 * 2**20

# Fields are read as strings and cast individually, so one invalid value does not null the others.
POINT_XML_SCHEMA = """
    _lat string, _lon string, ele string, time string,
    extensions struct<TrackPointExtension: struct<hr: string, cad: string>>"""

_TAG_NAME_PATTERN = r"(?:[^\s<>/:!?]++:)?trkpt(?=[\s/>])"
_START_TAG_PATTERN = rf"""<{_TAG_NAME_PATTERN}(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+>"""
_COMMENT_OR_CDATA_PATTERN = r"<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
_CONTENT_PATTERN = (
    rf"(?:[^<]++|<(?!!|/?{_TAG_NAME_PATTERN})|{_COMMENT_OR_CDATA_PATTERN})*+"
)
_POINT_ELEMENT_PATTERN = rf"(?s){_COMMENT_OR_CDATA_PATTERN}|({_START_TAG_PATTERN}(?:(?<=/>)|{_CONTENT_PATTERN}</{_TAG_NAME_PATTERN}\s*>))"


def read_gpx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.gpx`` file directly in ``folder`` using :func:`parse_indexed_points`."""
    return parse_indexed_points(read_text_files(spark, folder, GPX_SUFFIX))


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each GPX file."""
    return get_latest_records(uploads.where(_is_gpx()), "file_name", "uploaded_at")


def parse_gpx(files: DataFrame) -> DataFrame:
    """Parse ``file_text`` into one row per track point, with ``file_name`` as ``activity``."""
    return _parse_rows(_explode_point_elements(files))


def parse_indexed_points(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse points like :func:`parse_gpx`, adding ``tot_s``, a 0-based per-file index in time order.

    Each file's points are sorted in the task that reads it, without a shuffle. Only files whose
    ``file_bytes`` exceeds ``large_file_bytes`` are repartitioned for parsing and sorting.
    """
    is_large = col("file_bytes") > large_file_bytes
    parsed = transform(_extract_point_elements(), _parse_element)
    sorted_points = sort_array(
        transform(parsed, lambda point: struct(*_point_values(point)))
    )
    small_file_points = (
        files.where(~is_large)
        .select("file_name", posexplode(sorted_points).alias("tot_s", "point"))
        .select(
            col("file_name").alias("activity"), col("tot_s").cast("long"), "point.*"
        )
    )
    if not files.where(is_large).count():
        return small_file_points
    large_file_points = materialize(
        _parse_rows(_explode_point_elements(files.where(is_large)).hint("rebalance"))
    )
    return small_file_points.unionByName(
        add_row_number(
            large_file_points, ["activity"], large_file_points.columns[1:], "tot_s"
        )
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report the validation status and point counts of the latest upload of each file.

    ``status`` is ``skipped`` (not a GPX name), ``empty``, ``malformed``, ``no_points`` or ``ok``.
    Complete elements in a malformed file are still counted. ``incomplete_points`` counts points
    missing a time or position.
    """
    text = col("file_text")
    error_status = when(
        text.isNull() | text.rlike(r"^\p{IsWhite_Space}*+\z"), "empty"
    ).when(~_is_well_formed(text), "malformed")
    is_incomplete = isnull("point_time") | isnull("lat") | isnull("lon")
    file_stats = (
        get_latest_uploads(uploads)
        .withColumn("fault", error_status)
        .withColumn("element", explode_outer(_extract_point_elements()))
        .withColumns(
            {"point": _parse_element(col("element")), "found": isnotnull("element")}
        )
        .select("file_name", "fault", "found", *_point_values(col("point")))
        .groupBy("file_name", "fault")
        .agg(
            count_if("found").alias("points"),
            count_if(col("found") & is_incomplete).alias("incomplete_points"),
        )
    )
    status = coalesce(
        when(~_is_gpx(), "skipped"),
        "fault",
        when(col("points") == 0, "no_points").otherwise("ok"),
    )
    return (
        uploads.groupBy("file_name")
        .agg(count_distinct("uploaded_at").alias("uploads"))
        .join(file_stats, "file_name", "left")
        .select(
            "file_name",
            "uploads",
            status.alias("status"),
            "points",
            "incomplete_points",
        )
        .fillna(0)
    )


def _is_gpx() -> Column:
    return col("file_name").endswith(GPX_SUFFIX)


def _extract_point_elements() -> Column:
    return array_remove(
        regexp_extract_all("file_text", lit(_POINT_ELEMENT_PATTERN), 1), ""
    )


def _explode_point_elements(files: DataFrame) -> DataFrame:
    return files.select("file_name", explode(_extract_point_elements())).toDF(
        "activity", "element"
    )


def _parse_rows(elements: DataFrame) -> DataFrame:
    parsed = elements.withColumn("point", _parse_element(col("element")))
    return parsed.select("activity", *_point_values(col("point")))


def _parse_element(element: Column) -> Column:
    return from_xml(element, POINT_XML_SCHEMA, {"ignoreNamespace": "true"})


def _point_values(point: Column) -> list[Column]:
    """Return a point's typed columns. Their order defines the sort order of points."""
    sensors = point["extensions"]["TrackPointExtension"]
    return [
        parse_timestamp(point["time"]).alias("point_time"),
        parse_number(point["_lat"]).alias("lat"),
        parse_number(point["_lon"]).alias("lon"),
        parse_number(point["ele"]).alias("ele"),
        sensors["hr"].try_cast("int").alias("hr"),
        sensors["cad"].try_cast("int").alias("cad"),
    ]


@arrow_udf(BooleanType())
def _is_well_formed(documents: pa.Array) -> pa.Array:
    """Check whether each document is well-formed XML.

    This needs a UDF because Spark's XML functions either tolerate malformed input or fail the task.
    """

    def can_parse(document: str | None) -> bool:
        try:
            expat.ParserCreate().Parse(document or "", True)
        except expat.ExpatError:
            return False
        return True

    return pa.array([can_parse(document.as_py()) for document in documents], pa.bool_())
