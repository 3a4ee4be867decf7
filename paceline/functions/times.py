"""Timestamp parsing and reporting calendar helpers."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    next_day,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from paceline.functions.numbers import as_column

MICROS_PER_SECOND = 1_000_000

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?"
_ISO_LOCAL = rf"{_DATE}[T ]{_TIME}"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_RFC3339 = rf"^({_DATE})[Tt]({_TIME})(?:[Zz]|[+-]{_HOUR_MINUTE})\z"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = when(text.rlike(rf"^{_ISO_LOCAL}{_ISO_OFFSET}\z"), text).when(
        text.rlike(rf"^{_ISO_LOCAL}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp_ltz")


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp as local time, ignoring any offset. Return null if invalid."""
    return regexp_extract(text, rf"^({_ISO_LOCAL}){_ISO_OFFSET}?\z", 1).try_cast(
        "timestamp_ntz"
    )


def parse_rfc3339(text: Column | str) -> Column:
    """Parse a strict RFC 3339 timestamp with microsecond precision. Return null if invalid.

    The offset is applied manually because the standard allows larger offsets than Spark does.
    """
    text = as_column(text)
    local_as_utc = when(text.rlike(_RFC3339), regexp_replace(text, _RFC3339, "$1T$2Z"))
    offset = regexp_substr(text, lit(rf"[+-]{_HOUR_MINUTE}\z"))
    offset_interval = coalesce(offset, lit("00:00")).cast("interval hour to minute")
    return timestamp_micros(
        unix_micros(local_as_utc.try_cast("timestamp_ltz"))
        - offset_interval.cast("long") * 60 * MICROS_PER_SECOND
    )


def is_calendar_date(text: Column) -> Column:
    """Return whether the text is a valid ``YYYY-MM-DD`` date. The result is never null."""
    return when(text.rlike(rf"^(?!0000){_DATE}\z"), text).try_cast("date").isNotNull()


def utc_midnight(date_str: str) -> Column:
    """Return midnight UTC on a ``YYYY-MM-DD`` date. Raise ``ValueError`` for invalid input."""
    if not re.fullmatch(_DATE, date_str):
        raise ValueError(f"expected a date as YYYY-MM-DD, not {date_str!r}")
    return lit(datetime.datetime.fromisoformat(date_str).replace(tzinfo=datetime.UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def week_end(date: Column) -> Column:
    """Return the Monday that ends the Tuesday-to-Monday week containing ``date``."""
    return next_day(date_sub(date, 1), "Mon")


def to_seconds(micros: Column | str) -> Column:
    """Convert microseconds to seconds."""
    return as_column(micros) / MICROS_PER_SECOND
