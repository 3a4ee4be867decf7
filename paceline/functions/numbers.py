"""Numeric column helpers.

A failed ``try_cast`` throws internally, which is slow, so strings are validated by regex first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, isnan, lit, regexp_extract, when

_DECIMAL_NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` given either a column or a column name."""
    return col(value) if isinstance(value, str) else value


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero. Exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return when(~isnan(value), as_column(value))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for other input such as ``NaN`` or ``12f``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_id(name: Column | str, prefix: str = "", suffix: str = "") -> Column:
    """Parse the 64-bit id between ``prefix`` and ``suffix``, or return null if there is no match.

    The id must be in canonical form: ``007`` and ``+7`` are rejected.
    """
    pattern = rf"^{re.escape(prefix)}(0|-?[1-9]\d*){re.escape(suffix)}\z"
    digits = when(as_column(name).rlike(pattern), regexp_extract(name, pattern, 1))
    return digits.try_cast("long")
