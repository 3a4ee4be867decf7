"""Parse and validate logged API responses with ``http_status`` and JSON ``payload`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline_outer,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    when,
)

RATE_LIMITED = "rate_limited"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_valid_responses(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Keep HTTP 200 responses with well-formed JSON, parsed into ``body`` as ``body_schema``."""
    parsed_df = _parse(responses_df.where(col("http_status") == 200), body_schema)
    return parsed_df.where("complete").drop("complete", "payload")


def filter_rejected_responses(responses_df: DataFrame) -> DataFrame:
    """Return the invalid responses, each with its rejection ``reason``."""
    return with_rejection_reason(responses_df).where(isnotnull("reason"))


def with_rejection_reason(responses_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid responses."""
    status = col("http_status")
    reason = (
        when(status.isNull(), "timeout")
        .when(status == 429, RATE_LIMITED)
        .when(status != 200, "http_error")
        .when(isnull("complete"), "malformed")
    )
    classified_df = _parse(responses_df, "struct<id: string>").withColumn(
        "reason", reason
    )
    return classified_df.drop("body", "complete")


def _parse(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Add ``body`` and ``complete``, which is true for exactly one JSON value and otherwise null.

    On its own, ``from_json`` returns partial results for a truncated payload and ignores trailing
    text. With the payload wrapped in an envelope, the last field is only parsed if the payload is
    complete. Trailing text can be valid in the envelope or in a one-element array, but never both.
    Expanding the result with a generator stops downstream filters from reparsing the payload.
    """
    payload = col("payload")
    is_single_value = json_array_length(concat(lit("["), payload, lit("]"))) == 1
    envelope = concat(lit('{"body":'), payload, lit(',"complete":true}'))
    schema = f"body {body_schema}, complete boolean"
    parsed = from_json(when(is_single_value, envelope), schema, _STRICT_JSON_OPTIONS)
    return responses_df.select("*", inline_outer(array(parsed)))
