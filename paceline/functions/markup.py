"""Convert HTML to single-line plain text in linear time."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    right,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

from paceline.functions.text import normalize_whitespace

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_RAW_ELEMENT = r"(script|style)(?=[\s/>])"
_TAG_START = "<[a-zA-Z/!?]"
# Every unclosed construct would trigger a scan to the end of the text. To stay linear, the first
# one consumes the remaining input and captures only its opening characters as group 3.
_MARKUP = (
    r"(?is)<(?:!--.*?-->"
    rf"|{_RAW_ELEMENT}{_REST_OF_TAG}(?>.*?</\1(?=[\s/>]))[^>]*+>"
    rf"|(?!!--|{_RAW_ELEMENT})[a-z/!?]{_REST_OF_TAG}"
    r"|[a-z/!?](?<=(..)).*+)"
)
_DECIMAL_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


def with_html_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the plain text of ``html_col``; null yields an empty string.

    Tags, comments, scripts and styles are replaced with spaces. Character references are then
    decoded exactly once, so escaped brackets are preserved as text. Python UDFs receive only the
    references, which Spark has no built-in function for, and rare fragments with unclosed markup.
    """
    stripped = col("_stripped")
    unclosed = col("_unclosed")
    text = coalesce(_extract_malformed_html_text(unclosed), _decode_char_refs(stripped))
    fragment = coalesce(html_col, lit(""))
    return (
        df.withColumn("_stripped", regexp_replace(fragment, _MARKUP, " $3"))
        .withColumn(
            "_unclosed", when(right(stripped, lit(2)).rlike(_TAG_START), col(html_col))
        )
        .withColumn("text", normalize_whitespace(text))
        .drop("_stripped", "_unclosed")
    )


def _decode_char_refs(text: Column) -> Column:
    """Decode character references, sending the UDF only the text from each ``&`` to a space."""

    def first_token(chunk: Column) -> Column:
        return substring_index(chunk, " ", 1)

    chunks = split(concat(lit(" "), text), "&")
    char_refs = transform(
        chunks, lambda chunk, i: when(i > 0, concat(lit("&"), first_token(chunk)))
    )
    suffixes = transform(
        chunks, lambda chunk: substr(chunk, length(first_token(chunk)) + 1)
    )
    parts = zip_with(
        _decode_char_ref_batch(char_refs),
        suffixes,
        lambda decoded, suffix: concat_ws("", decoded, suffix),
    )
    return array_join(parts, "")


@arrow_udf(ArrayType(StringType()))
def _decode_char_ref_batch(references: pa.Array) -> pa.Array:
    dict_encoded = references.values.dictionary_encode()
    decoded = pa.array(
        map(_unescape_html, dict_encoded.dictionary.to_pylist()), references.values.type
    )
    return pa.ListArray.from_arrays(
        references.offsets, decoded.take(dict_encoded.indices)
    )


@arrow_udf(StringType())
def _extract_malformed_html_text(fragments: pa.Array) -> pa.Array:
    texts = (
        markup and _unescape_html(_strip_markup(markup))
        for markup in fragments.to_pylist()
    )
    return pa.array(texts, fragments.type)


def _unescape_html(text: str) -> str:
    """Unescape HTML, truncating decimal references to eight significant digits.

    Eight digits is already out of range, and Python rejects integers with thousands of digits.
    """
    return html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text))


def _strip_markup(markup: str) -> str:
    """Strip markup, treating unclosed comments and scripts as tags and unclosed tags as text."""
    flags = re.IGNORECASE | re.ASCII
    find_tag_end = _build_tag_end_lookup(markup)
    find_comment_end = _build_match_end_lookup(markup, "-->")
    closable_prefix = markup[: markup.rfind(">") + 1]
    closing_tag_lookups = {
        name: _build_match_end_lookup(closable_prefix, rf"(?ia)</{name}(?=[\s/>])")
        for name in ("script", "style")
    }
    text_parts, cursor = [], 0
    for opening in re.finditer(rf"<(?:(!--)|{_RAW_ELEMENT}|[a-z/!?])", markup, flags):
        if opening.start() < cursor:
            continue
        end = (
            opening[1]
            and find_comment_end(opening.end())
            or find_tag_end(opening.end())
        )
        if (
            end
            and opening[2]
            and (closing_pos := closing_tag_lookups[opening[2].lower()](end))
        ):
            end = markup.index(">", closing_pos) + 1
        if end:
            text_parts.append(markup[cursor : opening.start()])
            cursor = end
    return " ".join([*text_parts, markup[cursor:]])


def _build_match_end_lookup(text: str, pattern: str) -> Callable[[int], int | None]:
    """Build a lookup from a position to the end offset of the first match at or after it."""
    spans = [match.span() for match in re.finditer(pattern, text)]
    ends = [*(end for _, end in spans), None]
    return lambda position: ends[bisect_left(spans, (position,))]


def _build_tag_end_lookup(markup: str) -> Callable[[int], int | None]:
    """Build a lookup from a position inside a tag to its end offset, computed right to left."""
    delimiters = list(
        re.finditer(r""">|=(?=(\s*+(?:"[^"]*+"|'[^']*+')))""", markup, re.ASCII)
    )
    starts = [delimiter.start() for delimiter in delimiters]
    ends: list[int | None] = [None] * (len(delimiters) + 1)
    for i in reversed(range(len(delimiters))):
        value_end = delimiters[i].end(1)
        ends[i] = (
            delimiters[i].end()
            if value_end < 0
            else ends[bisect_left(starts, value_end)]
        )
    return lambda position: ends[bisect_left(starts, position)]
