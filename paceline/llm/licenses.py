"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the
IDs of known licence sentences, and ordered rules are matched against the resulting ID sequence.
The scan uses only row-level column expressions, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from paceline.llm.columns import evaluate_once, text_or_empty, expand_struct
from paceline.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN = "LicenseRef-Unknown"

# Notices are often wrapped, so a single newline does not end a sentence. Nor does the dot in "v. 2".
_SENTENCE_BREAK = r"[.!?\n](?:(?<=\n)\r?\n|(?<!\n| v\.)\s)"
_NORMALIZATION_RULES = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"(?:\b|(?<=gpl))v\.? ?(?=\d)", " version "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\d.]+", " "),
)
_DENIED_LICENSE = r"<denial>(?:<grant>)?(?:<[A-Z][^>]*>)?"
_UNMATCHED_GRANT = r"<(?:\w+-)?grant>"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license`` columns.

    ``license_sentences`` holds the IDs of the matched sentences, in order of appearance.
    ``licenses`` holds the distinct SPDX identifiers detected, in the same order, and ``license``
    is the first of them. Negated licences ("not licensed under") are ignored.
    If no rule matches, the result falls back to :data:`UNKNOWN` for a licence grant, then to
    :data:`RIGHTS_RESERVED` for "all rights reserved". Texts with no matched sentences, including
    empty texts, get two empty arrays and a null ``license``.
    """
    empty_array = array().cast("array<string>")

    def build_result(sentence_ids: Column) -> Column:
        licenses = when(size(sentence_ids) > 0, _match_rules(sentence_ids)).otherwise(
            empty_array
        )
        return struct(
            sentence_ids.alias("license_sentences"), licenses.alias("licenses")
        )

    sentence_ids = evaluate_once(
        lower(text_or_empty()),
        lambda text: when(_has_keyword(text), _extract_sentence_ids(text)).otherwise(
            empty_array
        ),
    )
    scanned_df = expand_struct(documents, evaluate_once(sentence_ids, build_result))
    return scanned_df.withColumn("license", get("licenses", 0))


def _has_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in KEYWORDS))


def _extract_sentence_ids(text: Column) -> Column:
    candidates = F.filter(split(text, _SENTENCE_BREAK), _has_keyword)
    return flatten(
        transform(
            candidates,
            lambda sentence: evaluate_once(
                _normalise(sentence), _match_sentence_patterns
            ),
        )
    )


def _normalise(sentence: Column) -> Column:
    padded = concat(lit(" "), sentence, lit(" "))
    return reduce(
        lambda text, rule: regexp_replace(text, *rule), _NORMALIZATION_RULES, padded
    )


def _match_sentence_patterns(sentence: Column) -> Column:
    """Return the IDs of all patterns that match the sentence, ordered by match position.

    Several patterns can match because headings and lists often have no full stops.
    """
    positions = array(
        *(
            regexp_instr(sentence, lit(f" (?:{pattern}) "))
            for pattern in SENTENCE_PATTERNS.values()
        )
    )
    sentence_ids = lit(list(SENTENCE_PATTERNS))
    matches = F.filter(
        transform(
            positions,
            lambda position, i: struct(position.alias("place"), i.alias("index")),
        ),
        lambda match: match["place"] > 0,
    )
    return transform(sort_array(matches), lambda match: sentence_ids[match["index"]])


def _match_rules(sentence_ids: Column) -> Column:
    """Detect licences by encoding the IDs as ``<a><b>`` and replacing matches with ``[licence]``."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rules = lit(
        [
            [_rule_pattern(rule_spec), f"[{license_id}]"]
            for license_id, rule_spec in RULES
        ]
    )

    def extract_licenses(rewritten: Column) -> Column:
        license_ids = array_distinct(
            regexp_extract_all(rewritten, lit(r"\[([^\]]+)\]"))
        )
        return (
            when(rewritten.contains("["), license_ids)
            .when(rewritten.rlike(_UNMATCHED_GRANT), lit([UNKNOWN]))
            .when(rewritten.contains("<rights-reserved>"), lit([RIGHTS_RESERVED]))
            .otherwise(license_ids)
        )

    return aggregate(
        rules,
        regexp_replace(sequence, _DENIED_LICENSE, ""),
        lambda acc, rule: regexp_replace(acc, rule[0], rule[1]),
        extract_licenses,
    )


def _rule_pattern(rule_spec: str) -> str:
    return "".join(
        f"(?:<{re.escape(token.removesuffix('?'))}>){'?' * token.endswith('?')}"
        for token in rule_spec.split()
    )
