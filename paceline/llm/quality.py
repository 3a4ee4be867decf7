"""Quality rules that filter individual lines, then flag documents by how much text remains.

All rules are row-level column expressions, so they need no shuffle and no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from paceline.llm.columns import (
    evaluate_once,
    text_or_empty,
    expand_struct,
    replace_ascii_whitespace,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

_POSITION_MODULUS = 2**31
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
_NOISE = r"[#*$%&<>~^=!?]{2,}+"
_MENU_SEPARATOR = r"[|»›·•>](?<=\s.)(?!\S)"
# Link and button labels that appear on a line of their own.
_NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases from site-wide boilerplate notices.
_NOTICE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_noise_per_word: float = 0.2
    max_words_per_menu_item: int = 4
    max_notice_words: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail the quality rules, and flag which documents to keep.

    Adds these columns:

    * ``clean_text``: the deduplicated, non-blank lines that pass :func:`line_failure_reason`;
    * ``lost_share``: the fraction of ``word_chars`` removed by cleaning, 0 if there are none;
    * the metrics of the original text, from :func:`text_metrics`;
    * ``base_failed``: the text has too few words, or too many words in repeated trigrams;
    * ``kept``: ``base_failed`` is false and ``lost_share`` is at most ``max_lost_share``.

    A value equal to a threshold passes. An empty text has all-zero metrics and is not kept.
    """
    text = text_or_empty()
    lines = array_distinct(_non_blank_lines(text))
    valid_lines = F.filter(
        lines, lambda line: line_failure_reason(line, rules).isNull()
    )
    with_metrics = expand_struct(documents, text_metrics(text))
    cleaned = with_metrics.withColumn("clean_text", array_join(valid_lines, "\n"))

    n_words = col("n_words")
    word_chars = col("word_chars")
    lost_share = (word_chars - _count_word_chars(col("clean_text"))) / greatest(
        word_chars, lit(1)
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return cleaned.withColumns(
        {
            "lost_share": lost_share,
            "base_failed": (n_words < rules.min_words) | is_repetitive,
        }
    ).withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
    )


def line_failure_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule that a line fails, or null if it passes all of them.

    * ``navigation``: short menu items between separators, or a standalone link label;
    * ``punctuation``: no sentence terminator, or too many runs such as ``!!`` or ``###`` per word;
    * ``boilerplate``: a short notice about cookies, terms of use or similar.
    """
    # Counting words is expensive, so each rule checks it last and most lines short-circuit first.
    n_words = size(split_words(line))
    is_menu = evaluate_once(
        regexp_count(line, lit(_MENU_SEPARATOR)),
        lambda n: (n >= 2) & (n_words - n <= rules.max_words_per_menu_item * (n + 1)),
    )
    is_label = line.rlike(rf"^\W*+(?i:{'|'.join(_NAVIGATION_LABELS)})\W*+$")
    has_sentence = line.endswith(".") | line.rlike(_SENTENCE_END)
    is_noisy = evaluate_once(
        regexp_count(line, lit(_NOISE)),
        lambda n: (n > 0) & (n > rules.max_noise_per_word * n_words),
    )
    has_notice = evaluate_once(
        lower(line), lambda lowered: reduce(or_, map(lowered.contains, _NOTICE_PHRASES))
    )
    return (
        when(is_menu | is_label, "navigation")
        .when(~has_sentence | is_noisy, "punctuation")
        .when(has_notice & (n_words <= rules.max_notice_words), "boilerplate")
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of word, symbol and repetition counts.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the matches of
    :data:`SYMBOL_PATTERN`, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by word trigrams that occur more than once.
    """
    n_dup_lines = evaluate_once(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": when(
                size(words) > 3, _repeated_word_count(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(split_words(text), compute_metrics)


def _repeated_word_count(words: Column) -> Column:
    """Count words in repeated trigrams, sorting position-tagged trigrams to group duplicates."""
    tagged_trigrams = transform(
        _duplicate_hash_positions(words),
        lambda pos: concat_ws(
            " ", words[pos], words[pos + 1], words[pos + 2], pos.cast("string")
        ),
    )

    def find_duplicate_positions(entries: Column) -> Column:
        equal_to_next = evaluate_once(
            transform(entries, lambda entry: substring_index(entry, " ", 3)),
            lambda trigrams: F.filter(
                sequence(lit(0), size(trigrams)),
                lambda i: get(trigrams, i) == get(trigrams, i + 1),
            ),
        )
        duplicate_indices = _expand_positions(equal_to_next, 1)
        return transform(
            duplicate_indices,
            lambda i: substring_index(entries[i], " ", -1).cast("int"),
        )

    return size(
        _expand_positions(
            evaluate_once(sort_array(tagged_trigrams), find_duplicate_positions), 2
        )
    )


def _duplicate_hash_positions(words: Column) -> Column:
    """Return candidate duplicate trigram positions, found by sorting packed (hash, position) keys."""
    trigrams = arrays_zip(
        *(F.slice(words, start, size(words) - 2) for start in (1, 2, 3))
    )
    packed_keys = transform(
        trigrams, lambda trigram, pos: F.hash(trigram) * lit(_POSITION_MODULUS) + pos
    )

    def find_candidate_pairs(sorted_keys: Column) -> Column:
        next_keys = F.slice(sorted_keys, 2, size(sorted_keys))
        return zip_with(
            sorted_keys,
            next_keys,
            lambda a, b: when(b - a < _POSITION_MODULUS, array(a, b)),
        )

    pairs = array_compact(evaluate_once(sort_array(packed_keys), find_candidate_pairs))
    positions = transform(
        flatten(pairs), lambda key: pmod(key, _POSITION_MODULUS).cast("int")
    )
    return array_distinct(positions)


def _expand_positions(positions: Column, count: int) -> Column:
    ranges = transform(
        positions, lambda pos: array(*(pos + step for step in range(count + 1)))
    )
    return array_distinct(flatten(ranges))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != "")


def _count_word_chars(text: Column) -> Column:
    return length(replace(replace_ascii_whitespace(text), lit(" ")))
