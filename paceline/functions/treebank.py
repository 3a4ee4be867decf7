"""English sentence splitting and Penn Treebank tokenization.

The Treebank conventions split off punctuation and contraction suffixes. A period is a separate
token only at the end of a sentence, so sentences are split first, using the heuristics of Kiss and
Strunk (2006): a period ends a sentence unless it follows an abbreviation, initial or ordinal number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
)

from paceline.functions.text import WORD_CHARACTER

# Common English abbreviations, without the trailing period.
ABBREVIATIONS = tuple("""
    mr mrs ms dr prof sr jr st gen col lt maj sen rep inc ltd co corp bros ave ft vs
    jan feb aug sep sept oct nov dec a.m p.m u.s u.s.a u.k u.n ph.d
    """.split())

# Words that start a new sentence when capitalized, even after an abbreviation.
SENTENCE_STARTERS = tuple("""
    According Although Among Both But Despite Even He However I If In Indeed Instead It Many
    Meanwhile Moreover Most Nevertheless Nonetheless Nor Separately Similarly Since So Some The
    There These They This Though Thus Under When While Yet
    """.split())

# Single words that the Treebank splits into two tokens.
CONTRACTIONS = (
    ("can", "not"),
    ("d", "'ye"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("more", "'n"),
    ("wan", "na"),
    ("'t", "is"),
    ("'t", "was"),
)

_CLOSING_PUNCTUATION = r"""[\])}>"'»”’]*+"""
_STANDALONE_PUNCTUATION = (
    r"""\.{2,}+|--|''|`++|[;@#$%&?!*()\[\]{}<>"«»“”‘’„]|[:,](?!\d)"""
)
_CLITIC = r"(?<=[^' ])(?:'[sSmMdD]|'ll|'LL|'re|'RE|'ve|'VE|n't|N'T)(?='?(?:\s|\z))"
_LONE_QUOTE = (
    r"(?<=[^' ])'(?=\s|\z)"
    rf"|'(?![mtsdnMTSDN])(?={WORD_CHARACTER}(?!{WORD_CHARACTER}))"
)


def split_sentences(
    text: Column | str, abbreviations: Sequence[str] = ABBREVIATIONS
) -> Column:
    """Split whitespace-normalized text into one sentence per line.

    A single letter is treated as an initial unless the next word is a capitalized stop word or
    sentence starter.
    """
    capitalized_stopwords = [
        word.capitalize() for word in StopWordsRemover.loadDefaultStopWords("english")
    ]
    abbreviation_pattern = "|".join(map(re.escape, abbreviations)) or "(?!)"
    non_terminal_period = (
        r"(?<![\p{L}\p{N}_.'])(?=[\p{L}\d,-]{1,20}+\.)"
        rf"((?i:{abbreviation_pattern})\.(?= {_negative_lookahead(SENTENCE_STARTERS)})"
        rf"|\p{{L}}\.(?= {_negative_lookahead([*SENTENCE_STARTERS, *capitalized_stopwords])}\p{{L}})"
        r"|\d(?:[\d,-]|\.(?=\d))*+\.(?= \p{Ll})) "
    )
    # Mask the space after each non-terminal period with a tab so the next pattern skips it.
    masked = regexp_replace(text, non_terminal_period, "$1\t")
    sentences = regexp_replace(
        masked, rf"((?:(?<!\.)\.|[?!]){_CLOSING_PUNCTUATION}) ", "$1\n"
    )
    return replace(sentences, lit("\t"), lit(" "))


def tokenize_treebank(sentences: Column | str) -> Column:
    """Tokenize text that has one sentence per line."""
    terminal_period = rf"(?<!\.)\.(?={_CLOSING_PUNCTUATION}(?:\n|\z))"
    punctuation_padded = regexp_replace(
        sentences, f"{_STANDALONE_PUNCTUATION}|{terminal_period}", " $0 "
    )
    contraction_prefixes = "|".join(
        f"{prefix}(?={suffix}(?!{WORD_CHARACTER}))" for prefix, suffix in CONTRACTIONS
    )
    contraction_pattern = f"(?<!{WORD_CHARACTER})(?i:{contraction_prefixes})"
    delimited = regexp_replace(
        punctuation_padded, f"{_CLITIC}|{_LONE_QUOTE}|{contraction_pattern}", " $0 "
    )
    return regexp_extract_all(delimited, lit(r"[^ \n]++"), 0)


def treebank_word_count(text: Column | str) -> Column:
    """Count the Treebank tokens in whitespace-normalized text."""
    return array_size(tokenize_treebank(split_sentences(text)))


def _negative_lookahead(words: Sequence[str]) -> str:
    """Build a negative lookahead for ``words``. Initials such as ``I.`` do not count as words."""
    return rf"(?!(?!\p{{L}}\.)(?:{'|'.join(words)})(?!\p{{L}}))"
