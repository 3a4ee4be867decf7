"""Whitespace normalization, tokenization and term extraction for plain text.

Repeated groups use possessive quantifiers, so long inputs cannot overflow the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    collate,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    trim,
)

from paceline.functions.numbers import as_column

# Unicode whitespace, excluding the ASCII space.
_OTHER_WHITESPACE = (
    r"\t-\r\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_WHITESPACE = f"[ {_OTHER_WHITESPACE}]"

WORD_CHARACTER = r"[\p{L}\p{N}_]"
_TOKEN = (
    r"[A-Za-z]+ "  # Fast path for the most common case of the next alternative.
    rf"|{WORD_CHARACTER}+(?:[-.]{WORD_CHARACTER}+|,\p{{N}}+)*+"
    rf"|'(?i:s|t|m|d|ll|re|ve)(?!{WORD_CHARACTER})"
    rf"|\.\.\.|--|[^ {_OTHER_WHITESPACE}]"
)

_TERM_END = r"(?![\p{L}\p{N}_'])"
_NUMBER_OR_TERM = (
    rf"\p{{Nd}}+(?:'[sS])?{_TERM_END}"
    rf"|({WORD_CHARACTER}+(?:'(?![sS]{_TERM_END}){WORD_CHARACTER}*)*+)(?:'[sS])? ?"
)


def word_count(text: Column | str) -> Column:
    """Count tokens: words, numbers, clitics such as ``'s`` and punctuation marks."""
    return regexp_count(text, lit(_TOKEN))


def extract_terms(text: Column | str) -> Column:
    """Extract words in order, keeping inner apostrophes and dropping trailing ``'s`` and numbers."""
    return array_remove(regexp_extract_all(text, lit(_NUMBER_OR_TERM), 1), "")


def lower(text: Column | str) -> Column:
    """Lowercase using the Unicode collation so the result does not depend on the JVM locale."""
    return collate(F.lower(collate(as_column(text), "UNICODE")), "UTF8_BINARY")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"^{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace into a single space and trim both ends."""
    # The first two checks are optimizations: they skip printable ASCII and a single space before it.
    whitespace_pattern = (
        r"[^!-~](?!(?<= )[!-~])(?<=\p{IsWhite_Space})\p{IsWhite_Space}*+"
    )
    return trim(regexp_replace(text, whitespace_pattern, " "))
