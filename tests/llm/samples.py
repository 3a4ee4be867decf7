"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paceline.sources.tables import table_path
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    _at _fields _key _order _runs _share _start anchor cell copies data draws epoch id ids kept key
    length license licenses line n_tokens n_words node offset partition prefix_tokens rank removed
    row Score shard size start taken target words with.dot""".split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long passage with the text for any other seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprt" for vowel in "aeiouä"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, and a duplicate row and ID."""
    duplicate_row = (first_id, make_random_text(-1001, 90), "xx", "a")
    return [
        duplicate_row,
        duplicate_row,
        (first_id, make_random_text(-1002, 90), None, "a"),
        (None, make_random_text(-1003, 90), "xx", None),
        (first_id + 1, None, "xx", "b"),
        (first_id + 2, "", "xx", "b"),
        (first_id + 3, " \t\r\n\v\f", None, None),
        (first_id + 4, make_random_text(-1004, 60_000), "xx", "b"),
    ]


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add a column of the wrong type for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return documents.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def load_sample_rows(tables_dir: str, name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(table_path(tables_dir, name)).to_pylist()
