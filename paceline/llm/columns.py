"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    row_number,
    split,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Return the matches of :data:`WORD_PATTERN`, using a much faster single-character split."""
    return array_remove(split(replace_ascii_whitespace(text), " "), "")


def replace_ascii_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return regexp_replace(text, r"[\x09-\x0D]", " ")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, used only for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same id."""
    # Keep this field nullable like stored fields, or a join would cast the key and shuffle again.
    text_hash = when(col("text") != "", xxhash64("text"))
    return F.struct(col("doc_id"), text_hash.alias("text_hash"))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep any one row per key. Spark prunes duplicates before the shuffle, which a join can reuse."""
    row_number_col = unique_column_name(df, "_place")
    numbered = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.where(col(row_number_col) == 1).drop(row_number_col)


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression wherever it appears inside an array function's lambda.
    """
    return transform(array(value), lambda x: fn(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_passthrough_columns(documents: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, preserving the other columns in a ``row`` struct."""
    row = F.struct("*").withField("text", lit(""))
    return documents.select("text", *required_cols, row.alias("row"))


def restore_passthrough_columns(df: DataFrame, text: Column) -> DataFrame:
    """Restore exactly the input columns of :func:`pack_passthrough_columns`, with a new ``text``."""
    return df.select(col("row").withField("text", text).alias("row")).select("row.*")


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    return df.withColumns(fields).drop(temp_col)
