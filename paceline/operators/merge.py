"""Upsert changes into a stored table and report the action taken for each row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from paceline.scratch import materialize
from paceline.sources.keyed_table import KeyedTable

UpdateCondition = Callable[[Column, Column], Column]
"""Predicate on the new and stored rows, as structs, that is true if the row should be updated."""


def differs(new: Column, stored: Column) -> Column:
    """Return true if any field differs. Null equals only null, and -0.0 equals 0.0."""
    return new != stored


def merge_into(
    table: KeyedTable,
    changes_df: DataFrame,
    update_condition: UpdateCondition = differs,
) -> DataFrame:
    """Insert new keys and update existing rows that satisfy ``update_condition``.

    ``changes_df`` must have one row per key. Only changed rows are written, in a single commit.
    Returns the merged table with ``action`` (``inserted``, ``updated`` or ``kept``) and
    ``previous``, the row before the merge.
    """
    keys = list(table.keys)
    changes_df = materialize(changes_df)
    stored_df = table.lookup(changes_df.select(keys))
    row_struct = struct(*stored_df.columns)
    action = when(isnull("previous"), "inserted").when(
        update_condition(row_struct, col("previous")), "updated"
    )
    upserts_df = materialize(
        changes_df.join(
            stored_df.select(*keys, row_struct.alias("previous")), keys, "left"
        )
        .withColumn("action", action)
        .where(isnotnull("action"))
    )
    if not upserts_df.isEmpty():
        table.upsert(upserts_df)
    merged_df = table.read().join(
        upserts_df.select(*keys, "action", "previous"), keys, "left"
    )
    return merged_df.select(
        *stored_df.columns,
        coalesce("action", lit("kept")).alias("action"),
        when(isnull("action"), row_struct).otherwise(col("previous")).alias("previous"),
    )
