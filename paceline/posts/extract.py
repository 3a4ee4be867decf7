"""Extract plain text and statistics from post headers and HTML bodies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc_nulls_last,
    lit,
    regexp_count,
    substring,
)

from paceline.functions import treebank
from paceline.functions.markup import with_html_text
from paceline.functions.text import word_count
from paceline.operators.groups import add_row_number
from paceline.operators.ranking import get_latest_records, top_per_group
from paceline.scratch import materialize
from paceline.sources.blog_store import POST_STATS_COLUMNS

# Number of digits in the post number that prefixes each title.
POST_NUMBER_LENGTH = 3


def get_latest_bodies(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches, keeping the latest for each post."""
    return get_latest_records(fetches, "post_id", "fetched_at")


def extract_post_texts(bodies: DataFrame) -> DataFrame:
    """Extract plain text from HTML bodies. Expects one row per post."""
    return with_html_text(bodies).select("post_id", "blog_id", "text")


def extract_posts(
    headers: DataFrame,
    bodies: DataFrame,
    count_words: Callable[[str], Column] = word_count,
) -> DataFrame:
    """Join bodies to their headers and return the post statistics columns plus ``text``.

    The HTML is parsed before the join, so that only the columns a caller needs are shuffled.
    """
    post_number = substring("title", 1, POST_NUMBER_LENGTH).alias("num")
    # Headers arrive partitioned by link; rebalance them so Spark can split a skewed join key.
    rebalanced_headers = headers.select("self_link", post_number, "published").hint(
        "rebalance"
    )
    parsed_bodies = with_html_text(bodies).withColumn("wc", count_words("text"))
    return parsed_bodies.join(rebalanced_headers, "self_link").select(
        *POST_STATS_COLUMNS, "text"
    )


def word_counts(texts: DataFrame) -> DataFrame:
    """Count each post's tokens, including punctuation."""
    return texts.select("post_id", "blog_id", word_count("text").alias("wc"))


def treebank_counts(
    texts: DataFrame, abbreviations: Sequence[str] = treebank.ABBREVIATIONS
) -> DataFrame:
    """Count each post's sentences and Treebank tokens."""
    return texts.withColumn(
        "lines", treebank.split_sentences("text", abbreviations)
    ).select(
        "post_id",
        "blog_id",
        regexp_count("lines", lit(r"[^\n]++")).alias("sentences"),
        array_size(treebank.tokenize_treebank("lines")).alias("wc"),
    )


def get_latest_posts(headers: DataFrame, limit: int | None = 100) -> DataFrame:
    """Rank each blog's ``limit`` latest posts, or all if ``None``. Null timestamps sort last."""
    order_by = [desc_nulls_last("published_utc"), "self_link"]
    if limit is None:
        ranked = add_row_number(materialize(headers), ["blog_id"], order_by, "i")
        ranked = ranked.withColumn("rank", col("i") + 1)
    else:
        ranked = top_per_group(headers, ["blog_id"], order_by, limit)
    return ranked.select("blog_id", "rank", "self_link", "title", "published_utc")
