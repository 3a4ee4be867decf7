"""Parse post headers from logged blog API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, struct, weekofyear

from paceline.functions.times import parse_rfc3339, utc_date
from paceline.operators.ranking import get_latest_records
from paceline.sources.responses import parse_valid_responses

LISTING_SCHEMA = (
    "struct<items: array<struct<selfLink: string, title: string, published: string>>>"
)


def parse_post_listings(listings: DataFrame) -> DataFrame:
    """Explode valid listing responses to one row per occurrence of a post.

    ``recency`` is the ordering key for deduplication. It is highest for the post's first
    occurrence in its latest response.
    """
    recency = struct("fetched_at", "listing_id", (-col("position")).alias("earliness"))
    return (
        parse_valid_responses(listings, LISTING_SCHEMA)
        .select("*", posexplode("body.items").alias("position", "item"))
        .select(
            col("item.selfLink").alias("self_link"),
            "blog_id",
            "item.title",
            "item.published",
            recency.alias("recency"),
        )
        .where(isnotnull("self_link"))
    )


def get_post_headers(listings: DataFrame) -> DataFrame:
    """Return the latest header per link, with its publication timestamp and ISO week in UTC."""
    return (
        get_latest_records(parse_post_listings(listings), "self_link", "recency")
        .drop("recency")
        .withColumn("published_utc", parse_rfc3339("published"))
        .withColumn("iso_week", weekofyear(utc_date("published_utc")))
    )
