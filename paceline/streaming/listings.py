"""Incrementally maintain weekly post counts from polled blog listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, inline, struct
from pyspark.sql.streaming import StreamingQuery

from paceline.functions.times import parse_rfc3339, utc_date, week_end
from paceline.operators.skew import KeySet
from paceline.scratch import materialize
from paceline.sources.blog_api import parse_post_listings
from paceline.sources.keyed_table import KeyedTable
from paceline.streaming.base import StreamingJob

_POST_SCHEMA = (
    "self_link string, blog_id bigint, week_end date, published timestamp_ltz"
)
_COUNT_SCHEMA = (
    "blog_id bigint, week_end date, posts bigint, last_published timestamp_ltz"
)
_WEEK_KEYS = ["blog_id", "week_end"]


class WeeklyPostCounter(StreamingJob):
    """Streaming job that counts posts per blog and week from ``post_listings``.

    The aggregation state holds the latest version of each post and every week its versions fell in.
    An update can move a post to another week, so each micro-batch recounts all of those weeks
    without reading any others.
    """

    def start(self, listings: DataFrame) -> StreamingQuery:
        """Start or resume the stream."""
        version = struct("recency", *_WEEK_KEYS, "published")
        latest_posts = (
            parse_post_listings(listings)
            .withColumn("published", parse_rfc3339("published"))
            .withColumn("week_end", week_end(utc_date("published")))
            .groupBy("self_link")
            .agg(
                F.max(version).alias("newest"),
                collect_set(struct(*_WEEK_KEYS)).alias("weeks"),
            )
            .select("self_link", "weeks", "newest.*")
        )
        return self._for_each_batch(latest_posts, self._apply)

    def read(self) -> DataFrame:
        """Return the counts for weeks with at least one post."""
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return self._table("counts", _COUNT_SCHEMA, _WEEK_KEYS)

    def _apply(self, updates: DataFrame, batch_label: str) -> None:
        posts_table = self._table(
            "posts", _POST_SCHEMA, [*_WEEK_KEYS, "self_link"], bucket_by=_WEEK_KEYS
        )
        updates = materialize(updates)
        post_keys = updates.select("self_link", inline("weeks")).dropna()
        posts_table.replace(post_keys, updates.dropna(subset=_WEEK_KEYS), batch_label)
        affected_weeks = KeySet.of(post_keys.select(*_WEEK_KEYS))
        counts = (
            posts_table.read(among=affected_weeks)
            .groupBy(*_WEEK_KEYS)
            .agg(count("*").alias("posts"), F.max("published").alias("last_published"))
        )
        self._counts.replace(affected_weeks.keys, counts, batch_label)
