"""Per-blog term counts, updated incrementally as posts are added or edited."""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, octet_length, zeroifnull

from paceline.functions.markup import with_html_text
from paceline.jobs.outputs import save
from paceline.posts.extract import get_latest_bodies
from paceline.posts.terms import lowercase_counts
from paceline.scratch import materialize, new_scratch_path
from paceline.session import cap_size_settings, session_settings
from paceline.sources.keyed_table import DEFAULT_BUCKETS, Commit, KeyedTable

_POST_SCHEMA = "post_id bigint, blog_id bigint, fetched_at timestamp_ltz, text string"
_COUNT_SCHEMA = "blog_id bigint, term string, n bigint"
_COUNT_KEYS = ["blog_id", "term"]

TARGET_TASK_BYTES = 8 * 2**20
"""Target input size per task. Compressed terms expand about tenfold in a hash table or a sort."""

_COUNT_ROW_BYTES = 32
_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class TermCounts:
    """Maintain two tables under ``root``: the counted version of each post, and the term counts.

    Posts are committed first. Every unprocessed post commit is then applied to the counts, so the
    next refresh recovers from a failure between the two writes. ``stopwords`` must not change for
    the lifetime of the tables. A refresh reads only the ``buckets`` that contain its posts and
    their blogs. The number of tasks scales with the size of the refresh, and each task reads about
    ``task_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stopwords: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
        task_bytes: int = TARGET_TASK_BYTES,
    ) -> None:
        open_table = partial(KeyedTable, spark, buckets=buckets)
        self.posts = open_table(
            f"{root}/posts", _POST_SCHEMA, ["post_id"], bucket_by=["post_id"]
        )
        self.counts = open_table(
            f"{root}/counts", _COUNT_SCHEMA, _COUNT_KEYS, bucket_by=["blog_id"]
        )
        self.spark = spark
        self.stopwords = stopwords
        self.task_bytes = task_bytes

    def refresh(self, fetches: DataFrame) -> DataFrame:
        """Upsert new or more recently fetched posts and return the updated term counts."""
        existing_posts = self.posts.lookup(fetches.select("post_id"))
        last_counted = existing_posts.select(
            "post_id", col("fetched_at").alias("counted_at")
        )
        bodies = (
            get_latest_bodies(fetches)
            .join(last_counted, "post_id", "left")
            .where(isnull("counted_at") | (col("fetched_at") > col("counted_at")))
        )
        texts = with_html_text(bodies)
        updates = materialize(texts.select("post_id", "blog_id", "fetched_at", "text"))
        if not updates.isEmpty():
            self.posts.upsert(updates)
        processed_labels = self.counts.labels()
        for commit in self.posts.commits():
            if commit.is_partial and commit.label not in processed_labels:
                text_bytes = (
                    self.posts.written_by(commit)
                    .agg(F.sum(octet_length("text")))
                    .first()[0]
                )
                with self._small_tasks(text_bytes or 0):
                    self._count(commit)
        return self.counts.read()

    def side_by_side(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Join two :meth:`refresh` results as ``n_before`` and ``n``, with 0 for missing terms."""
        num_rows = sum(
            self.counts.written_by(commit).count() for commit in self.counts.commits()
        )
        joined = (
            before.withColumnRenamed("n", "n_before")
            .join(after, _COUNT_KEYS, "full")
            .fillna(0)
        )
        with self._small_tasks(2 * num_rows * _COUNT_ROW_BYTES):
            return save(joined, new_scratch_path(self.spark, "compared-counts"))

    def _small_tasks(self, input_bytes: int) -> AbstractContextManager[None]:
        """Return a context that partitions ``input_bytes`` by task size rather than core count."""
        conf = self.spark.conf
        default_partitions = int(
            conf.get(_INITIAL_PARTITIONS_CONF, None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        size_limits = cap_size_settings(self.spark, self.task_bytes, *_TASK_SIZE_CONFS)
        num_partitions = max(default_partitions, input_bytes // self.task_bytes + 1)
        return session_settings(
            self.spark, {**size_limits, _INITIAL_PARTITIONS_CONF: num_partitions}
        )

    def _count(self, commit: Commit) -> None:
        added = self.posts.written_by(commit)
        replaced = self.posts.lookup(added.select("post_id"), commit.version - 1)
        retractions = replaced.withColumn("sign", lit(-1))
        texts = added.withColumn("sign", lit(1)).unionByName(retractions)
        deltas = lowercase_counts(
            texts, self.stopwords, ["blog_id"], weight=col("sign")
        )
        updated = materialize(
            deltas.where(col("n") != 0)
            .withColumnRenamed("n", "shift")
            .join(self.counts.lookup(texts.select("blog_id")), _COUNT_KEYS, "left")
            .select(*_COUNT_KEYS, (zeroifnull("n") + col("shift")).alias("n"))
        )
        self.counts.replace(updated, updated.where(col("n") > 0), commit.label)
