"""Read and write extracted posts: the plain-text corpus and the post statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, split

from paceline.sources import folders

POST_STATS_SCHEMA = (
    "blog_id bigint, post_id bigint, num string, published string, wc int"
)
POST_STATS_COLUMNS = ("blog_id", "post_id", "num", "published", "wc")


def write_corpus(texts: DataFrame, path: str, *, whole_platform: bool = False) -> None:
    """Write the corpus as one tab-separated line per post: blog id, post id and text.

    Output is partitioned by blog, and only the partitions present in ``texts`` are overwritten.
    With ``whole_platform``, all of ``path`` is overwritten with a few large unpartitioned files,
    which scales better to millions of blogs.
    """
    line = concat_ws("\t", "blog_id", "post_id", "text").alias("line")
    lines = texts.select(line) if whole_platform else texts.select(line, "blog_id")
    _overwrite_writer(lines, path, whole_platform).text(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned or unpartitioned corpus into ``post_id``, ``blog_id`` and ``text``."""
    fields = split("value", "\t", 3)
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        fields[1].cast("long").alias("post_id"),
        fields[0].cast("long").alias("blog_id"),
        fields[2].alias("text"),
    )


def write_post_stats(
    stats: DataFrame, path: str, *, whole_platform: bool = False
) -> None:
    """Overwrite the given blogs' statistics. See :func:`write_corpus` for ``whole_platform``."""
    _overwrite_writer(stats.select(*POST_STATS_COLUMNS), path, whole_platform).parquet(
        path
    )


def read_post_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read partitioned or unpartitioned post statistics."""
    return (
        spark.read.schema(POST_STATS_SCHEMA).parquet(path).select(*POST_STATS_COLUMNS)
    )


def _overwrite_writer(
    df: DataFrame, path: str, whole_platform: bool
) -> DataFrameWriter:
    if whole_platform:
        return df.write.mode("overwrite")
    if folders.list_paths(df.sparkSession, path, "part-*") is not None:
        raise ValueError(
            f"{path} was written for a whole platform, and can only be replaced whole"
        )
    writer = (
        df.hint("rebalance", "blog_id").write.mode("overwrite").partitionBy("blog_id")
    )
    return writer.option("partitionOverwriteMode", "dynamic")
