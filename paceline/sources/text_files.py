"""Read and write folders with one record per file: tracks, ride summaries and stop-word lists."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    substring_index,
    url_decode,
)

from paceline.scratch import new_scratch_path
from paceline.session import ARROW_BATCH_BYTES_KEY, cap_size_settings, session_settings
from paceline.sources import folders

# Spark's readers skip file names that start with "_" or ".", and fail on names with a colon.
_UNSUPPORTED_NAME_GLOB = "{{_*{0},.*{0},*:*{0},{0}}}"
_UNSUPPORTED_NAME_PATTERN = "^[_.]|:"
_BATCH_BYTES = 2 * 2**20


def read_text_files(
    spark: SparkSession, folder: str, suffix: str, *, keep_empty: bool = False
) -> DataFrame:
    """Read the UTF-8 files directly inside ``folder`` whose names end in ``suffix``.

    Returns ``file_name``, ``file_text`` and ``file_bytes``. Empty files are only included with
    ``keep_empty``; without it, ``file_bytes`` is available without reading the file.

    ``keep_empty`` suits many small files. A mounted folder is then read by file name, thousands of
    files per task. Spark's reader would stat each file on the driver and start a task per 32 files.
    """
    if keep_empty and (root := _resolve_local_path(spark, folder)):
        files_df = _read_by_name(_materialize_listing(spark, root, suffix), folder)
    else:
        files_df = _scan_files(spark, folder, suffix, keep_empty)
    text = coalesce(make_valid_utf8(col("content").cast("string")), lit(""))
    return files_df.select(
        "file_name", text.alias("file_text"), col("length").alias("file_bytes")
    )


def write_text_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``file_text`` to ``folder`` under its unique ``file_name``; null writes 0 bytes.

    Spark's writers generate their own file names, so the tasks write these files directly. Task
    retries are idempotent. Each task buffers a few megabytes of text at a time, or one file if
    that is larger.
    """
    uri = folders.qualify_path(files_df.sparkSession, folder)
    filesystem, root = _open_filesystem(uri)
    filesystem.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
                if "/" in name:
                    raise ValueError(f"not a plain file name: {name!r}")
                with filesystem.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as file:
                    file.write(text.as_buffer() if text.is_valid else b"")
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "file_text").mapInArrow(
        write_batches, "file_name string"
    )
    spark = files_df.sparkSession
    with session_settings(
        spark, cap_size_settings(spark, _BATCH_BYTES, ARROW_BATCH_BYTES_KEY)
    ):
        written_df.write.format("noop").mode("append").save()


def _scan_files(
    spark: SparkSession, folder: str, suffix: str, keep_empty: bool
) -> DataFrame:
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    file_name = _decode_uri_part(col("_metadata.file_name")).alias("file_name")
    files_df = scan_df.select(file_name, "content", "length")
    if (
        unsupported_names_df := _list_unsupported_names(spark, folder, suffix)
    ) is not None:
        files_df = files_df.where(~col("file_name").rlike(_UNSUPPORTED_NAME_PATTERN))
        files_df = files_df.unionByName(_read_by_name(unsupported_names_df, folder))
    if keep_empty:
        files_df = files_df.join(
            _input_file_names(scan_df), "file_name", "full"
        ).fillna(0)
    return files_df


def _resolve_local_path(spark: SparkSession, folder: str) -> str | None:
    """Return the local filesystem path of ``folder``, or None if it is not a local directory."""
    uri = folders.qualify_path(spark, folder)
    if uri.startswith("file:") and os.path.isdir(root := _open_filesystem(uri)[1]):
        return root
    return None


def _materialize_listing(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Snapshot the file names to Parquet, which also gives Spark a size estimate for joins."""
    path = new_scratch_path(spark, "file-names")
    _scan_local_entries(spark, root, lambda name: name.endswith(suffix)).toDF(
        "file_name"
    ).write.parquet(path)
    names_df = spark.read.schema("file_name string").parquet(path)
    return names_df.repartition(spark.sparkContext.defaultParallelism, "file_name")


def _list_unsupported_names(
    spark: SparkSession, folder: str, suffix: str
) -> DataFrame | None:
    """List the ``file_name`` of each entry that Spark's reader would skip or fail on, if any."""
    listings = (
        folders.list_paths(spark, folder, _UNSUPPORTED_NAME_GLOB.format(suffix)),
        _names_hidden_by_locale(spark, folder, suffix),
    )
    path_dfs = [paths_df for paths_df in listings if paths_df is not None]
    if not path_dfs:
        return None
    file_name = substring_index("path", "/", -1).alias("file_name")
    names_df = reduce(DataFrame.union, path_dfs).select(file_name)
    return names_df.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    ).distinct()


def _names_hidden_by_locale(
    spark: SparkSession, folder: str, suffix: str
) -> DataFrame | None:
    """List local files with non-ASCII names, which the JVM cannot see under a non-UTF-8 locale."""
    uri = folders.qualify_path(spark, folder)
    if (
        not uri.startswith("file:")
        or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    ):
        return None
    root = _open_filesystem(uri)[1]
    return _scan_local_entries(
        spark, root, lambda name: name.endswith(suffix) and not name.isascii()
    )


def _scan_local_entries(
    spark: SparkSession, root: str, name_filter: Callable[[str], bool]
) -> DataFrame:
    """Stream the matching names in a mounted folder into a ``path`` column, without stat calls."""

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with os.scandir(root) as entries:
            names = (entry.name for entry in entries if name_filter(entry.name))
            for chunk in batched(names, 10_000):
                yield pa.record_batch({"path": list(chunk)})

    return spark.range(1, numPartitions=1).mapInArrow(list_entries, "path string")


def _read_by_name(names_df: DataFrame, folder: str) -> DataFrame:
    filesystem, root = _open_filesystem(
        folders.qualify_path(names_df.sparkSession, folder)
    )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for name in batch["file_name"].to_pylist():
                if filesystem.get_file_info(f"{root}/{name}").is_file:
                    with filesystem.open_input_file(f"{root}/{name}") as file:
                        buffer.append(
                            {"file_name": name, "content": (content := file.read())}
                        )
                    buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

    files_df = names_df.mapInArrow(read_batches, "file_name string, content binary")
    return files_df.withColumn("length", octet_length("content"))


def _input_file_names(scan_df: DataFrame) -> DataFrame:
    file_name = _decode_uri_part(substring_index("path", "/", -1))
    return folders.input_files(scan_df).select(file_name.alias("file_name"))


def _decode_uri_part(uri_part: Column) -> Column:
    return url_decode(replace(uri_part, lit("+"), lit("%2B")))


def _open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
