"""Hadoop FileSystem helpers that work on any storage Spark is configured to access."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark would resolve it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_entry_names(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Return the sorted names matching ``glob`` directly in ``folder``, or ``[]`` if it is missing.

    Intended for small listings, such as marker files or daily folders. Use :func:`list_paths` for
    folders with one file per row.
    """
    joined_paths = _to_scala_seq(spark, _matching_paths(spark, folder, glob)).mkString(
        "\0"
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def list_paths(spark: SparkSession, folder: str, glob: str) -> DataFrame | None:
    """Return the ``path`` of each ``glob`` match directly in ``folder``, or ``None`` if none."""
    paths = _matching_paths(spark, folder, glob)
    if not len(paths):
        return None
    jvm = spark._jvm
    java_paths = jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        _to_scala_seq(spark, paths)
    )
    return _to_dataframe(
        spark,
        jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(java_paths.toArray()),
    )


def input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` as ``path``, including empty files the scan skips."""
    return _to_dataframe(df.sparkSession, df._jdf.inputFiles())


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file. Fails if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _matching_paths(spark: SparkSession, folder: str, glob: str) -> JavaObject:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop = spark._jvm.org.apache.hadoop.fs
    if not file_system.exists(hadoop_path):
        return spark.sparkContext._gateway.new_array(hadoop.Path, 0)
    return hadoop.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path, hadoop.GlobFilter(glob))
    )


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)


def _to_dataframe(spark: SparkSession, strings: JavaObject) -> DataFrame:
    """Build a ``path`` DataFrame from a JVM string array without copying it into Python."""
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    dataset = spark._jsparkSession.createDataset(_to_scala_seq(spark, strings), encoder)
    return DataFrame(dataset.toDF(), spark).toDF("path")
