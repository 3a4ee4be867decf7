"""Parquet tables with atomic upserts and deletes by key.

Plain Parquet only supports append and overwrite, and an interrupted write leaves it corrupt. Here
each change is written to a new folder under ``data`` and is committed by creating an empty marker
file under ``commits``. Write cost scales with the size of the change, not the table. Files are
never overwritten or deleted, so previously read DataFrames stay valid.

Deleted keys are stored in a separate subfolder so Spark can estimate their size. While they are
small, Spark broadcasts them and reading the table needs no shuffle.

A table supports one writer at a time. If two try to commit the same version, the second fails.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, substring_index, xxhash64
from pyspark.sql.types import StructType

from paceline.operators.skew import KeySet
from paceline.sources import folders

DATA_PATH_PART = "/data/_version="
"""The path fragment that follows the table root in every data file path."""

DEFAULT_BUCKETS = 16
"""Enough for tens of gigabytes. Use about one bucket per gigabyte of expected table size."""

MAX_BROADCAST_REMOVALS = 200_000
"""Spark estimates by compressed size, but a few MB of keys can grow to a 1 GB hash table."""

_WHOLE, _PARTIAL = "whole", "partial"
_INSERT = "insert"
_UPSERT = "upsert"
_DELETE = "delete"


class Commit(NamedTuple):
    """A committed change. Its marker file name is these fields joined by dots."""

    version: int
    extent: str
    attempt: str
    changes: str
    """The change types that have a subfolder in this commit, joined by plus signs."""
    label: str

    @property
    def is_partial(self) -> bool:
        """False if the commit is a full snapshot, as after an overwrite or a compaction."""
        return self.extent == _PARTIAL


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at ``path`` whose rows are updated by their non-null ``keys``.

    Every write takes an optional ``label`` as an idempotency key: a write whose label is already
    committed is skipped, so a batch or delivery is safe to retry. With ``cluster_by``, files are
    range-partitioned on those columns, and a filter on the first one skips the other files. With
    ``bucket_by``, rows are hashed on those key columns into ``buckets`` folders, and a lookup on
    them reads only the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    cluster_by: Sequence[str] = ()
    compact_after: int = 50
    bucket_by: Sequence[str] = ()
    buckets: int = DEFAULT_BUCKETS

    def read(
        self, version: int | None = None, among: KeySet | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot as of ``version``. A new table is empty.

        ``among`` filters the rows to the given keys immediately after the scan.
        """
        commits = self._live_commits(version)
        buckets = self._buckets_of(among) if among and commits else None
        df = self._scan(commits, _INSERT, buckets)
        df = among.pick(df) if among else df
        if len(commits) > 1:
            deletes_df = self._scan(commits[1:], _DELETE, buckets)
            exceeds_broadcast_limit = deletes_df.count() > MAX_BROADCAST_REMOVALS
            if among and set(among.keys.columns) <= set(self.keys):
                deletes_df = among.pick(deletes_df)
            deletes_df = (
                deletes_df.hint("merge") if exceeds_broadcast_limit else deletes_df
            )
            join_conditions = [
                col(f"later.{key}") == col(f"stored.{key}") for key in self.keys
            ]
            join_conditions.append(col("later._version") > col("stored._version"))
            df = df.alias("stored").join(
                deletes_df.alias("later"), join_conditions, "left_anti"
            )
        return df.drop("_version")

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` that match a row of ``keys_df`` on all its columns."""
        return self.read(
            version, KeySet.of(keys_df) if self._live_commits(version) else None
        )

    def written_by(self, commit: Commit) -> DataFrame:
        """Return the rows written by ``commit``."""
        return self._scan([commit], _INSERT).drop("_version")

    def overwrite(self, rows: DataFrame, label: str = "") -> Commit:
        """Overwrite the table with ``rows``."""
        return self._commit(_WHOLE, self._as_change(rows, _INSERT), label)

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        """Append ``rows`` to the table."""
        return self._commit(_PARTIAL, self._as_change(rows, _INSERT), label)

    def upsert(self, rows: DataFrame, label: str = "") -> Commit:
        """Upsert ``rows`` by key. The keys in ``rows`` must be unique."""
        return self._commit(_PARTIAL, self._as_change(rows, _UPSERT), label)

    def replace(self, keys_df: DataFrame, rows: DataFrame, label: str = "") -> Commit:
        """Delete all existing rows whose keys appear in ``keys_df``, and insert ``rows``."""
        deletes_df = (
            keys_df.select(*self.keys).distinct().withColumn("_change", lit(_DELETE))
        )
        changes_df = self._as_change(rows, _INSERT).unionByName(
            deletes_df, allowMissingColumns=True
        )
        return self._commit(_PARTIAL, changes_df, label)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        marker_names = folders.list_entry_names(
            self.spark, f"{self.path}/commits", "[0-9]*"
        )
        marker_fields = (
            name.split(".", len(Commit._fields) - 1) for name in marker_names
        )
        return sorted(Commit(int(version), *rest) for version, *rest in marker_fields)

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return {commit.label for commit in self.commits()}

    def find(self, label: str) -> Commit | None:
        """Return the commit with this label, or None if there is none."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def superseded_folders(self) -> list[str]:
        """List data folders the current snapshot no longer uses, for retention cleanup."""
        superseded = set(self.commits()) - set(self._live_commits())
        return [
            self._folder(commit.version, commit.attempt)
            for commit in sorted(superseded)
        ]

    def _commit(self, extent: str, changes_df: DataFrame, label: str) -> Commit:
        if not re.fullmatch(r"[\w.=-]*", label, re.ASCII):
            raise ValueError(
                f"a label has only letters, digits and ._=- but got {label!r}"
            )
        if label and (existing_commit := self.find(label)):
            return existing_commit
        if extent == _PARTIAL and self._is_due_for_compaction():
            self.overwrite(self.read())
        claimed_versions = map(
            int, folders.list_entry_names(self.spark, f"{self.path}/claims", "[0-9]*")
        )
        version = (
            max([0, *claimed_versions, *(commit.version for commit in self.commits())])
            + 1
        )
        attempt_id = f"a{uuid.uuid4().hex[:12]}"
        folder = self._folder(version, attempt_id)
        self._write(changes_df, folder)
        change_dirs = "+".join(
            folders.list_entry_names(self.spark, folder, "_change=*")
        )
        commit = Commit(
            version,
            extent,
            attempt_id,
            change_dirs.replace("_change=", ""),
            label or attempt_id,
        )
        folders.create_marker(self.spark, f"{self.path}/claims/{version}")
        folders.create_marker(
            self.spark, f"{self.path}/commits/{'.'.join(map(str, commit))}"
        )
        return commit

    def _write(self, changes_df: DataFrame, folder: str) -> None:
        partition_cols = ["_change"]
        if self.bucket_by:
            partition_cols.append(self._bucket_column)
            changes_df = changes_df.withColumn(self._bucket_column, self._bucket())
            changes_df = changes_df.hint("rebalance", self._bucket_column)
        elif self.cluster_by:
            changes_df = changes_df.repartitionByRange(*self.cluster_by)
        sorted_df = changes_df.sortWithinPartitions(
            *partition_cols, *(self.cluster_by or self.keys)
        )
        sorted_df.write.partitionBy(*partition_cols).parquet(folder)

    def _is_due_for_compaction(self) -> bool:
        """Check whether the commit history has doubled, which keeps total compaction cost linear.

        An append-only table has nothing to merge and is never compacted.
        """
        live_commits = self._live_commits()
        has_deletes = any(
            commit.changes not in (_INSERT, "") for commit in live_commits
        )
        return has_deletes and len(live_commits) > max(
            self.compact_after, live_commits[0].version
        )

    @property
    def _bucket_column(self) -> str:
        """The bucket column name. It includes the count so a mismatched reader cannot misprune."""
        return f"_bucket_of_{self.buckets}"

    def _bucket(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        bucket_cols = (col(name).cast(schema[name].dataType) for name in self.bucket_by)
        return pmod(xxhash64(*bucket_cols), lit(self.buckets)).cast("int")

    def _buckets_of(self, among: KeySet) -> list[int] | None:
        if not self.bucket_by or not set(self.bucket_by) <= set(among.keys.columns):
            return None
        return [
            bucket
            for (bucket,) in among.keys.select(self._bucket()).distinct().collect()
        ]

    def _live_commits(self, version: int | None = None) -> list[Commit]:
        commits = [c for c in self.commits() if version is None or c.version <= version]
        snapshot_index = max(
            (i for i, c in enumerate(commits) if not c.is_partial), default=0
        )
        return commits[snapshot_index:]

    def _scan(
        self,
        commits: Sequence[Commit],
        change_type: str,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        """Read the inserts or the deletes in ``commits``. An upsert counts as both."""
        schema = StructType.fromDDL(f"{self.schema}, _version int")
        paths = [
            f"{self._folder(commit.version, commit.attempt)}/_change={change}"
            for commit in commits
            for change in commit.changes.split("+")
            if change in (change_type, _UPSERT)
        ]
        if not paths:
            columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*paths)
        if buckets is not None and self._bucket_column in df.columns:
            df = df.where(col(self._bucket_column).isin(buckets))
        return df.select(schema.names)

    def _as_change(self, rows: DataFrame, change_type: str) -> DataFrame:
        columns = (
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        )
        return rows.select(*columns, lit(change_type).alias("_change"))

    def _folder(self, version: int, attempt_id: str) -> str:
        return f"{self.path}{DATA_PATH_PART}{version}/_attempt={attempt_id}"


def is_keyed_table(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` contains a :class:`KeyedTable` rather than plain files."""
    return folders.exists(spark, f"{path}/commits")


def find_owning_tables(files_df: DataFrame) -> list[str]:
    """Return the paths of the keyed tables that contain any URI in the ``path`` column."""
    data_files_df = files_df.where(col("path").contains(DATA_PATH_PART))
    table_paths_df = data_files_df.select(
        substring_index("path", DATA_PATH_PART, 1)
    ).distinct()
    return sorted(unquote(table_path) for (table_path,) in table_paths_df.collect())
