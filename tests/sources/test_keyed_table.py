from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from paceline.sources.keyed_table import KeyedTable
from tests.support import (
    make_df,
    get_physical_plan,
    settings,
    stop_before_commit,
    collect_sorted_tuples,
)

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, list(records))


def test_commits_apply_in_order_and_old_versions_stay_readable(table, rows):
    assert collect_sorted_tuples(table.read()) == []
    first_commit = table.overwrite(rows(("a", 1), ("b", 1), ("b", 2), ("c", 1)))
    table.upsert(rows(("a", 2), ("d", None)))
    last_commit = table.replace(
        rows(("b", None), ("c", None)), rows(("b", 3), ("b", 3))
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 2),
        ("b", 3),
        ("b", 3),
        ("d", None),
    ]
    assert collect_sorted_tuples(table.written_by(last_commit)) == [("b", 3), ("b", 3)]
    assert table.read(first_commit.version).count() == 4


def test_lookup_by_key_or_value_reflects_later_commits(table, rows):
    table.overwrite(rows(("a", 1), ("b", 1), ("c", 1), ("d", 2)))
    table.upsert(rows())
    table.replace(rows(("a", None), ("b", None)), rows(("a", 2)))
    assert collect_sorted_tuples(
        table.lookup(rows(("a", 0), ("b", 0)).select("key"))
    ) == [("a", 2)]
    assert collect_sorted_tuples(table.lookup(rows(("", 1)).select("value"))) == [
        ("c", 1)
    ]


def test_large_table_with_few_deletes_is_read_without_shuffle(spark, table, rows):
    large_df = spark.range(50_000).selectExpr(
        "md5(string(id)) AS key", "int(id) AS value"
    )
    table.overwrite(large_df)
    table.replace(rows(("a", None)), large_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "hashpartitioning" not in get_physical_plan(table.read())


def test_files_are_sorted_by_key(spark, table, tmp_path):
    table.overwrite(
        spark.range(500).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    )
    keys_per_file = [
        pq.ParquetFile(file).read()["key"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)


def test_labelled_append_is_idempotent_and_validates_label(table, rows):
    assert table.append(rows(("a", 1)), "x-1.0") == table.append(
        rows(("a", 1)), "x-1.0"
    )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    with pytest.raises(ValueError):
        table.append(rows(), "../x")


def test_uncommitted_write_is_invisible_and_can_be_retried(table, rows):
    table.overwrite(rows(("a", 1)))
    with stop_before_commit("second"):
        table.upsert(rows(("a", 2), ("b", 2)), "second")
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(rows(("a", 2), ("b", 2)), "second")
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", 2)]


def test_repeated_upserts_trigger_compaction(table, rows):
    for i in range(5):
        table.upsert(rows(("a", i), (f"k{i}", i)), f"batch-{i}")
    assert collect_sorted_tuples(table.read()) == [
        ("a", 4),
        *((f"k{i}", i) for i in range(5)),
    ]
    assert len(table.superseded_folders()) == 4
    assert table.find("batch-0")


def test_appends_do_not_trigger_compaction(table, rows):
    for i in range(5):
        table.append(rows(("a", i)))
    assert table.superseded_folders() == []


def test_concurrent_write_conflict_fails_later_commit(table, rows):
    original_write = KeyedTable._write

    def write_with_concurrent_commit(*args):
        original_write(*args)
        with mock.patch.object(KeyedTable, "_write", original_write):
            table.upsert(rows(("a", 1)))

    with (
        mock.patch.object(KeyedTable, "_write", write_with_concurrent_commit),
        pytest.raises(Py4JJavaError, match="already exists"),
    ):
        table.upsert(rows(("a", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_many_deleted_keys_are_not_broadcast_despite_small_file_size(spark, tmp_path):
    id_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    id_table.overwrite(spark.range(250_002))
    id_table.replace(spark.range(250_000), spark.range(1))
    assert "Broadcast" not in get_physical_plan(id_table.read())
    assert collect_sorted_tuples(id_table.read()) == [(0,), (250_000,), (250_001,)]
