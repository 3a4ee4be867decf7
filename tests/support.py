"""Shared test helpers."""

from __future__ import annotations

import datetime
import os
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.session import build_session
from paceline.sources import folders
from paceline.sources.tables import SCHEMAS, table_path

START = datetime.datetime(2021, 6, 1, 10, tzinfo=datetime.UTC)
LOCAL_START = START.replace(tzinfo=None)


def start_session() -> SparkSession:
    """Start a local SparkSession in a DST time zone, which must not affect any result."""
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("paceline tests", "local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_tables_dir(name: str) -> str:
    """Return the directory containing the tables of the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + datetime.timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null.

    ``schema`` is a DDL string or the name of an input table.
    """
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Create an Arrow table from the same schema and row formats as :func:`make_df`."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: list
) -> list:
    """Evaluate an expression for each row, in order. Single-column rows may be scalars."""
    input_df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
    )
    return input_df.select(expression).toArrow().column(0).to_pylist()


def assert_expression_cases(
    spark: SparkSession, expression: Column, cases: Mapping
) -> None:
    """Assert that an expression on the ``text`` column maps each key of ``cases`` to its value."""
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, "text string", list(cases)),
            )
        )
        == cases
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with time zone-aware timestamps in UTC."""
    table = _sort_table((df.select(*columns) if columns else df).toArrow())
    return [tuple(row.values()) for row in table.to_pylist()]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = table_path(tables_dir, name)
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            if os.path.exists(path):
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_glob}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_before_commit(marker_part: str) -> Iterator[None]:
    """Inject a crash between the data write and a matching commit marker, and assert it occurs."""
    create_marker = folders.create_marker

    def fail_on_match(spark: SparkSession, path: str) -> None:
        if marker_part in path:
            raise SimulatedCrash(path)
        create_marker(spark, path)

    with (
        mock.patch.object(folders, "create_marker", fail_on_match),
        pytest.raises(
            (SimulatedCrash, StreamingQueryException), match=re.escape(marker_part)
        ),
    ):
        yield


def _sort_table(table: pa.Table) -> pa.Table:
    float_names = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    non_float_cols = {
        name: table[name] for name in table.column_names if name not in float_names
    }
    sort_keys = pa.table(
        non_float_cols | {name: pc.round(table[name], 6) for name in float_names}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
