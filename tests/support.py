"""Helpers for building DataFrames and comparing results with expected rows or DuckDB output."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.equivalent_sql import equivalent_sql
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF
from tillhouse.runtime.sizing import SMALL_INPUT_SETTING
from tillhouse.sources.layouts import KEY_BLOCK_SETTING
from tillhouse.sources.tables import StagedVersion

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SMALL_INPUT_SETTING: "0",
    HOT_KEY_ROWS_CONF: "50",
    KEY_BLOCK_SETTING: "200",
}


class Stopped(Exception):
    """Raised to simulate a crash at a chosen point."""


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(monkeypatch, table):
    """Simulate a crash after a new version of ``table`` is staged but before it is published."""
    original_publish = StagedVersion.publish

    def publish_or_fail(staged_version):
        if staged_version.table == table:
            raise Stopped(table.name)
        original_publish(staged_version)

    with monkeypatch.context() as patched:
        patched.setattr(StagedVersion, "publish", publish_or_fail)
        yield


def to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if value is None:
            return (0,)
        return (1, round(value, 7) if isinstance(value, float) else value)

    return sorted(
        (tuple(row) for row in rows), key=lambda row: [sort_key(value) for value in row]
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def connect_duckdb(source_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for table in Path(source_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, job, source_dir) -> None:
    """Assert that ``df`` has the same columns, types and rows as the job's equivalent SQL."""
    connection = connect_duckdb(source_dir)
    expected = connection.sql(equivalent_sql(job))
    assert df.columns == expected.columns
    assert [dtype for _, dtype in df.dtypes] == list(
        map(_to_spark_type, expected.types)
    )
    assert_rows_equal(df, expected.fetchall())


def _to_spark_type(duck_type) -> str:
    """Map a DuckDB type to Spark, narrowing widened sums to the model's types as the jobs do."""
    name = str(duck_type).lower().replace("decimal(38,", "decimal(20,")
    type_mapping = {"varchar": "string", "integer": "int", "hugeint": "bigint"}
    return (type_mapping | {"timestamp": "timestamp_ntz"}).get(name, name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
