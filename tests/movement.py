"""Helpers for inspecting shuffles in query plans, with tiny tables configured to act as large."""

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import frame, settings
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import SMALL_INPUT_SETTING, ROWS_PER_TASK_SETTING
from tillhouse.sources.layouts import KEY_BLOCK_SETTING

# Prevent automatic broadcast joins while leaving memory available for explicit broadcasts.
ABOVE_BROADCAST_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    SMALL_INPUT_SETTING: "0",
    ROWS_PER_TASK_SETTING: "100",
    KEY_BLOCK_SETTING: "200",
}


class Shuffle(NamedTuple):
    columns: set[str]
    files: set[str]
    tasks: int


def stored(spark, rows, schema) -> DataFrame:
    return materialize(frame(spark, rows, schema).coalesce(1))


def sale(number: int) -> tuple:
    """Build a synthetic sale, cycling through 3 stores, 7 products and 150 customers."""
    time = datetime(2023, 1 + number % 3, 1)
    return (
        number,
        number % 3,
        number % 7,
        number % 150,
        time,
        1,
        Decimal(number),
        Decimal(0),
    )


def get_shuffles(df: DataFrame) -> list[Shuffle]:
    def to_list(scala_seq):
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            scans = [
                leaf
                for leaf in to_list(node.collectLeaves())
                if "parquet" in leaf.nodeName()
            ]
            yield Shuffle(
                {column.name() for column in to_list(node.output())},
                {path for scan in scans for path in scan.relation().inputFiles()},
                node.outputPartitioning().numPartitions(),
            )
        for child in to_list(node.children()):
            yield from walk(child)

    return list(walk(df.select("*")._jdf.queryExecution().executedPlan()))


def filter_shuffles_by_column(
    shuffles: list[Shuffle], table_df: DataFrame, column: str
) -> list[Shuffle]:
    """Return the shuffles that include the given column of a materialized table."""

    def get_basenames(paths):
        return {path.rpartition("/")[2] for path in paths}

    files = get_basenames(table_df.inputFiles())
    return [
        shuffle
        for shuffle in shuffles
        if column in shuffle.columns and get_basenames(shuffle.files) & files
    ]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles that include ``column``."""

    def walk(node) -> int:
        names = [
            node.output().apply(index).name() for index in range(node.output().size())
        ]
        shuffles_column = node.nodeName() == "Exchange" and column in names
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return row_count + sum(
            walk(children.apply(index)) for index in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    return walk(executed_df._jdf.queryExecution().executedPlan())


def record_writes(monkeypatch) -> list[DataFrame]:
    """Return a list that captures every DataFrame subsequently written as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def record_shuffles(monkeypatch) -> list[Shuffle]:
    """Return a list that captures the shuffles of every subsequent Parquet write."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        shuffles.extend(get_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffles
