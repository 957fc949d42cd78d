"""Helpers for passing input columns through an operator without column name collisions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD = "record"


def pack_record(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a ``record`` struct and add the given working columns."""
    return df.select(F.struct("*").alias(RECORD), *_alias_columns(working_columns))


def unpack_record(packed_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``record`` struct and add the result columns, replacing any with the same name."""
    record_columns = {
        name: F.col(RECORD)[name] for name in packed_df.schema[RECORD].dataType.names
    }
    output_columns = {
        name.lower(): column.alias(name)
        for name, column in [*record_columns.items(), *result_columns.items()]
    }
    return packed_df.select(*output_columns.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
