"""DataFrame helpers for projection, schema conformance, default values and unions."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.calendar import load_timestamp
from tillhouse.functions.coercions import strict_cast
from tillhouse.functions.text import empty_to_null


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in schema order, without casting."""
    return df.select(*schema.names)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by position and cast them to its types."""
    if len(df.columns) != len(schema):
        raise ValueError(
            f"expected the {len(schema)} columns {schema.names}, got {df.columns}"
        )
    casts = {
        expected.name: strict_cast(F.col(expected.name), expected.dataType)
        for actual, expected in zip(df.schema, schema)
        if actual.dataType != expected.dataType
    }
    return df.toDF(*schema.names).withColumns(casts)


def with_defaults(
    df: DataFrame, schema: StructType, load_time: datetime | None
) -> DataFrame:
    """Match columns to ``schema`` by name and add defaults for those missing from ``df``.

    ``active_flag`` defaults to true, audit timestamps to the load time, and all other columns to
    null. Existing nulls in ``df`` are preserved.
    """
    unknown_columns = [name for name in df.columns if name not in schema.names]
    if unknown_columns:
        raise ValueError(f"the table has no columns {unknown_columns}")
    now = load_timestamp(load_time)
    defaults = {"active_flag": F.lit(True), "created_at": now, "updated_at": now}
    missing_columns = {
        field.name: defaults.get(field.name, F.lit(None)).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return conform(project(df.withColumns(missing_columns), schema), schema)


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return (
        df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
        if columns
        else df
    )


def text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching a round trip through a CSV extract."""
    return df.withColumns(
        {name: empty_to_null(name) for name in text_columns(df.schema)}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
