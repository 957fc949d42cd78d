"""Data quality checks that return constraint violations, since Parquet enforces no constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    # The redundant filter is pushed down, so Parquet statistics can skip row groups without nulls.
    any_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return df.where(any_null).withColumn("column_name", F.explode(null_columns))


def find_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return each row once per string that exceeds its column's maximum length in code points.

    Adds ``column_name``, ``char_count`` and ``max_chars``.
    """
    length_checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.length(name).alias("char_count"),
            F.lit(max_length).alias("max_chars"),
        )
        for name, max_length in max_lengths.items()
    ]
    return df.select("*", F.inline(F.array(*length_checks))).where(
        "char_count > max_chars"
    )


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate or null-containing keys, with ``row_count`` and ``distinct_rows``."""
    any_null = " OR ".join(f"`{name}` IS NULL" for name in key)
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where(f"row_count > 1 OR {any_null}")
    )


def find_orphan_ids(
    child: DataFrame, fk_column: str, parent: DataFrame, parent_id: str
) -> DataFrame:
    """Return non-null foreign keys with no matching parent, as ``missing_id`` and ``row_count``."""
    foreign_keys = child.select(F.col(fk_column).alias("missing_id")).dropna()
    counts = foreign_keys.groupBy("missing_id").agg(F.count("*").alias("row_count"))
    existing_ids = parent.select(F.col(parent_id).alias("missing_id")).distinct()
    return counts.join(existing_ids, "missing_id", "left_anti")
