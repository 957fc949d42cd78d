"""Column profiling to detect nulls, skew and oversized strings before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import SOURCE_ENTITIES
from tillhouse.operators.frames import text_columns, union_all
from tillhouse.sources.folder import SourceFolder, table_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column in a single scan, even for empty input.

    ``top_count`` is the count of the most frequent value, and ``max_chars`` is the maximum string
    length.
    """
    columns = df.columns
    # Columns outside a grouping set are null, so the same expression works for every column.
    lengths = [F.length(name) for name in text_columns(df.schema)]
    frequencies = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(
            F.coalesce(
                *(F.when(F.grouping(name) == 0, name) for name in columns)
            ).alias("_column"),
            F.count("*").alias("_copies"),
        )
        .select(
            F.col("_column").alias("column_name"),
            F.col("_copies").alias("copies"),
            F.expr(" AND ".join(f"`{name}` IS NULL" for name in columns)).alias(
                "is_null"
            ),
            F.coalesce(*lengths, F.lit(None).cast("int")).alias("chars"),
        )
    )
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns)), F.lit(0), F.lit(True), F.lit(None)
    )
    return (
        frequencies.union(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(is_null, copies, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(if(is_null, 0, copies)) AS top_count"),
            F.expr("max(chars) AS max_chars"),
        )
    )


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the eight source tables."""
    source = SourceFolder(spark, source_dir)
    return union_all(
        profile_columns(source.table(entity)).select(
            F.lit(table_name(entity)).alias("table_name"), "*"
        )
        for entity in SOURCE_ENTITIES
    )
