"""Spark catalog operations. All tables are external, so these never modify data files."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Prevents concurrent table loads from racing to create their layer's database.
_CREATE_DATABASE_LOCK = Lock()


def create_database(spark: SparkSession, database: str, location: str) -> None:
    name = _quote_identifier(database)
    with _CREATE_DATABASE_LOCK:
        if not spark.catalog.databaseExists(name):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
            )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the tables in a database, excluding the session's temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {_quote_identifier(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(_quote_identifier(database, table))


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str,
    partition_by: str | None = None,
    partitions: Mapping[str | None, str] | None = None,
) -> None:
    """Register existing Parquet files as a table. ``partitions`` maps values to their locations."""
    name = _quote_identifier(database, table)
    columns = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({_quote_identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
    )
    if partitions:
        partition_specs = " ".join(
            f"PARTITION ({_quote_identifier(partition_by)} = {_quote_literal(value)}) LOCATION {_quote_literal(path)}"
            for value, path in partitions.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")


def drop_external_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop an external table. Raise for a managed table, as dropping it would delete its files."""
    name = _quote_identifier(database, table)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; choose another database name"
            )
        spark.sql(f"DROP TABLE {name}")


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str | None) -> str:
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
