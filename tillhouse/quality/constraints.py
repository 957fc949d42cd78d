"""Audits of the source against its declared constraints. Each returns the violations."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import DELIVERED_ENTITIES, SALES, SOURCE_ENTITIES
from tillhouse.model.specs import EXTRACTED_AT, Entity
from tillhouse.operators.audits import (
    find_orphan_ids,
    find_key_violations,
    find_length_violations,
    find_null_violations,
)
from tillhouse.operators.frames import union_all
from tillhouse.sources.folder import SourceFolder, delta_extract_name, table_name


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find NOT NULL violations in extracted and delivered sales, one row per sale and column."""
    required_columns = [field.name for field in SALES.fields if field.required]
    violations = union_all(
        _with_table_name(name, find_null_violations(df, required_columns))
        for name, entity, df in _iter_source_tables(spark, source_dir)
        if entity == SALES
    )
    return violations.select(
        "table_name", "column_name", "id", "transaction_time", "amount"
    )


def audit_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strings in the full extract or deliveries that exceed their declared column width."""
    violations = union_all(
        _with_table_name(name, find_length_violations(df, entity.widths))
        for name, entity, df in _iter_source_tables(spark, source_dir)
        if entity.widths
    )
    return violations.select(
        "table_name", "id", "column_name", "char_count", "max_chars"
    )


def audit_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find null or duplicate ids within a table or a delivery.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting rows.
    """
    violations = union_all(
        _with_table_name(name, find_key_violations(df, _primary_key(df)))
        for name, _, df in _iter_source_tables(spark, source_dir)
    )
    return violations.select(
        "table_name", "id", EXTRACTED_AT, "row_count", "distinct_rows"
    )


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign key values in the full extract that have no match in the parent table."""
    source = SourceFolder(spark, source_dir)
    violations = union_all(
        find_orphan_ids(
            source.table(entity), parent.column, source.table(parent.entity), "id"
        )
        .withColumn("table_name", F.lit(table_name(entity)))
        .withColumn("column_name", F.lit(parent.column))
        for entity in SOURCE_ENTITIES
        for parent in entity.parents
    )
    return violations.select("table_name", "column_name", "missing_id", "row_count")


def _iter_source_tables(
    spark: SparkSession, source_dir: str
) -> Iterator[tuple[str, Entity, DataFrame]]:
    source = SourceFolder(spark, source_dir)
    for entity in SOURCE_ENTITIES:
        yield table_name(entity), entity, source.table(entity)
    for entity in DELIVERED_ENTITIES:
        yield delta_extract_name(entity), entity, source.deliveries(entity)


def _primary_key(df: DataFrame) -> list[str]:
    return ["id", EXTRACTED_AT] if EXTRACTED_AT in df.columns else ["id"]


def _with_table_name(name: str, violations: DataFrame) -> DataFrame:
    return violations.withColumn("table_name", F.lit(name))
