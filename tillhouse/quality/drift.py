"""Detect changes missed by incremental deliveries by comparing against a later full extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import load_timestamp
from tillhouse.model.retail import DELIVERED_ENTITIES, FULL_EXTRACT_TIME
from tillhouse.model.specs import EXTRACTED_AT
from tillhouse.operators.frames import union_all
from tillhouse.operators.identity import (
    get_latest_rows,
    summarize_keys,
    deduplicate_per_delivery,
    deduplicate_rows,
)
from tillhouse.sources.folder import SourceFolder


def detect_delivery_drift(
    extract: DataFrame,
    extract_time: datetime,
    deliveries: DataFrame,
    later_extract: DataFrame,
) -> DataFrame:
    """Find ids where a later extract differs from an earlier one with its deliveries applied.

    ``finding`` is the first match among ``conflicting`` (conflicting rows in the later extract),
    ``undelivered``, ``removed`` and ``stale``. Stale rows also list their ``differing_columns``.
    ``delivered_at`` is the extract timestamp of the expected row. Each input is first reduced to
    one row per id to avoid join skew.
    """
    value_columns = [name for name in extract.columns if name != "id"]
    row_struct = F.struct(EXTRACTED_AT, *value_columns)
    baseline = deduplicate_rows(extract).withColumn(
        EXTRACTED_AT, load_timestamp(extract_time)
    )
    latest_changes = get_latest_rows(deduplicate_per_delivery(deliveries))
    actual = summarize_keys(later_extract).withColumn("found", F.struct(*value_columns))
    joined = (
        baseline.select("id", row_struct.alias("first"))
        .join(latest_changes.select("id", row_struct.alias("newer")), "id", "full")
        .select("id", F.coalesce("newer", "first").alias("expected"))
        .join(actual, "id", "full")
    )
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT expected.{name} <=> found.{name}"), name)
            for name in value_columns
        ),
    )
    finding = (
        F.when(F.col("conflicting"), "conflicting")
        .when(F.isnull("expected"), "undelivered")
        .when(F.isnull("found"), "removed")
        .when(differing_columns != "", "stale")
    )
    return joined.select(
        "id",
        finding.alias("finding"),
        F.when(finding == "stale", differing_columns).alias("differing_columns"),
        F.col(f"expected.{EXTRACTED_AT}").alias("delivered_at"),
    ).where("finding IS NOT NULL")


def audit_delivery_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products, customers and sales with changes missing from the weekly deliveries."""
    source = SourceFolder(spark, source_dir)
    return union_all(
        detect_delivery_drift(
            source.table(entity),
            FULL_EXTRACT_TIME,
            source.deliveries(entity),
            source.later_table(entity),
        ).select(F.lit(entity.name).alias("table_name"), "*")
        for entity in DELIVERED_ENTITIES
    )
