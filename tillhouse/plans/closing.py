"""Close (soft-delete) dimension members that are no longer in the source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import load_timestamp
from tillhouse.functions.measures import money_sum, sum_or_zero
from tillhouse.model.retail import (
    DIMENSIONS,
    FULL_EXTRACT_TIME,
    LATER_EXTRACT_TIME,
    SALES,
)
from tillhouse.model.specs import CLOSED_AT, TIME, Entity
from tillhouse.operators.bitmaps import build_id_bitmaps, join_bitmaps
from tillhouse.operators.frames import union_all
from tillhouse.plans.bridge import TableReader
from tillhouse.plans.build import Build
from tillhouse.runtime.scratch import materialize, materialize_if_large, scratch_scope
from tillhouse.runtime.sizing import is_cheap_to_shuffle
from tillhouse.runtime.threads import map_concurrently
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import KEY_BLOCK, KeyPartitionedTable
from tillhouse.sources.warehouse import Warehouse


@scratch_scope()
def close_members(
    warehouse: Warehouse, extract: TableReader, closing_time: datetime
) -> None:
    """Mark members whose id is missing from a full extract as inactive and set ``closed_at``.

    Any row with the id keeps a member open, even one that fails validation. No rows are deleted,
    and closing does not cascade to children. A closed member keeps its ``closed_at`` until a merge
    reopens it.
    """

    def close_dimension(entity: Entity) -> None:
        _close_absent(
            warehouse.target_of(entity), extract(entity).select("id"), closing_time
        )

    map_concurrently(warehouse.spark, close_dimension, DIMENSIONS)


def summarize_closed_members(warehouse: Warehouse) -> DataFrame:
    """Return each closed member with its open child count and rolled-up sales totals.

    Sales are aggregated once per leaf level, then rolled up the hierarchy. For a large fact table,
    sales that do not roll up to a closed member are filtered out before any shuffle.
    """
    sales = warehouse.target_of(SALES).read()
    reports = []
    sales = sales.selectExpr(
        "*", "false AS is_open", "1 AS sale_count", "amount AS total_amount"
    )
    for parent in SALES.parents:
        level = parent.entity
        children = (
            sales
            if is_cheap_to_shuffle(sales)
            else _prefilter_by_closed_members(warehouse, sales, level)
        )
        while level:
            child_totals = children.groupBy(level.key).agg(
                F.count_if("is_open").alias("open_children"),
                sum_or_zero("sale_count").alias("sale_count"),
                money_sum("total_amount").alias("total_amount"),
            )
            members = _with_closing_time(warehouse.target_of(level).read())
            members = members.join(
                materialize_if_large(child_totals), level.key, "left"
            )
            reports.append(_build_report(level, members.where(F.isnotnull(CLOSED_AT))))
            children = members.withColumn("is_open", F.isnull(CLOSED_AT))
            level = level.parents[0].entity if level.parents else None
    return union_all(reports)


def _prefilter_by_closed_members(
    warehouse: Warehouse, df: DataFrame, level: Entity
) -> DataFrame:
    """Filter to rows whose member at ``level`` is closed or has a closed ancestor.

    The filter is skipped if those members' keys cannot be broadcast, which only affects run time.
    """
    members = _with_closing_time(warehouse.target_of(level).read())
    with_closed_ancestor = [
        _prefilter_by_closed_members(warehouse, members, p.entity)
        for p in level.parents
    ]
    bitmaps = build_id_bitmaps(
        union_all([members.where(F.isnotnull(CLOSED_AT)), *with_closed_ancestor]),
        level.key,
    )
    return df if bitmaps is None else join_bitmaps(df, bitmaps, level.key, "left_semi")


def _close_absent(
    target: KeyPartitionedTable, source_ids: DataFrame, closing_time: datetime
) -> None:
    existing = target.table.read()
    open_ids = _with_closing_time(existing).where(F.isnull(CLOSED_AT)).select("id")
    missing_ids = materialize(open_ids.join(source_ids.distinct(), "id", "left_anti"))
    if missing_ids.isEmpty():
        return

    def mark_closed(members: DataFrame) -> DataFrame:
        closed = members.join(missing_ids, "id", "left_semi").withColumns(
            {"active_flag": F.lit(False), CLOSED_AT: load_timestamp(closing_time)}
        )
        return closed.union(members.join(missing_ids, "id", "left_anti")).select(
            *members.columns
        )

    if CLOSED_AT in existing.columns:
        target.draft_change(missing_ids, mark_closed).publish()
    else:
        # The first soft delete adds a column to the schema, so every partition is rewritten.
        target.table.replace(
            mark_closed(_with_closing_time(existing)), KEY_BLOCK, target.table.note()
        )


def _with_closing_time(members: DataFrame) -> DataFrame:
    if CLOSED_AT in members.columns:
        return members
    return members.withColumn(CLOSED_AT, F.lit(None).cast(TIME))


def _build_report(entity: Entity, closed: DataFrame) -> DataFrame:
    return closed.selectExpr(
        f"'{entity.name}' AS table_name",
        "id",
        f"{entity.key} AS own_key",
        CLOSED_AT,
        "coalesce(open_children, 0) AS open_children",
        "coalesce(sale_count, 0) AS sale_count",
        "total_amount",
    )


def close_missing_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close members missing from the later extract and report their remaining dependents."""
    warehouse = Warehouse.fresh(spark)
    source = SourceFolder(spark, source_dir)
    Build.start(warehouse, source, FULL_EXTRACT_TIME).load(SALES)
    close_members(warehouse, source.later_table, LATER_EXTRACT_TIME)
    return summarize_closed_members(warehouse)
