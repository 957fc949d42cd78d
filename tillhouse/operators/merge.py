"""Upserts that overwrite rows in place and keep surrogate keys stable."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import load_timestamp
from tillhouse.model.specs import ARRIVED_AT, CLOSED_AT, EXTRACTED_AT, TIME, Entity
from tillhouse.operators.bitmaps import (
    build_id_bitmaps,
    join_bitmaps,
    build_key_bitmaps,
    filter_by_ids,
    with_bitmap_keys,
)
from tillhouse.operators.frames import union_all, drop_null_rows
from tillhouse.operators.numbering import continue_numbering, number_rows
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.runtime.sizing import is_cheap_to_shuffle, estimate_task_count


def build_initial_target(
    df: DataFrame, entity: Entity, load_time: datetime | None
) -> DataFrame:
    """Build a full-load target from work rows, adding keys from 1 in id order and audit columns."""
    keyed = number_rows(df, entity.key, [entity.id])
    return _build_insert_rows(
        keyed, entity, load_timestamp(load_time), arrived_at=F.lit(None).cast(TIME)
    )


def merge(
    target: DataFrame, changes: DataFrame, entity: Entity, rekey: bool = False
) -> DataFrame:
    """Upsert any number of deliveries in one pass, as if they were applied in order.

    New ids are inserted from their first delivery, with surrogate keys continuing from the current
    maximum, ordered by delivery and then id. Each id's latest delivery then updates it according
    to the entity's policy, even if the values are unchanged or null. No rows are deleted.

    Args:
        target: the rows to merge into, which must include the row with the maximum key.
        changes: the entity's work columns and ``extracted_at``, one row per id and delivery.
        rekey: also renumber all delivered ids from 1. Their keys can then collide with those of
            other rows, and child tables need remapping, so use this for full reloads only.
    """
    row_image = F.struct(EXTRACTED_AT, *entity.work_schema.names[1:])
    unmatched_by_id = filter_by_ids(changes, target, entity.id, "left_anti").groupBy(
        entity.id
    )
    first_and_last = unmatched_by_id.agg(
        F.min(row_image).alias("first"), F.max(row_image).alias("last")
    )
    later_update = F.expr(
        f"if(last.{EXTRACTED_AT} > first.{EXTRACTED_AT}, last, NULL) AS last"
    )
    new_rows = materialize_if_large(
        first_and_last.select(entity.id, "first.*", later_update)
    )
    keyed = continue_numbering(new_rows, target, entity.key, [EXTRACTED_AT, entity.id])
    arrived_at = F.col(EXTRACTED_AT)
    inserted = _build_insert_rows(
        drop_null_rows(keyed, entity.id), entity, arrived_at, arrived_at, "last"
    )

    existing = _with_last_delivery(
        target, changes.select(entity.id, row_image.alias("last")), entity
    )
    merged = _apply_updates(union_all([existing, inserted]), entity).select(
        *target.columns
    )
    if not rekey:
        return merged
    delivered = filter_by_ids(merged, changes, entity.id, "left_semi").drop(entity.key)
    rekeyed = number_rows(materialize_if_large(delivered), entity.key, [entity.id])
    unchanged = filter_by_ids(target, changes, entity.id, "left_anti")
    return unchanged.unionByName(rekeyed).select(*target.columns)


def _with_last_delivery(
    target: DataFrame, row_images: DataFrame, entity: Entity
) -> DataFrame:
    """Add each target row's latest row image as ``last``, or null if its id has none.

    Target rows are shuffled at most once, and rows with adjacent ids stay colocated.
    """
    latest_images = row_images.groupBy(entity.id).agg(F.max("last").alias("last"))
    if is_cheap_to_shuffle(target) and is_cheap_to_shuffle(row_images):
        return target.join(latest_images, entity.id, "left")
    delivered_at = F.col(f"last.{EXTRACTED_AT}")
    min_delivered_at, max_delivered_at, change_count = row_images.agg(
        F.min(delivered_at), F.max(delivered_at), F.count("*")
    ).first()
    if min_delivered_at == max_delivered_at:
        latest_images = row_images
    id_bitmaps = build_id_bitmaps(row_images, entity.id)
    if id_bitmaps is None:
        return _join_by_id_range(
            target, latest_images, entity, target.count() + change_count
        )
    matched = _try_overwrite_in_place(target, latest_images, entity, min_delivered_at)
    if matched is None:
        rows_to_update = join_bitmaps(target, id_bitmaps, entity.id, "left_semi")
        matched = _join_by_id_range(
            rows_to_update, latest_images, entity, 2 * change_count
        )
    return union_all(
        [join_bitmaps(target, id_bitmaps, entity.id, "left_anti"), matched]
    )


def _try_overwrite_in_place(
    target: DataFrame,
    latest_images: DataFrame,
    entity: Entity,
    min_delivered_at: datetime | None,
) -> DataFrame | None:
    """Return each matched id's ``last`` image with only the target columns it does not overwrite.

    Returns None if other target values may survive the merge or keys cannot be encoded as bitmaps.
    """
    if entity.policy.keys_only or min_delivered_at is None:
        return None
    replaced_columns = {entity.key, "active_flag", *entity.work_schema.names}
    preserved_columns = [
        name for name in target.columns if name not in replaced_columns
    ]
    key_bitmaps = build_key_bitmaps(target, entity.id, entity.key, preserved_columns)
    if (
        key_bitmaps is None
        or not key_bitmaps.where(
            F.col(ARRIVED_AT) >= load_timestamp(min_delivered_at)
        ).isEmpty()
    ):
        return None
    return with_bitmap_keys(latest_images, key_bitmaps, entity.id, entity.key, "inner")


def _join_by_id_range(
    target: DataFrame, latest_images: DataFrame, entity: Entity, row_count: int
) -> DataFrame:
    """Left join with range partitioning by id; hash partitioning would scatter contiguous keys."""
    combined = union_all([target, latest_images.withColumnRenamed("last", "_image")])
    partitioned = combined.repartitionByRange(
        estimate_task_count(target.sparkSession, row_count), entity.id
    )
    row_image = F.first("_image", ignorenulls=True).over(Window.partitionBy(entity.id))
    return (
        partitioned.withColumn("last", row_image).where("_image IS NULL").drop("_image")
    )


def _build_insert_rows(
    keyed: DataFrame,
    entity: Entity,
    audit_time: Column,
    arrived_at: Column,
    *extra_columns: str,
) -> DataFrame:
    return keyed.select(
        entity.key,
        *entity.work_schema.names,
        F.lit(entity.policy.insert_active).alias("active_flag"),
        audit_time.alias("created_at"),
        audit_time.alias("updated_at"),
        arrived_at.alias(ARRIVED_AT),
        *extra_columns,
    )


def _apply_updates(df: DataFrame, entity: Entity) -> DataFrame:
    """Update each row from its ``last`` delivery, if any, unless that delivery inserted the row."""
    delivered_at = F.col(f"last.{EXTRACTED_AT}")
    should_update = F.isnotnull("last") & ~delivered_at.eqNullSafe(F.col(ARRIVED_AT))
    update_columns = (
        entity.parent_keys if entity.policy.keys_only else entity.work_schema.names[1:]
    )
    updates = {name: F.col(f"last.{name}") for name in update_columns}
    updates["active_flag"] = F.lit(True)
    if CLOSED_AT in df.columns:
        updates[CLOSED_AT] = F.lit(None)
    if entity.policy.restamp:
        updates.update(created_at=delivered_at, updated_at=delivered_at)
    return df.withColumns(
        {
            name: F.when(should_update, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
