"""Load steps that move one entity from its extract to its target table.

::

    extract --land--> gzip CSV --stage--> staging --validate--> work --add keys or merge--> target
                                                       '------> quarantine

The target is published last, so a failure in any step leaves the existing target unchanged.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tillhouse.model.specs import EXTRACTED_AT, Entity
from tillhouse.operators.audits import find_null_violations
from tillhouse.operators.frames import project
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.merge import build_initial_target, merge
from tillhouse.operators.screening import validate_rows
from tillhouse.plans.deliveries import pending_deliveries
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.runtime.sizing import count_if_large
from tillhouse.runtime.threads import run_concurrently, side_by_side
from tillhouse.sources.extracts import (
    compress_extract,
    extract_name,
    read_extract,
    split_extract,
    write_extract,
)
from tillhouse.sources.layouts import BatchPartitionedTable
from tillhouse.sources.tables import CommitMetadata
from tillhouse.sources.warehouse import Warehouse


def land_entity(warehouse: Warehouse, entity: Entity, source_df: DataFrame) -> None:
    """Write source rows directly to the landing area as a gzip CSV extract."""
    write_extract(source_df, warehouse.landed_extract(entity), compress=True)


def stage_entity(
    warehouse: Warehouse, entity: Entity, note: CommitMetadata | None = None
) -> DataFrame:
    """Overwrite the staging table with the landed extract and return the staged rows.

    The entity's schema is applied by column position.
    """
    extract_df = read_extract(warehouse.landed_extract(entity), entity.schema)
    return warehouse.staging.table(entity.name).replace(extract_df, note=note)


@scratch_scope()
def replace_target(
    warehouse: Warehouse,
    entity: Entity,
    staged: DataFrame,
    load_time: datetime,
    lookups: Iterable[Lookup] | None = None,
    note: CommitMetadata | None = None,
) -> None:
    """Overwrite the entity's work, quarantine and target tables from staged rows.

    All three tables are written before any is published. Parent keys are looked up in the parents'
    target tables unless ``lookups`` is provided.
    """
    lookups = warehouse.lookups(entity) if lookups is None else lookups
    valid_df, rejected_df = validate_rows(staged, [entity.id], lookups)
    with side_by_side(warehouse.spark) as submit:
        quarantine_future = submit(
            warehouse.quarantine.table(entity.name).draft, rejected_df
        )
        work_draft = warehouse.work.table(entity.name).draft(
            project(valid_df, entity.work_schema)
        )
        work_df = work_draft.read()
        submit(_check_required_keys, work_df, entity)
        target_df = build_initial_target(work_df, entity, load_time)
        target_draft = warehouse.target_of(entity).draft(
            target_df, count_if_large(work_df), note
        )
    run_concurrently(
        warehouse.spark, work_draft.publish, quarantine_future.result().publish
    )
    target_draft.publish()


class MergeListener(NamedTuple):
    """Listener notified before a merge is published.

    ``tell`` is called with the distinct values of ``value`` across the replaced and incoming rows.
    """

    value: Column
    tell: Callable[[set], None]


@scratch_scope()
def merge_deliveries(
    warehouse: Warehouse,
    entity: Entity,
    deliveries: DataFrame,
    lookups: Sequence[Lookup] | None = None,
    work_table: str | None = None,
    watch: MergeListener | None = None,
    upsert: Callable[[DataFrame, DataFrame, Entity], DataFrame] = merge,
) -> None:
    """Upsert all pending deliveries into the target table.

    Rows are validated per delivery and written to work and quarantine tables, both named
    ``<entity>_deliveries`` by default. Only the affected key blocks are rewritten, once each,
    regardless of how many deliveries are pending.
    """
    target = warehouse.target_of(entity)
    pending = pending_deliveries(deliveries, target.table)
    if pending is None:
        return
    lookups = warehouse.lookups(entity) if lookups is None else lookups
    table_name = f"{entity.name}_deliveries"
    valid_df, rejected_df = validate_rows(
        pending.rows, [entity.id, EXTRACTED_AT], lookups
    )
    with side_by_side(warehouse.spark) as submit:
        # Use the target version as the batch ID so that a retry overwrites the same batch.
        quarantine = BatchPartitionedTable(warehouse.quarantine.table(table_name))
        quarantine_future = submit(
            quarantine.draft_batch, rejected_df, target.table.version()
        )
        changes_df = warehouse.work.table(work_table or table_name).replace(
            valid_df.select(*entity.work_schema.names, EXTRACTED_AT)
        )
        affected_blocks = None
        if watch:
            affected_blocks, affected_values = target.locate(changes_df, watch.value)
            watch.tell(affected_values)
        target_draft = target.draft_change(
            changes_df,
            lambda target_df: upsert(target_df, changes_df, entity),
            pending.note,
            affected_blocks,
            clustered=True,
        )
    for draft in (quarantine_future.result(), target_draft):
        draft.publish()


@scratch_scope()
def land_extract(
    warehouse: Warehouse, entity: Entity, extracts: Folder, skip_malformed: bool = False
) -> None:
    """Ingest an upstream system's ``<entity>_data.csv`` from ``extracts`` into the landing area.

    Malformed records fail the entity's load unless ``skip_malformed`` is set, in which case this
    step writes them to the quarantine table ``<entity>_records``.
    """
    source_path = extracts / extract_name(entity.name)
    landing_path = warehouse.landed_extract(entity)
    if source_path.absolute() == landing_path:
        raise ValueError(f"{source_path.path} is in the landing area already")
    if skip_malformed:
        valid_df, malformed_df = split_extract(source_path, entity.schema)
        warehouse.quarantine.table(f"{entity.name}_records").replace(malformed_df)
        land_entity(warehouse, entity, valid_df)
    else:
        compress_extract(source_path, entity.schema, landing_path)


def _check_required_keys(work: DataFrame, entity: Entity) -> None:
    """Raise ``ValueError`` if a work row has a null key for a parent whose ID is non-nullable."""
    required_columns = {field.name for field in entity.fields if field.required}
    keys = [
        parent.entity.key
        for parent in entity.parents
        if parent.column in required_columns
    ]
    if keys and not find_null_violations(work, keys).isEmpty():
        raise ValueError(f"{entity.name} has work rows without one of {keys}")
