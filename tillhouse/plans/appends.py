"""Append-only jobs that insert delivered rows with new ids into a work table.

``appended_at`` is the time of a row's delivery, or null for rows from the full extract. Only new
ids are inserted, so applying a delivery is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import CUSTOMER, PRODUCT, SALES
from tillhouse.model.specs import TIME, Entity
from tillhouse.operators.append import select_new_rows_not_in, select_new_rows
from tillhouse.operators.lookups import Lookup, attach_keys, resolve_keys
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import build_source_lookups
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def append_new_ids(
    table: Table, deliveries: DataFrame, lookups: Sequence[Lookup] = ()
) -> None:
    """Append the rows from each new id's first delivery, attaching keys from ``lookups``."""
    table.append(attach_keys(select_new_rows(deliveries, table.read()), lookups))


def append_new_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the delivered customers whose id is ``NOT IN`` the work table; return the table."""
    source = SourceFolder(spark, source_dir)
    table = _init_work_table(CUSTOMER, source.table(CUSTOMER))
    table.append(select_new_rows_not_in(source.deliveries(CUSTOMER), table.read()))
    return table.read()


@scratch_scope()
def append_new_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append new products that have a loaded subcategory, attaching its key; return the table."""
    source = SourceFolder(spark, source_dir)
    lookups = build_source_lookups(source, PRODUCT.parents, reused=True)
    initial_df = resolve_keys(source.table(PRODUCT).where("id IS NOT NULL"), lookups)
    table = _init_work_table(PRODUCT, initial_df)
    append_new_ids(table, resolve_keys(source.deliveries(PRODUCT), lookups))
    return table.read()


@scratch_scope()
def append_new_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append new sales with any keys that resolve, ignoring corrections; return the new rows."""
    source = SourceFolder(spark, source_dir)
    lookups = build_source_lookups(source, SALES.parents, reused=True)
    initial_df = attach_keys(source.table(SALES).where("id IS NOT NULL"), lookups)
    table = _init_work_table(SALES, initial_df)
    append_new_ids(table, source.deliveries(SALES), lookups)
    return table.read().where("appended_at IS NOT NULL")


def _init_work_table(entity: Entity, df: DataFrame) -> Table:
    table = Warehouse.fresh(df.sparkSession).work.table(entity.name)
    table.replace(df.withColumn("appended_at", F.lit(None).cast(TIME)))
    return table
