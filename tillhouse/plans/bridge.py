"""The location bridge table: one row per sale, with its store, region and country."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import COUNTRY, LOCATION_HIERARCHY, REGION, SALES, STORE
from tillhouse.model.specs import EXTRACTED_AT, TIME, Entity
from tillhouse.operators.append import select_new_rows
from tillhouse.operators.identity import deduplicate_rows
from tillhouse.operators.lookups import flatten_levels
from tillhouse.operators.merge import merge
from tillhouse.operators.numbering import continue_numbering, number_rows
from tillhouse.operators.skew import skew_join
from tillhouse.plans.load import merge_deliveries
from tillhouse.runtime.scratch import materialize, materialize_if_large, scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

TableReader = Callable[[Entity], DataFrame]

_HIERARCHY_COLUMNS = ["store_id", "region_id", "country_id"]

# Deliveries have no bridge ids, so the sale id is the merge key.
_BRIDGE_BY_SALE = replace(LOCATION_HIERARCHY, fields=LOCATION_HIERARCHY.fields[1:])


def build_store_hierarchy(read_table: TableReader) -> DataFrame:
    """Return store, region and country ids for stores that pass id validation at every level."""
    levels = [
        (entity.name, deduplicate_rows(read_table(entity)))
        for entity in (STORE, REGION, COUNTRY)
    ]
    return flatten_levels(levels).select(*_HIERARCHY_COLUMNS)


def attach_sale_locations(
    sales: DataFrame, chains: DataFrame, *group_columns: str
) -> DataFrame:
    """Return ``sales_id`` and location ids for sales with a valid id and a store in ``chains``.

    Ids are validated and deduplicated within ``group_columns``, which are kept in the output.
    """
    valid_sales = deduplicate_rows(sales, ["id", *group_columns], stored=True).select(
        "id", "store_id", *group_columns
    )
    sale_locations = skew_join(
        valid_sales, chains, ["store_id"], "inner", keys_like=sales
    )
    return sale_locations.select(
        F.col("id").alias("sales_id"), *_HIERARCHY_COLUMNS, *group_columns
    )


def derive_bridge(read_table: TableReader) -> DataFrame:
    """Build the bridge from a full extract, numbering ``location_id`` from 1 by ``sales_id``."""
    sale_locations = attach_sale_locations(
        read_table(SALES), build_store_hierarchy(read_table)
    )
    return number_rows(
        materialize_if_large(sale_locations), "location_id", ["sales_id"]
    )


@scratch_scope()
def extend_bridge(bridge: Table, deliveries: DataFrame, chains: DataFrame) -> None:
    """Append new sales to the bridge, continuing its numbering by delivery and then by sale id."""
    existing = bridge.read()
    sale_locations = attach_sale_locations(deliveries, chains, EXTRACTED_AT)
    new_rows = materialize(
        select_new_rows(materialize(sale_locations), existing, "sales_id")
    )
    bridge.append(
        continue_numbering(
            new_rows, existing, "location_id", [EXTRACTED_AT, "sales_id"]
        )
    )


@scratch_scope()
def merge_bridge(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert delivered sales into the bridge, if it exists. Run after merging the sales target.

    A sale requires a loaded store but no product. Inserted rows take their store hierarchy's ids
    and surrogate keys from the target tables. Existing rows have only their keys updated.
    """
    if not warehouse.target_of(LOCATION_HIERARCHY).table.exists():
        return
    stores, regions = (warehouse.target_of(entity).read() for entity in (STORE, REGION))
    levels = [
        (STORE.name, stores.select("id", "region_id")),
        (REGION.name, regions.select("id", "country_id")),
    ]
    # Keep the other sales columns until validation, which uses them to detect conflicting rows.
    sales = deliveries.withColumnRenamed("id", "sales_id")
    sale_locations = skew_join(sales, materialize(flatten_levels(levels)), ["store_id"])
    merge_deliveries(
        warehouse, _BRIDGE_BY_SALE, sale_locations, upsert=_merge_and_number
    )


def _merge_and_number(
    bridge: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Merge changes, assigning new rows bridge ids at a fixed offset from their surrogate keys."""
    id_offset = bridge.agg(F.max("id") - F.max(entity.key)).first()[0] or 0
    bridge_id = F.coalesce("id", F.col(entity.key) + id_offset)
    return merge(bridge, changes, entity).withColumn("id", bridge_id)


def build_location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the location bridge, with numbering that is independent of input order."""
    bridge = derive_bridge(SourceFolder(spark, source_dir).table)
    return Warehouse.fresh(spark).source.table(LOCATION_HIERARCHY.name).replace(bridge)


def auto_number_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bridge, then append newly delivered sales without renumbering existing rows.

    ``appended_at`` is the time of a row's delivery, or null for rows from the full extract.
    """
    source = SourceFolder(spark, source_dir)
    bridge = Warehouse.fresh(spark).source.table(LOCATION_HIERARCHY.name)
    bridge.replace(
        derive_bridge(source.table).withColumn("appended_at", F.lit(None).cast(TIME))
    )
    extend_bridge(bridge, source.deliveries(SALES), build_store_hierarchy(source.table))
    return bridge.read()
