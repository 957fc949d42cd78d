"""Upsert jobs: load a target from the full extract, then merge its later deliveries into it."""

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.retail import (
    CUSTOMER,
    FULL_EXTRACT_TIME,
    PRODUCT,
    SALE_LOCATION,
    SALES,
)
from tillhouse.model.specs import Entity
from tillhouse.operators.frames import project
from tillhouse.operators.skew import skew_join
from tillhouse.plans.bridge import build_store_hierarchy
from tillhouse.plans.load import merge_deliveries, replace_target
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.threads import side_by_side
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import source_lookup
from tillhouse.sources.warehouse import Warehouse


def merge_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert products. New rows are inserted inactive; matched rows are updated and activated."""
    source = SourceFolder(spark, source_dir)
    return _load_and_merge(
        source, PRODUCT, source.table(PRODUCT), source.deliveries(PRODUCT)
    )


def merge_restamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert customers as active. On a match, set both audit timestamps to the delivery time."""
    source = SourceFolder(spark, source_dir)
    return _load_and_merge(
        source, CUSTOMER, source.table(CUSTOMER), source.deliveries(CUSTOMER)
    )


def merge_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected sales using the dimensions of the full extract."""
    source = SourceFolder(spark, source_dir)
    return _load_and_merge(source, SALES, source.table(SALES), source.deliveries(SALES))


@scratch_scope()
def merge_keys_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the location bridge. A store change updates a sale's surrogate keys, not its ids."""
    source = SourceFolder(spark, source_dir)
    hierarchy = materialize(build_store_hierarchy(source.table))

    def add_levels(sales: DataFrame) -> DataFrame:
        # Keep the other sales columns: validation needs them to detect conflicting duplicates.
        return skew_join(
            sales.withColumnRenamed("id", "sales_id"), hierarchy, ["store_id"]
        )

    extract = add_levels(source.table(SALES))
    deliveries = add_levels(source.deliveries(SALES))
    return _load_and_merge(source, SALE_LOCATION, extract, deliveries)


@scratch_scope()
def _load_and_merge(
    source: SourceFolder, entity: Entity, extract: DataFrame, deliveries: DataFrame
) -> DataFrame:
    warehouse = Warehouse.fresh(source.spark)
    with side_by_side(source.spark) as submit:
        futures = [
            submit(source_lookup, source, parent, True) for parent in entity.parents
        ]
        replace_target(
            warehouse, entity, extract, FULL_EXTRACT_TIME, map(Future.result, futures)
        )
    merge_deliveries(
        warehouse, entity, deliveries, [future.result() for future in futures]
    )
    return project(warehouse.target_of(entity).read(), entity.target_schema)
