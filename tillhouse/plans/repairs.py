"""Jobs that backfill, reprocess or remap stored sales after their dimensions change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import current_load_time
from tillhouse.model.retail import CUSTOMER, FULL_EXTRACT_TIME, PRODUCT, SALES
from tillhouse.model.specs import ARRIVED_AT, TIME, Entity, Parent
from tillhouse.operators.frames import union_all
from tillhouse.operators.identity import get_current_rows, deduplicate_rows
from tillhouse.operators.lookups import Lookup, attach_keys
from tillhouse.operators.screening import get_accepted_rows
from tillhouse.operators.skew import skew_join
from tillhouse.plans.load import merge_deliveries, replace_target
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.runtime.threads import run_concurrently
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import BatchPartitionedTable
from tillhouse.sources.members import build_source_lookups
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_LATE_CUSTOMER = "late_customer"


@dataclass(frozen=True)
class LateCustomerSales:
    """A sales table with a dedicated partition for sales whose customer was unknown at load time.

    Backfilling their keys rewrites only that partition, regardless of table size.
    """

    table: Table

    def load(self, sales: DataFrame, customers: Lookup) -> None:
        """Write the sales that pass id validation, resolving keys for known customers."""
        is_late = F.expr("customer_id IS NOT NULL AND customer_key IS NULL")
        cols = {"resolved_at": F.lit(None).cast(TIME), _LATE_CUSTOMER: is_late}
        self.table.replace(
            _build_keyed_sales(sales, customers).withColumns(cols), _LATE_CUSTOMER
        )

    def late(self) -> DataFrame:
        """Return sales whose customer was unknown at load time, including backfilled ones."""
        return self.table.read().where(_LATE_CUSTOMER)

    def backfill(self, customers: Lookup) -> None:
        """Backfill keys that now resolve, setting ``resolved_at`` to the customer arrival time."""
        keys = customers.keys_by_id(ARRIVED_AT).withColumnRenamed(
            ARRIVED_AT, "resolved_at"
        )
        late_sales = self.late()
        unresolved = late_sales.where("customer_key IS NULL").drop(
            "customer_key", "resolved_at"
        )
        backfilled = skew_join(unresolved, keys, ["customer_id"])
        updated = late_sales.where("customer_key IS NOT NULL").unionByName(backfilled)
        self.table.draft_partitions(updated, _LATE_CUSTOMER, [True]).publish()


@dataclass(frozen=True)
class SalesWithQuarantine:
    """A sales fact table and a quarantine table for sales whose product is not loaded yet."""

    fact: BatchPartitionedTable
    held: Table

    def load(self, sales: DataFrame, products: Lookup) -> None:
        """Load the sales that pass id validation, quarantining those with no matching product."""
        accepted = get_accepted_rows(sales, ["id"], [products])
        self.fact.restart(accepted.withColumn("released_at", F.lit(None).cast(TIME)))
        unmatched = skew_join(sales, self.fact.read().select("id"), ["id"], "left_anti")
        self.held.replace(
            deduplicate_rows(unmatched).withColumn("reason", F.lit("no_product"))
        )

    def retry(self, products: Lookup) -> None:
        """Move quarantined sales whose product is now loaded into the fact table, exactly once.

        The batch id is the quarantine table's version, which changes only after the sales are
        removed from quarantine. Rerunning an interrupted retry therefore overwrites the same batch.
        """
        keys = products.keys_by_id(ARRIVED_AT).withColumnRenamed(
            ARRIVED_AT, "released_at"
        )
        quarantined = self.held.read()
        joined = skew_join(quarantined, keys, ["product_id"])
        self.fact.add(
            joined.where("product_key IS NOT NULL").drop("reason"), self.held.version()
        )
        self.held.replace(
            joined.where("product_key IS NULL").select(*quarantined.columns)
        )


def remap_keys(fact: Table, lookup: Lookup) -> None:
    """Rewrite a table with a reloaded parent's keys, keeping the previous keys in ``old_<key>``.

    Rows are joined on the natural key, so a previously null surrogate key may now resolve.
    """
    old_key = f"old_{lookup.key}"
    fact_df = fact.read().drop(old_key).withColumnRenamed(lookup.key, old_key)
    fact.replace(attach_keys(fact_df, [lookup]), fact.partition_column(), fact.note())


def backfill_late_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales, then backfill the keys of late-arriving customers.

    Returns the sales whose customer was initially unknown, with a null key if still unresolved.
    """
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.fresh(spark)
    sales = LateCustomerSales(warehouse.work.table(SALES.name))
    replace_target(warehouse, CUSTOMER, source.table(CUSTOMER), FULL_EXTRACT_TIME)
    initial_lookup = _build_target_lookup(warehouse, CUSTOMER)
    run_concurrently(
        spark,
        lambda: sales.load(source.table(SALES), initial_lookup),
        lambda: merge_deliveries(warehouse, CUSTOMER, source.deliveries(CUSTOMER)),
    )
    sales.backfill(_build_target_lookup(warehouse, CUSTOMER))
    return sales.late().select("id", "customer_id", "customer_key", "resolved_at")


@scratch_scope()
def retry_rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine sales with no matching product, then release those whose product arrives later.

    Returns every sale that was quarantined, with its ``status``: ``released`` or still ``held``.
    """
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.fresh(spark)
    fact = BatchPartitionedTable(warehouse.work.table(SALES.name))
    quarantine = warehouse.quarantine.table(SALES.name)
    sales = SalesWithQuarantine(fact, quarantine)
    parent_lookups = build_source_lookups(source, PRODUCT.parents, reused=True)
    replace_target(
        warehouse, PRODUCT, source.table(PRODUCT), FULL_EXTRACT_TIME, parent_lookups
    )
    initial_lookup = _build_target_lookup(warehouse, PRODUCT)
    run_concurrently(
        spark,
        lambda: sales.load(source.table(SALES), initial_lookup),
        lambda: merge_deliveries(
            warehouse, PRODUCT, source.deliveries(PRODUCT), parent_lookups
        ),
    )
    sales.retry(_build_target_lookup(warehouse, PRODUCT))
    released = (
        fact.read()
        .where("released_at IS NOT NULL")
        .withColumn("status", F.lit("released"))
    )
    results = union_all(
        [released, quarantine.read().withColumn("status", F.lit("held"))]
    )
    return results.select(
        "id", "product_id", "amount", "status", "product_key", "released_at"
    )


def remap_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales, fully reload the customers, and remap the sales to the new surrogate keys."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.fresh(spark)
    sales = warehouse.work.table(SALES.name)
    replace_target(warehouse, CUSTOMER, source.table(CUSTOMER), FULL_EXTRACT_TIME)
    initial_lookup = _build_target_lookup(warehouse, CUSTOMER)
    all_customers = get_current_rows(
        source.table(CUSTOMER), source.deliveries(CUSTOMER)
    )
    run_concurrently(
        spark,
        lambda: sales.replace(_build_keyed_sales(source.table(SALES), initial_lookup)),
        lambda: _reload(warehouse, CUSTOMER, all_customers),
    )
    remap_keys(sales, _build_target_lookup(warehouse, CUSTOMER))
    return sales.read().select("id", "customer_id", "old_customer_key", "customer_key")


def _build_keyed_sales(sales: DataFrame, lookup: Lookup) -> DataFrame:
    return attach_keys(deduplicate_rows(sales, stored=True), [lookup], keys_like=sales)


def _reload(warehouse: Warehouse, entity: Entity, df: DataFrame) -> None:
    staged = warehouse.staging.table(entity.name).replace(df)
    replace_target(warehouse, entity, staged, current_load_time())


def _build_target_lookup(warehouse: Warehouse, entity: Entity) -> Lookup:
    return Lookup(Parent(entity), warehouse.target_of(entity).read())
