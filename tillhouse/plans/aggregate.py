"""An incrementally maintained sales aggregate by store, product and month."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import load_timestamp, year_month_label
from tillhouse.functions.measures import money_sum
from tillhouse.model.retail import FULL_EXTRACT_TIME, SALES
from tillhouse.model.specs import EXTRACTED_AT, TIME
from tillhouse.operators.frames import union_all
from tillhouse.operators.identity import (
    get_latest_rows,
    deduplicate_per_delivery,
    deduplicate_rows,
)
from tillhouse.plans.deliveries import is_pending, pending_deliveries
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import (
    YEAR_MONTH,
    BatchPartitionedTable,
    MonthPartitionedTable,
    collect_distinct_months,
)
from tillhouse.sources.warehouse import Warehouse

_GROUP_COLUMNS = ["store_id", "product_id", YEAR_MONTH]


@dataclass(frozen=True)
class MonthAggregate:
    """The monthly aggregate and a ledger of each sale version's contribution to it.

    Each delivery is written to the ledger first, and the aggregate is then updated from the ledger.
    Both tables checkpoint their progress, so a failure between the two writes neither loses nor
    double-counts data.
    """

    totals: MonthPartitionedTable
    ledger: BatchPartitionedTable

    def read(self) -> DataFrame:
        columns = [
            *_GROUP_COLUMNS,
            "sale_count",
            "total_quantity",
            "total_amount",
            "updated_at",
        ]
        return self.totals.read().select(*columns)

    def start(self, sales: DataFrame, load_time: datetime) -> None:
        """Rebuild the ledger and the aggregate from a full extract."""
        initial_sales = deduplicate_rows(sales).withColumn(
            EXTRACTED_AT, F.lit(None).cast(TIME)
        )
        self.ledger.restart(_build_ledger_entries(initial_sales))
        deltas = _signed_contributions(
            self.ledger.read(), F.lit(1), load_timestamp(load_time)
        )
        self.totals.replace(
            _add_up(deltas.withColumn("updated_at", F.lit(None).cast(TIME)))
        )

    @scratch_scope()
    def apply(self, deliveries: DataFrame) -> None:
        """Apply pending deliveries, reading only the affected month partitions."""
        pending = pending_deliveries(deliveries, self.ledger.table)
        if pending:
            entries = _build_ledger_entries(deduplicate_per_delivery(pending.rows))
            self.ledger.add(entries, self.ledger.table.version(), pending.note)
        if self.totals.table.note() != self.ledger.table.note():
            deltas = materialize(self._pending_contributions())
            months = collect_distinct_months(deltas)
            updated_totals = _add_up(
                union_all([self.totals.read_months(months), deltas])
            )
            self.totals.replace_months(updated_totals, months, self.ledger.table.note())

    def _pending_contributions(self) -> DataFrame:
        """Return deltas that add each pending sale version and retract the one it supersedes."""
        entries = self.ledger.read()
        is_new = F.coalesce(is_pending(self.totals.table), F.lit(False))
        pending = entries.where(is_pending(self.totals.table))
        applied = get_latest_rows(
            entries.where(~is_new).join(pending, "id", "left_semi")
        )
        version_window = Window.partitionBy("id").orderBy(
            F.asc_nulls_first(EXTRACTED_AT)
        )
        versions = applied.unionByName(pending).withColumn(
            "replaced_at", F.lead(EXTRACTED_AT).over(version_window)
        )
        sign = is_new.cast("int") - F.isnotnull("replaced_at").cast("int")
        return _signed_contributions(
            versions, sign, F.coalesce("replaced_at", EXTRACTED_AT)
        )


def _build_ledger_entries(sales: DataFrame) -> DataFrame:
    with_month = sales.withColumn(YEAR_MONTH, year_month_label("transaction_time"))
    return with_month.select("id", *_GROUP_COLUMNS, "quantity", "amount", EXTRACTED_AT)


def _signed_contributions(
    entries: DataFrame, sign: Column, touched_at: Column
) -> DataFrame:
    """Return signed measures and non-null counts, so a sum becomes null once no values remain."""
    return entries.select(
        *_GROUP_COLUMNS,
        sign.cast("bigint").alias("sale_count"),
        (sign * F.col("quantity")).alias("total_quantity"),
        (sign * F.col("amount")).alias("total_amount"),
        (sign * F.isnotnull("quantity").cast("bigint")).alias("quantity_count"),
        (sign * F.isnotnull("amount").cast("bigint")).alias("amount_count"),
        touched_at.alias("touched_at"),
    )


def _add_up(partial_totals: DataFrame) -> DataFrame:
    """Sum existing totals and deltas by group. Groups without deltas keep their ``updated_at``."""
    totals = partial_totals.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("sale_count").alias("sale_count"),
        F.when(F.sum("quantity_count") > 0, F.sum("total_quantity")).alias(
            "total_quantity"
        ),
        F.when(F.sum("amount_count") > 0, money_sum("total_amount")).alias(
            "total_amount"
        ),
        F.sum("quantity_count").alias("quantity_count"),
        F.sum("amount_count").alias("amount_count"),
        F.coalesce(F.max("touched_at"), F.max("updated_at")).alias("updated_at"),
    )
    return totals.where(totals.sale_count > 0)


def maintain_month_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the full extract, then incrementally apply new, late-arriving and corrected sales.

    ``updated_at`` is the time of the latest delivery that added or replaced a sale in the group.
    """
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.fresh(spark)
    aggregate = MonthAggregate(
        totals=MonthPartitionedTable(warehouse.reports.table("month_aggregate")),
        ledger=BatchPartitionedTable(warehouse.work.table("month_aggregate_ledger")),
    )
    aggregate.start(source.table(SALES), FULL_EXTRACT_TIME)
    aggregate.apply(source.deliveries(SALES))
    return aggregate.read()
