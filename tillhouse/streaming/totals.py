"""Streaming sales aggregations that handle arbitrarily late and out-of-order data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import hour_start, month_start_date, year_month_label
from tillhouse.functions.measures import money_sum, money_sum_or_zero, sum_or_zero
from tillhouse.model.retail import SALES
from tillhouse.model.specs import EXTRACTED_AT, TEXT, TIME
from tillhouse.operators.frames import union_all
from tillhouse.operators.identity import get_latest_rows
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.threads import run_concurrently
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import (
    YEAR_MONTH,
    BatchPartitionedTable,
    MonthPartitionedTable,
    collect_distinct_months,
)
from tillhouse.sources.pruning import on_days_of, within_range_of
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    batch_commit_metadata,
    is_batch_committed,
    start_stream,
    deduplicate_against_history,
)


class MonthlyTotals:
    """Aggregates sale count and amount by month. The state store holds only one row per month."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.report = warehouse.reports.table("streamed_monthly_sales")
        self.checkpoint = warehouse.stream_checkpoint("monthly_totals")

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        totals = sales.groupBy(month_start_date("transaction_time").alias("month")).agg(
            F.count("*").alias("sale_count"),
            money_sum("amount").alias("total_sales_amount"),
        )
        self.report.create_if_missing(totals.schema)
        return start_stream(
            totals,
            self.checkpoint,
            self.store,
            trigger_interval,
            output_mode="complete",
        )

    def store(self, totals: DataFrame, batch_id: int) -> None:
        self.report.replace(totals.repartition(1), note=batch_commit_metadata(batch_id))

    def read(self) -> DataFrame:
        return self.report.read()


class CorrectedStoreTotals:
    """Maintains totals per store and month using only the latest version of each sale.

    A ledger stores the versions by batch. For each sale id in a batch, the previous latest version
    is retracted from the totals and the current latest version is added.
    """

    # Versions of a sale are ordered by extraction time, with ties broken by these columns.
    _TIE_BREAKERS = ("amount", "quantity", "store_id", "transaction_time")

    def __init__(self, warehouse: Warehouse) -> None:
        self.ledger = BatchPartitionedTable(warehouse.work.table("store_totals_ledger"))
        self.report = warehouse.reports.table("corrected_store_totals")
        self.checkpoint = warehouse.stream_checkpoint("corrected_store_totals")

    def start(
        self,
        extract: DataFrame,
        changes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Aggregate the full ``extract`` if the report does not exist, then stream ``changes``."""
        if not self.report.exists():
            snapshot = extract.withColumn(EXTRACTED_AT, F.lit(None).cast(TIME))
            self.ledger.restart(self._best_versions(snapshot))
            self.report.replace(self._add_up(self._signed(self.ledger.read(), 1)))
        return start_stream(changes, self.checkpoint, self.store, trigger_interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.report, batch_id):
            return
        self.ledger.add(self._best_versions(batch), batch_id)
        incoming = self.ledger.read_batch(batch_id)
        candidates = self.ledger.read_before(batch_id).where(
            within_range_of(incoming, "id")
        )
        previous = materialize(
            get_latest_rows(candidates.join(incoming, "id", "left_semi"))
        )
        current = get_latest_rows(previous.unionByName(incoming))
        partial_totals = [
            self.report.read(),
            self._signed(previous, -1),
            self._signed(current, 1),
        ]
        self.report.replace(
            self._add_up(union_all(partial_totals)),
            note=batch_commit_metadata(batch_id),
        )

    def read(self) -> DataFrame:
        return self.report.read()

    def _best_versions(self, sales: DataFrame) -> DataFrame:
        sales_with_id = sales.where("id IS NOT NULL")
        return get_latest_rows(
            sales_with_id.select("id", EXTRACTED_AT, *self._TIE_BREAKERS)
        )

    @staticmethod
    def _signed(sales: DataFrame, sign: int) -> DataFrame:
        return sales.select(
            "store_id",
            year_month_label("transaction_time").alias(YEAR_MONTH),
            F.lit(sign).alias("sale_count"),
            (F.col("quantity") * sign).alias("total_quantity"),
            (F.col("amount") * sign).alias("total_amount"),
        )

    @staticmethod
    def _add_up(partial_totals: DataFrame) -> DataFrame:
        totals = partial_totals.groupBy("store_id", YEAR_MONTH).agg(
            F.sum("sale_count").alias("sale_count"),
            sum_or_zero("total_quantity").alias("total_quantity"),
            money_sum_or_zero("total_amount").alias("total_amount"),
        )
        return totals.where(totals.sale_count > 0)


class HourlyStoreSales:
    """Maintains distinct sale and customer counts and revenue per store and clock hour.

    Distinct counts are not additive, so the deduplicated sales are stored and used to recompute
    each hour affected by a batch.
    """

    _HOUR = ("store_id", "hour_start")

    def __init__(self, warehouse: Warehouse) -> None:
        self.seen = BatchPartitionedTable(warehouse.work.table("hourly_sales_seen"))
        self.rejected = BatchPartitionedTable(
            warehouse.quarantine.table("hourly_sales")
        )
        self.report = MonthPartitionedTable(
            warehouse.reports.table("hourly_store_sales")
        )
        self.checkpoint = warehouse.stream_checkpoint("hourly_store_sales")

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.seen.create_if_missing(SALES.schema.add("hour_start", TIME))
        self.rejected.create_if_missing(SALES.schema.add("reason", TEXT))
        self.report.create_if_missing(self._totals(self.seen.read()).schema)
        return start_stream(sales, self.checkpoint, self.store, trigger_interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        event_time = F.col("transaction_time")
        reason = F.when(F.isnull("store_id"), "no_store").when(
            event_time.isNull(), "no_time"
        )
        valid_sales = batch.where(reason.isNull()).withColumn(
            "hour_start", hour_start(event_time)
        )
        invalid_sales = batch.where(reason.isNotNull()).withColumn("reason", reason)
        run_concurrently(
            batch.sparkSession,
            lambda: self.seen.add(
                deduplicate_against_history(
                    valid_sales, batch_id, self.seen, self._same_days
                ),
                batch_id,
            ),
            lambda: self.rejected.add(invalid_sales, batch_id),
        )
        self._revise_hours(batch_id)

    def read(self) -> DataFrame:
        return self.report.read().drop(YEAR_MONTH)

    def _revise_hours(self, batch_id: int) -> None:
        """Recompute the hours affected by a batch from its sales and those of earlier batches."""
        sales = self.seen.read_batch(batch_id)
        months = collect_distinct_months(
            sales.select(year_month_label("hour_start").alias(YEAR_MONTH))
        )
        affected_hours = sales.select(*self._HOUR).distinct()
        if self.seen.has_rows_before(batch_id):
            affected_hours = materialize(affected_hours)
            candidates = self.seen.read_before(batch_id).where(
                self._same_days(affected_hours)
            )
            sales = sales.unionByName(
                skew_join(candidates, affected_hours, self._HOUR, "left_semi")
            )
        unchanged = self.report.read_months(months).join(
            affected_hours, affected_hours.columns, "left_anti"
        )
        self.report.replace_months(unchanged.unionByName(self._totals(sales)), months)

    @staticmethod
    def _same_days(df: DataFrame) -> Column:
        return on_days_of(df, "hour_start")

    def _totals(self, sales: DataFrame) -> DataFrame:
        totals = sales.groupBy(*self._HOUR).agg(
            F.count("*").alias("sale_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_sum_or_zero("amount").alias("total_amount"),
        )
        return totals.withColumn(YEAR_MONTH, year_month_label("hour_start"))


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales into the monthly report. Late-arriving rows are never dropped."""
    job = MonthlyTotals(Warehouse.fresh(spark))
    job.start(SourceFolder(spark, source_dir).table_stream(SALES)).awaitTermination()
    return job.read()


def stream_corrected_store_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the full extract by store and month, then stream in new and corrected sales."""
    source = SourceFolder(spark, source_dir)
    job = CorrectedStoreTotals(Warehouse.fresh(spark))
    job.start(source.table(SALES), source.delivery_stream(SALES)).awaitTermination()
    return job.read()


def stream_hourly_store_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the sales stream and aggregate it by store and hour."""
    job = HourlyStoreSales(Warehouse.fresh(spark))
    job.start(SourceFolder(spark, source_dir).table_stream(SALES)).awaitTermination()
    return job.read()
