"""Sessionize sales into visits per customer and store, with at most 30 minutes between sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.calendar import year_month_label
from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.model.retail import SALES
from tillhouse.operators.frames import drop_null_rows
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import (
    YEAR_MONTH,
    MonthPartitionedTable,
    collect_distinct_months,
)
from tillhouse.sources.pruning import overlaps_days_of
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    batch_commit_metadata,
    is_batch_committed,
    start_stream,
)

GAP_MINUTES = 30

_GAP = f"INTERVAL {GAP_MINUTES} MINUTES"
_VISIT_KEY_COLUMNS = ["customer_id", "store_id"]


class CustomerVisits:
    """Maintains a table of visits. A late-arriving sale can extend an existing visit or merge two.

    Each batch is pre-aggregated into 30-minute slots, which are too short to contain a session gap.
    This caps each customer and store window partition at 48 rows per day, even for a hot key such
    as a house account.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.visits = MonthPartitionedTable(warehouse.reports.table("customer_visits"))
        self.checkpoint = warehouse.stream_checkpoint("customer_visits")

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.visits.create_if_missing(_aggregate_time_slots(sales).schema)
        return start_stream(sales, self.checkpoint, self.store, trigger_interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.visits.table, batch_id):
            return
        slots = materialize(_aggregate_time_slots(batch))
        months = collect_distinct_months(slots)
        if months and self.visits.table.partition_values():
            months |= collect_distinct_months(self._within_reach(slots))
        existing = self.visits.read_months(months)
        affected_keys = slots.select(*_VISIT_KEY_COLUMNS).distinct()
        merged = _sessionize(
            skew_join(
                existing, affected_keys, _VISIT_KEY_COLUMNS, "left_semi"
            ).unionByName(slots)
        )
        unchanged = skew_join(existing, affected_keys, _VISIT_KEY_COLUMNS, "left_anti")
        self.visits.replace_months(
            unchanged.unionByName(merged), months, batch_commit_metadata(batch_id)
        )

    def read(self) -> DataFrame:
        return self.visits.read().drop(YEAR_MONTH)

    def _within_reach(self, slots: DataFrame) -> DataFrame:
        """Return existing visits that may merge with a slot. They can start in an earlier month."""
        time_bounds = slots.groupBy(*_VISIT_KEY_COLUMNS).agg(
            F.expr(f"min(visit_start) - {_GAP} AS earliest"),
            F.expr(f"max(visit_end) + {_GAP} AS latest"),
        )
        # A slot padded by the gap spans less than a day, so its endpoints cover every date it overlaps.
        endpoints = F.expr(f"explode(array(visit_start - {_GAP}, visit_end + {_GAP}))")
        candidates = self.visits.read().where(
            overlaps_days_of(slots, endpoints, "visit_start", "visit_end")
        )
        return candidates.join(time_bounds, _VISIT_KEY_COLUMNS).where(
            "visit_end >= earliest AND visit_start <= latest"
        )


def _aggregate_time_slots(sales: DataFrame) -> DataFrame:
    segments = drop_null_rows(
        sales, *_VISIT_KEY_COLUMNS, "transaction_time"
    ).selectExpr(
        *_VISIT_KEY_COLUMNS,
        "transaction_time AS visit_start",
        "transaction_time AS visit_end",
        "1L AS sale_count",
        "amount AS total_amount",
        "to_date(transaction_time) AS day",
        f"(hour(transaction_time) * 60 + minute(transaction_time)) DIV {GAP_MINUTES} AS slot",
    )
    return _aggregate_segments(segments, "day", "slot")


def _sessionize(segments: DataFrame) -> DataFrame:
    """Merge visit segments that overlap or fall within the session gap of each other."""
    window = Window.partitionBy(*_VISIT_KEY_COLUMNS).orderBy("visit_start")
    max_previous_end = F.max("visit_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_visit_id = segments.withColumn("ended", max_previous_end).withColumn(
        "visit", F.count_if(F.expr(f"visit_start > ended + {_GAP}")).over(window)
    )
    return _aggregate_segments(with_visit_id, "visit")


def _aggregate_segments(segments: DataFrame, *group_columns: str) -> DataFrame:
    aggregated = segments.groupBy(*_VISIT_KEY_COLUMNS, *group_columns).agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("sale_count").alias("sale_count"),
        money_sum_or_zero("total_amount").alias("total_amount"),
    )
    return aggregated.drop(*group_columns).withColumn(
        YEAR_MONTH, year_month_label("visit_start")
    )


def stream_customer_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize the sales stream by customer and store. Return all visits, including open ones."""
    job = CustomerVisits(Warehouse.fresh(spark))
    job.start(SourceFolder(spark, source_dir).table_stream(SALES)).awaitTermination()
    return job.read()
