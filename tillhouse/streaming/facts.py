"""Append a stream of sales to a fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.retail import SALES
from tillhouse.model.specs import TEXT
from tillhouse.operators.lookups import Lookup, resolve_keys
from tillhouse.operators.screening import with_rejection_reason
from tillhouse.runtime.threads import run_concurrently
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import BatchPartitionedTable
from tillhouse.sources.members import build_source_lookups
from tillhouse.sources.pruning import within_range_of
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream, deduplicate_against_history


class SalesResolver:
    """Appends sales with their dimension keys, dropping duplicates however late they arrive.

    Sales with a null id or no matching store or product are deduplicated and quarantined.
    """

    def __init__(self, warehouse: Warehouse, lookups: Sequence[Lookup]) -> None:
        self.lookups = lookups
        self.fact = BatchPartitionedTable(warehouse.target.table("streamed_sales"))
        self.rejected = BatchPartitionedTable(
            warehouse.quarantine.table("streamed_sales")
        )
        self.checkpoint = warehouse.stream_checkpoint("sales_resolver")

    def start(
        self, sales: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self.fact.create_if_missing(SALES.work_schema)
        self.rejected.create_if_missing(SALES.schema.add("reason", TEXT))
        return start_stream(sales, self.checkpoint, self.store, trigger_interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self.fact.add(self._resolved(batch, batch_id), batch_id),
            lambda: self.rejected.add(self._unresolved(batch, batch_id), batch_id),
        )

    def read(self) -> DataFrame:
        return self.fact.read()

    def _resolved(self, batch: DataFrame, batch_id: int) -> DataFrame:
        new_sales = deduplicate_against_history(
            batch.where("id IS NOT NULL"), batch_id, self.fact, _id_range_filter
        )
        return resolve_keys(new_sales, self.lookups, keys_like=batch)

    def _unresolved(self, batch: DataFrame, batch_id: int) -> DataFrame:
        invalid_sales = with_rejection_reason(batch, "id", self.lookups).where(
            "reason IS NOT NULL"
        )
        return deduplicate_against_history(
            invalid_sales, batch_id, self.rejected, _id_range_filter
        )


def _id_range_filter(sales: DataFrame) -> Column:
    return within_range_of(sales, "id")


def stream_resolve_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales into a fact table, dropping duplicates and attaching dimension keys."""
    source = SourceFolder(spark, source_dir)
    job = SalesResolver(
        Warehouse.fresh(spark), build_source_lookups(source, SALES.parents, reused=True)
    )
    job.start(source.table_stream(SALES)).awaitTermination()
    return job.read()
