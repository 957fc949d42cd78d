"""Upsert a stream of customer changes into a dimension table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.retail import CUSTOMER
from tillhouse.model.specs import EXTRACTED_AT, TIME
from tillhouse.operators.identity import get_latest_rows
from tillhouse.operators.numbering import continue_numbering, number_rows
from tillhouse.runtime.scratch import materialize, materialize_if_large, scratch_scope
from tillhouse.runtime.sizing import count_if_large
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import KeyPartitionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream

_LAST_EXTRACTED_AT = "last_extracted_at"


class CustomerMerge:
    """Maintains the latest row for each customer under a stable surrogate key.

    Rows are compared by extraction time, then by names and address. Keeping the greater of two
    rows is order-independent and idempotent, so out-of-order changes and batch replays are safe.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.dimension = KeyPartitionedTable(
            warehouse.target.table("streamed_customer"), CUSTOMER.key, "id"
        )
        self.checkpoint = warehouse.stream_checkpoint("customer_merge")

    @scratch_scope()
    def start(
        self,
        extract: DataFrame,
        changes: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Load the full ``extract`` if the dimension does not exist, then stream ``changes``."""
        if not self.dimension.table.exists():
            snapshot = extract.withColumn(EXTRACTED_AT, F.lit(None).cast(TIME))
            latest = materialize_if_large(_get_latest_changes(snapshot))
            keyed = number_rows(latest, CUSTOMER.key, ["id"])
            self.dimension.draft(keyed, count_if_large(latest)).publish()
        return start_stream(changes, self.checkpoint, self.store, trigger_interval)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(_get_latest_changes(batch))
        self.dimension.draft_change(
            updates, lambda existing: _upsert(existing, updates)
        ).publish()

    def read(self) -> DataFrame:
        return self.dimension.read()


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest = get_latest_rows(changes.where("id IS NOT NULL"))
    return latest.withColumnRenamed(EXTRACTED_AT, _LAST_EXTRACTED_AT)


def _upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    version = F.struct(_LAST_EXTRACTED_AT, *CUSTOMER.attributes)
    updated = (
        existing.join(updates.select("id", version.alias("incoming")), "id", "left")
        .select(CUSTOMER.key, "id", F.greatest(version, "incoming").alias("newest"))
        .select(CUSTOMER.key, "id", "newest.*")
    )
    matched_ids = existing.select("id").join(updates, "id", "left_semi")
    inserts = materialize_if_large(updates.join(matched_ids, "id", "left_anti"))
    return continue_numbering(inserts, existing, CUSTOMER.key, ["id"]).unionByName(
        updated
    )


def stream_merge_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the full extract, upsert the streamed customer changes, and return the dimension."""
    source = SourceFolder(spark, source_dir)
    job = CustomerMerge(Warehouse.fresh(spark))
    job.start(
        source.table(CUSTOMER), source.delivery_stream(CUSTOMER)
    ).awaitTermination()
    return job.read()
