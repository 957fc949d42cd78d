"""Write streams to tables with exactly-once semantics.

The jobs accept arbitrarily late data, so a watermark could never evict rows from a state store.
Row-level state is therefore kept in partitioned Parquet tables.

On restart, Spark replays the unfinished micro-batch with the same batch ID. Each job's writes are
idempotent, so a full or partial replay is safe.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.sources.layouts import BatchPartitionedTable
from tillhouse.sources.tables import CommitMetadata, Table

_LAST_BATCH = "last_batch"


def start_stream(
    df: DataFrame,
    checkpoint: Folder,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its ID to ``process_batch``.

    Args:
        trigger_interval: Processing-time interval, such as ``"1 minute"``. If omitted, the query
            processes all available data and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        df.writeStream.foreachBatch(scratch_scope()(process_batch))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def batch_commit_metadata(batch_id: int) -> CommitMetadata:
    """Return the metadata that records ``batch_id`` as a table's last committed batch."""
    return {_LAST_BATCH: batch_id}


def is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.note().get(_LAST_BATCH, -1) >= batch_id


def deduplicate_against_history(
    batch: DataFrame,
    batch_id: int,
    history: BatchPartitionedTable,
    pruning_filter: Callable[[DataFrame], Column],
) -> DataFrame:
    """Return the distinct rows not found in earlier batches of ``history``. Nulls compare equal.

    Args:
        pruning_filter: Builds a predicate that every row in the batch must satisfy. It is applied
            to the history scan, so most files are skipped using Parquet statistics.
    """
    if not history.has_rows_before(batch_id):
        return batch.distinct()
    distinct_rows = materialize(batch.distinct())
    row_struct = F.struct(*batch.columns).alias("row")
    incoming = distinct_rows.select(row_struct)
    candidates = history.read_before(batch_id).where(pruning_filter(distinct_rows))
    duplicates = candidates.select(row_struct).join(incoming, "row", "left_semi")
    return incoming.join(duplicates, "row", "left_anti").select("row.*")
