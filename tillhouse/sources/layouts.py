"""Partition layouts that let updates rewrite only the affected partitions of a large table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.operators.bitmaps import filter_by_ids
from tillhouse.runtime.sizing import fits_broadcast, is_cheap_to_shuffle
from tillhouse.sources.pruning import within_range_of
from tillhouse.sources.tables import StagedVersion, CommitMetadata, Table

# Target number of key blocks for a full load, subject to the block size limits below.
KEY_BLOCKS = 16
MIN_BLOCK_ROWS = 100_000
MAX_BLOCK_ROWS = 100_000_000
KEY_BLOCK_SETTING = "spark.tillhouse.rowsPerKeyBlock"

BATCHES_PER_COMPACTION = 100

KEY_BLOCK = "key_block"
YEAR_MONTH = "year_month"
BATCH = "batch"


@dataclass(frozen=True)
class KeyPartitionedTable:
    """A table range-partitioned into blocks of consecutive surrogate keys.

    Keys are dense and immutable, so blocks are evenly sized regardless of the id distribution and
    rows never move between blocks. Inserts go to the last block and updates mostly to recent ones.
    """

    table: Table
    key: str
    id: str

    def read(self) -> DataFrame:
        return self.table.read().drop(KEY_BLOCK)

    def draft(
        self, df: DataFrame, expected_rows: int, note: CommitMetadata | None = None
    ) -> StagedVersion:
        """Stage a full overwrite without publishing it. This also sets the block size."""
        default_size = min(
            max(expected_rows // KEY_BLOCKS + 1, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS
        )
        block_size = int(df.sparkSession.conf.get(KEY_BLOCK_SETTING, str(default_size)))
        note = {**(note or {}), "rows_per_block": block_size}
        return self.table.draft(self._with_block(df, block_size), KEY_BLOCK, note)

    def locate(self, changes: DataFrame, value_col: Column) -> tuple[set[int], set]:
        """Return the blocks containing changed ids, and those rows' old and new ``value_col`` values.

        The distinct values are collected, so ``value_col`` should have low cardinality. Uses a
        single scan that skips files outside the range of the changed ids.
        """
        pruned_df = self.table.read().where(within_range_of(changes, self.id))
        matched_df = filter_by_ids(pruned_df, changes, self.id, "left_semi").select(
            KEY_BLOCK, value_col
        )
        block_values = (
            matched_df.union(changes.select(F.lit(None), value_col))
            .distinct()
            .collect()
        )
        return {block for block, _ in block_values} - {None}, {
            value for _, value in block_values
        }

    def draft_change(
        self,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        note: CommitMetadata | None = None,
        known_blocks: Collection[int] | None = None,
        clustered: bool = False,
    ) -> StagedVersion:
        """Apply ``transform`` to the blocks containing ids from ``changes`` and stage the result.

        The last block is always included, so ``transform`` can see the maximum key and insert rows.
        Pass ``known_blocks`` to skip the scan for affected blocks. The result is rebalanced by
        block when needed; set ``clustered`` if ``transform`` already keeps it clustered.
        """
        existing_df = self.table.read()
        blocks = {int(block) for block in self.table.partition_values()}
        if len(blocks) > 1:
            affected_blocks = (
                self.locate(changes, F.lit(0))[0]
                if known_blocks is None
                else known_blocks
            )
            blocks = {max(blocks), *affected_blocks}
        updated_df = transform(
            existing_df.where(isin_null_safe(KEY_BLOCK, blocks)).drop(KEY_BLOCK)
        )
        updated_df = self._with_block(updated_df, self.table.note()["rows_per_block"])
        if (
            len(blocks) > 1
            and not clustered
            and not fits_broadcast(changes.select(self.id))
        ):
            # Rebalance after a shuffle join on id, or every task would write to every block.
            updated_df = updated_df.hint("rebalance", KEY_BLOCK)
        return self.table.draft_partitions(updated_df, KEY_BLOCK, blocks, note)

    def _with_block(self, df: DataFrame, block_size: int) -> DataFrame:
        return df.withColumn(KEY_BLOCK, F.expr(f"({self.key} - 1) DIV {block_size}"))


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by ``year_month``. Rows with a null month get their own partition.

    Writes are rebalanced: Spark splits large months across tasks and coalesces small ones. Input
    already ``clustered`` by month skips the rebalance unless it is cheap to shuffle.
    """

    table: Table
    clustered: bool = False

    def create_if_missing(self, schema: StructType) -> None:
        self.table.create_if_missing(schema, YEAR_MONTH)

    def read(self) -> DataFrame:
        return self.table.read()

    def read_months(self, months: Collection[str | None]) -> DataFrame:
        return self.read().where(isin_null_safe(YEAR_MONTH, months))

    def replace(self, df: DataFrame, note: CommitMetadata | None = None) -> None:
        self.table.replace(self._by_month(df), YEAR_MONTH, note)

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[str | None],
        note: CommitMetadata | None = None,
    ) -> None:
        """Overwrite only the given month partitions with the matching rows of ``df``."""
        filtered_df = self._by_month(df.where(isin_null_safe(YEAR_MONTH, months)))
        self.table.draft_partitions(filtered_df, YEAR_MONTH, months, note).publish()

    def _by_month(self, df: DataFrame) -> DataFrame:
        skip_rebalance = self.clustered and not is_cheap_to_shuffle(df)
        return df if skip_rebalance else df.hint("rebalance", YEAR_MONTH)


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by batch id. Replaying a batch overwrites its partition.

    To limit the partition count of a long-running stream, every 100th batch compacts the previous
    100 into one partition, every 10,000th the previous 10,000, and so on.
    """

    table: Table

    def create_if_missing(self, schema: StructType) -> None:
        self.table.create_if_missing(
            StructType([*schema, StructField(BATCH, LongType())]), BATCH
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(BATCH)

    def has_rows_before(self, batch_id: int) -> bool:
        return any(int(value) < batch_id for value in self.table.partition_values())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.table.read().where(F.col(BATCH) == batch_id).drop(BATCH)

    def read_before(self, batch_id: int) -> DataFrame:
        return self.table.read().where(F.col(BATCH) < batch_id).drop(BATCH)

    def restart(self, df: DataFrame) -> None:
        """Replace all batches with the initial rows in ``df``, stored as batch -1."""
        self.table.replace(_with_batch(df, -1), BATCH)

    def draft_batch(
        self, df: DataFrame, batch_id: int, note: CommitMetadata | None = None
    ) -> StagedVersion:
        """Stage a batch without publishing it, compacting earlier batches when due."""
        output_df = _with_batch(df, batch_id)
        start_batch = _compaction_start_batch(batch_id)
        compacted_ids = []
        if start_batch < batch_id and self.table.exists():
            compacted_ids = [
                n
                for n in map(int, self.table.partition_values())
                if start_batch <= n < batch_id
            ]
            previous_df = self.table.read().where(isin_null_safe(BATCH, compacted_ids))
            output_df = _with_batch(previous_df, start_batch).unionByName(output_df)
        return self.table.draft_partitions(
            output_df, BATCH, [*compacted_ids, batch_id], note
        )

    def add(
        self, df: DataFrame, batch_id: int, note: CommitMetadata | None = None
    ) -> None:
        self.draft_batch(df, batch_id, note).publish()


def collect_distinct_months(df: DataFrame) -> set[str | None]:
    """Collect the distinct ``year_month`` values. Months are few enough to fit on the driver."""
    return {row[0] for row in df.select(YEAR_MONTH).distinct().collect()}


def isin_null_safe(col_name: str, values: Collection) -> Column:
    """Build an ``isin`` predicate that also matches nulls if ``values`` contains None."""
    in_values = F.col(col_name).isin([value for value in values if value is not None])
    return in_values | F.isnull(col_name) if None in values else in_values


def _compaction_start_batch(batch_id: int) -> int:
    """Return the first batch id to compact, or ``batch_id`` if no compaction is due."""
    span = 1
    while batch_id > 0 and batch_id % (span * BATCHES_PER_COMPACTION) == 0:
        span *= BATCHES_PER_COMPACTION
    return batch_id - span if span > 1 else batch_id


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
