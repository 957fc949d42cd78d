"""Customer change detection and slowly changing dimension (SCD) Type 2 history."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import CUSTOMER, FULL_EXTRACT_TIME
from tillhouse.model.specs import EXTRACTED_AT, Entity
from tillhouse.operators.history import (
    classify_changes,
    extend_history,
    initialize_history,
)
from tillhouse.operators.identity import deduplicate_per_delivery
from tillhouse.plans.deliveries import pending_deliveries
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

_CLOSED_IN = "closed_in"
_OPEN = 0


@dataclass(frozen=True)
class History:
    """An SCD Type 2 history table for an entity.

    Open versions share one partition, and each run writes the versions it closes to a new one. A
    run therefore neither reads nor writes previously closed versions.
    """

    table: Table
    entity: Entity

    def read(self) -> DataFrame:
        return self.table.read().drop(_CLOSED_IN)

    def start(self, df: DataFrame, valid_from: datetime) -> None:
        """Reset the history, storing each input row as version 1."""
        versions = initialize_history(df, valid_from)
        self.table.replace(versions.withColumn(_CLOSED_IN, F.lit(_OPEN)), _CLOSED_IN)

    @scratch_scope()
    def record(self, deliveries: DataFrame) -> None:
        """Add new versions from deliveries that have not been processed yet."""
        pending = pending_deliveries(deliveries, self.table)
        if pending:
            changes = materialize(deduplicate_per_delivery(pending.rows))
            current = (
                self.table.read().where(F.col(_CLOSED_IN) == _OPEN).drop(_CLOSED_IN)
            )
            partition = F.when(F.col("active_flag"), _OPEN).otherwise(
                self.table.version()
            )
            versions = extend_history(current, changes, self.entity.attributes)
            versions = versions.withColumn(_CLOSED_IN, partition)
            self.table.draft_partitions(
                versions, _CLOSED_IN, [_OPEN], pending.note
            ).publish()


def detect_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each delivered customer as new, changed or unchanged, and list changed columns."""
    source = SourceFolder(spark, source_dir)
    changes = deduplicate_per_delivery(source.deliveries(CUSTOMER))
    classified = classify_changes(
        read_valid_rows(source, CUSTOMER), changes, CUSTOMER.attributes
    )
    return classified.select("id", EXTRACTED_AT, "change_type", "changed_columns")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history, with a validity period for each version."""
    source = SourceFolder(spark, source_dir)
    history = History(Warehouse.fresh(spark).target.table("customer_history"), CUSTOMER)
    history.start(read_valid_rows(source, CUSTOMER), FULL_EXTRACT_TIME)
    history.record(source.deliveries(CUSTOMER))
    return history.read()
