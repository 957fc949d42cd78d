"""Ingest files into staging as they arrive in the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.model.retail import SALES
from tillhouse.operators.skew import skew_join
from tillhouse.plans.ingest import land_entity_files
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.threads import side_by_side
from tillhouse.sources.folder import LINES_SCHEMA, SourceFolder
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.layouts import BatchPartitionedTable
from tillhouse.sources.lines import get_invalid_lines, parse_lines, get_valid_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start_stream


class ExtractIngest:
    """Appends the lines of incoming sales files to staging or quarantine, and logs each file.

    Files are deduplicated by name: a redelivered file is skipped unless its name has changed.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.staged = BatchPartitionedTable(warehouse.staging.table("streamed_sales"))
        self.rejected = BatchPartitionedTable(
            warehouse.quarantine.table("streamed_sales_lines")
        )
        self.log = BatchPartitionedTable(warehouse.staging.table("streamed_sales_log"))
        self.checkpoint = warehouse.stream_checkpoint("extract_ingest")

    def start(
        self, landing_area: LandingArea, trigger_interval: str | None = None
    ) -> StreamingQuery:
        empty_df = landing_area.folder.spark.createDataFrame([], LINES_SCHEMA)
        for table, df in self._outputs(parse_lines(empty_df, SALES)):
            table.create_if_missing(df.schema)

        def process_batch(arrivals: DataFrame, batch_id: int) -> None:
            self.store(landing_area.read_arrived(arrivals), batch_id)

        return start_stream(
            landing_area.arrivals(), self.checkpoint, process_batch, trigger_interval
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        loaded_files = self.log.read_before(batch_id).select("file_name")
        new_lines = skew_join(lines, loaded_files, ["file_name"], "left_anti")
        parsed = materialize(parse_lines(new_lines, SALES))
        with side_by_side(parsed.sparkSession) as submit:
            for table, df in self._outputs(parsed):
                submit(table.add, df, batch_id)

    def read(self) -> DataFrame:
        """Return the load log: staged and rejected line counts and the staged amount per file."""
        return self.log.read()

    def _outputs(
        self, parsed: DataFrame
    ) -> list[tuple[BatchPartitionedTable, DataFrame]]:
        log = parsed.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")).alias("staged_lines"),
            F.count("reason").alias("rejected_lines"),
            money_sum_or_zero(F.expr("if(reason IS NULL, amount, NULL)")).alias(
                "staged_amount"
            ),
        )
        return [
            (self.staged, get_valid_lines(parsed, SALES)),
            (self.rejected, get_invalid_lines(parsed)),
            (self.log, log),
        ]


def stream_ingest_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sales files, stream each into staging exactly once, and return the load log."""
    warehouse = Warehouse.fresh(spark)
    landing_area = land_entity_files(warehouse, SourceFolder(spark, source_dir), SALES)
    job = ExtractIngest(warehouse)
    job.start(landing_area).awaitTermination()
    return job.read()
