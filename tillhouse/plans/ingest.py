"""Jobs that ingest delivered CSV files into the landing area and staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import CUSTOMER, SALES
from tillhouse.model.specs import Entity
from tillhouse.operators.screening import validate_rows
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.threads import run_concurrently
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.landing import LandingArea
from tillhouse.sources.lines import get_invalid_lines, parse_lines, get_valid_lines
from tillhouse.sources.members import build_source_lookups
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def rejected_lines_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.quarantine.table(f"{entity.name}_lines")


def failed_files_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.quarantine.table(f"{entity.name}_files")


@scratch_scope()
def stage_valid_lines(
    warehouse: Warehouse, entity: Entity, lines: DataFrame
) -> DataFrame:
    """Stage valid lines, quarantine the rest, and return the staged rows with lineage columns.

    Neither table is published unless their combined row count matches the input data line count.
    """
    parsed = materialize(parse_lines(lines, entity))
    staged, rejected, expected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.staging.table(entity.name).draft(
            get_valid_lines(parsed, entity)
        ),
        lambda: rejected_lines_table(warehouse, entity).draft(
            get_invalid_lines(parsed)
        ),
        lines.where("line_no > 1").count,
    )
    written = (
        staged.read().select("line_no").union(rejected.read().select("line_no")).count()
    )
    if written != expected:
        raise ValueError(
            f"{expected} {entity.name} lines were delivered but {written} written"
        )
    rejected.publish()
    staged.publish()
    return staged.read()


@scratch_scope()
def stage_valid_files(
    warehouse: Warehouse, entity: Entity, lines: DataFrame
) -> DataFrame:
    """Stage only files with no invalid lines, and return the staged rows.

    Each rejected file is reported with its first invalid line and a ``bad_lines`` count.
    """
    parsed = materialize(parse_lines(lines, entity))
    first_error = F.min(F.struct("line_no", "line_text", "reason", "column_name"))
    failed_files = failed_files_table(warehouse, entity).replace(
        get_invalid_lines(parsed)
        .groupBy("file_name")
        .agg(first_error.alias("first_bad"), F.count("*").alias("bad_lines"))
        .select("file_name", "first_bad.*", "bad_lines")
    )
    accepted = skew_join(
        parsed, failed_files.select("file_name"), ["file_name"], "left_anti"
    )
    return warehouse.staging.table(entity.name).replace(
        accepted.select(*entity.columns)
    )


def land_entity_files(
    warehouse: Warehouse, source: SourceFolder, entity: Entity
) -> LandingArea:
    """Write an entity's delivered files to its landing area."""
    landing_area = warehouse.landing_area(entity.name)
    landing_area.land(source.delivered_lines(entity))
    return landing_area


def land_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every delivered file and return the line count, byte size and CRC-32 of each copy."""
    landing_area = Warehouse.fresh(spark).landing_area("delivered")
    return landing_area.land(SourceFolder(spark, source_dir).delivered_lines())


def load_staging_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-load the landed sales files into staging, rejecting any file with an invalid line."""
    warehouse = Warehouse.fresh(spark)
    landing_area = land_entity_files(warehouse, SourceFolder(spark, source_dir), SALES)
    return stage_valid_files(warehouse, SALES, landing_area.read())


def load_csv_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulk-load the delivered sales files and report each failed file's first invalid line."""
    warehouse = Warehouse.fresh(spark)
    stage_valid_files(
        warehouse, SALES, SourceFolder(spark, source_dir).delivered_lines(SALES)
    )
    return failed_files_table(warehouse, SALES).read()


def quarantine_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the valid lines of the sales files and return the rejected lines with their reason."""
    warehouse = Warehouse.fresh(spark)
    stage_valid_lines(
        warehouse, SALES, SourceFolder(spark, source_dir).delivered_lines(SALES)
    )
    return rejected_lines_table(warehouse, SALES).read()


def load_quoted_customer_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the customer files, which may contain quoted fields, and quarantine malformed lines."""
    lines = SourceFolder(spark, source_dir).delivered_lines(CUSTOMER)
    return stage_valid_lines(Warehouse.fresh(spark), CUSTOMER, lines)


@scratch_scope()
def load_sales_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load landed sales files and resolve keys, quarantining invalid lines and rejected sales."""
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.fresh(spark)

    def stage_sales() -> DataFrame:
        landed = land_entity_files(warehouse, source, SALES).read()
        return stage_valid_lines(warehouse, SALES, landed).select(*SALES.columns)

    staged, lookups = run_concurrently(
        spark,
        stage_sales,
        lambda: build_source_lookups(source, SALES.parents, reused=True),
    )
    accepted, rejected = validate_rows(staged, ["id"], lookups)
    warehouse.quarantine.table(SALES.name).replace(rejected)
    return warehouse.work.table(SALES.name).replace(accepted)
