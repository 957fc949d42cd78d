"""Table- and database-level jobs: seeding, CSV export, full refresh and snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, sum_or_zero
from tillhouse.model.retail import CUSTOMER, LOCATION_HIERARCHY, SALES, SOURCE_ENTITIES
from tillhouse.model.specs import EXTRACTED_AT, MONEY, Entity
from tillhouse.operators.frames import conform, text_columns, union_all
from tillhouse.operators.skew import aggregate_high_cardinality
from tillhouse.plans.bridge import derive_bridge
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.runtime.sizing import repartition_to_all_cores
from tillhouse.runtime.threads import map_concurrently, side_by_side
from tillhouse.sources import catalog
from tillhouse.sources.extracts import (
    export_tables,
    extract_name,
    read_extract,
    read_header,
    write_extract,
)
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.tables import Database, Table
from tillhouse.sources.warehouse import Warehouse


@scratch_scope()
def seed(database: Database, source: SourceFolder) -> None:
    """Recreate and populate the eight typed source tables, and add the location bridge table."""

    def seed_table(entity: Entity) -> None:
        table = database.table(entity.name)
        table.create(entity.schema)
        table.append(source.table(entity))

    with side_by_side(source.spark) as submit:
        for entity in SOURCE_ENTITIES:
            submit(seed_table, entity)
        database.table(LOCATION_HIERARCHY.name).replace(derive_bridge(source.table))


def register_source(database: Database, source: SourceFolder) -> None:
    """Register the eight source tables in the catalog as external tables, without copying data."""
    spark = source.spark
    catalog.create_database(spark, database.name, database.folder.path)
    for entity in SOURCE_ENTITIES:
        location = Folder(spark, source.table_path(entity)).absolute().path
        catalog.drop_external_table(spark, database.name, entity.name)
        catalog.register_table(
            spark, database.name, entity.name, entity.schema, location
        )


def refresh_in_full(table: Table, entity: Entity, df: DataFrame) -> DataFrame:
    """Overwrite a typed table, creating it and its database if they are missing."""
    table.create_if_missing(entity.schema)
    return table.replace(conform(df, entity.schema))


def get_latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery, without the extraction timestamp column."""
    max_extracted_at = deliveries.agg(F.max(EXTRACTED_AT)).scalar()
    return deliveries.where(F.col(EXTRACTED_AT) == max_extracted_at).drop(EXTRACTED_AT)


def seed_source_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed a source database and count the rows, distinct ids and nulls of its nine tables."""
    database = Warehouse.fresh(spark).source
    seed(database, SourceFolder(spark, source_dir))

    def profile_table(table: Table) -> DataFrame:
        df = table.read()
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("distinct_ids"),
            _count_null_cells(df).alias("null_cells"),
        )

    return union_all(map(profile_table, database.tables()))


def export_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every source table as a CSV extract, then read each extract back and profile it."""
    warehouse = Warehouse.fresh(spark)
    database = warehouse.source
    root = warehouse.extracts
    register_source(database, SourceFolder(spark, source_dir))

    def profile_extract(table: str) -> DataFrame:
        extract = root / extract_name(table)
        df = read_extract(
            extract, catalog.read_table(spark, database.name, table).schema
        )
        lengths = [sum_or_zero(F.length(name)) for name in text_columns(df.schema)]
        return df.agg(
            F.lit(extract_name(table)).alias("extract_name"),
            F.lit(read_header(extract)).alias("header"),
            F.count("*").alias("row_count"),
            _count_null_cells(df).alias("empty_fields"),
            sum(lengths, F.lit(0).cast("bigint")).alias("text_chars"),
        )

    return union_all(
        map_concurrently(spark, profile_extract, export_tables(database.name, root))
    )


def export_sales_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the sales as CSV and return the raw data lines, excluding headers."""
    extract = Warehouse.fresh(spark).extracts / extract_name(SALES.name)
    write_extract(
        repartition_to_all_cores(SourceFolder(spark, source_dir).table(SALES)), extract
    )
    lines = spark.read.text(extract.path).toDF("line_text")
    return lines.where(F.col("line_text") != ",".join(SALES.columns).upper())


def full_refresh_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the full sales extract, then overwrite it with the latest delivery."""
    source = SourceFolder(spark, source_dir)
    table = Warehouse.fresh(spark).staging.table(SALES.name)
    refresh_in_full(table, SALES, source.table(SALES))
    return refresh_in_full(table, SALES, get_latest_delivery(source.deliveries(SALES)))


def snapshot_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot a live database for reporting, and show that it is isolated from later changes.

    After the snapshot, all delivered sales are appended to the live database and its customer
    table is truncated.
    """
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse.fresh(spark)
    live = warehouse.source
    snapshot = warehouse.layer("snapshot")

    def seed_table(entity: Entity) -> None:
        live.table(entity.name).replace(source.table(entity))

    map_concurrently(spark, seed_table, SOURCE_ENTITIES)
    snapshot.copy_from(live.name)
    live.table(SALES.name).append(source.deliveries(SALES).drop(EXTRACTED_AT))
    live.table(CUSTOMER.name).truncate()

    def compare_with_live(snapshot_table: Table) -> DataFrame:
        df = snapshot_table.read()
        live_count = live.table(snapshot_table.name).read().agg(F.count("*")).scalar()
        has_amount = "amount" in df.columns
        amount = (
            money_sum(F.expr("amount * count"))
            if has_amount
            else F.lit(None).cast(MONEY)
        )
        distinct_rows = aggregate_high_cardinality(
            df, df.columns, F.count("*").alias("count")
        )
        totals = distinct_rows.agg(
            sum_or_zero("count").alias("snapshot_rows"),
            F.count("*").alias("snapshot_distinct_rows"),
            amount.alias("snapshot_amount"),
        )
        name_col = F.lit(snapshot_table.name).alias("table_name")
        return totals.select(name_col, live_count.alias("live_rows"), "*")

    return union_all(map(compare_with_live, snapshot.tables()))


def _count_null_cells(df: DataFrame) -> Column:
    return sum_or_zero(
        F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in df.columns))
    )
