"""Individual load steps as standalone jobs, for inspecting each step's effect on source data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions import calendar, coercions
from tillhouse.model.retail import CUSTOMER, FULL_EXTRACT_TIME, PRODUCT, SALES
from tillhouse.model.specs import AUDIT_FIELDS, EXTRACTED_AT
from tillhouse.operators.append import select_new_rows
from tillhouse.operators.frames import conform, project, with_defaults
from tillhouse.operators.identity import deduplicate_per_delivery
from tillhouse.operators.lookups import resolve_keys
from tillhouse.operators.numbering import continue_numbering, number_rows
from tillhouse.plans.bridge import attach_sale_locations, build_store_hierarchy
from tillhouse.plans.databases import (
    get_latest_delivery,
    refresh_in_full,
    register_source,
)
from tillhouse.plans.load import stage_entity
from tillhouse.reports.monthly import monthly_totals
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.sources import catalog
from tillhouse.sources.extracts import (
    compress_extract,
    extract_name,
    read_extract,
    write_extract,
)
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.lines import get_valid_raw_fields
from tillhouse.sources.members import build_surrogate_key_map, build_source_lookups
from tillhouse.sources.warehouse import Warehouse


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the source in the catalog and read the full sales table by name."""
    database = Warehouse.fresh(spark).source
    register_source(database, SourceFolder(spark, source_dir))
    return catalog.read_table(spark, database.name, SALES.name)


def insert_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert the string fields of valid sales lines into a typed table by position."""
    table = Warehouse.fresh(spark).source.table(SALES.name)
    table.create(SALES.schema)
    table.append(_read_sales_fields(spark, source_dir).drop("file_name", "line_no"))
    return table.read()


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert monthly totals into a table by column name, using defaults for the audit columns."""
    totals = monthly_totals(SourceFolder(spark, source_dir).table(SALES))
    table = Warehouse.fresh(spark).reports.table("audited_monthly_sales")
    table.create(StructType([*totals.schema, *AUDIT_FIELDS]))
    table.append_by_name(totals, FULL_EXTRACT_TIME)
    return table.read()


def export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round-trip customers through CSV. The only change is that empty strings become null."""
    extract = Warehouse.fresh(spark).extracts / extract_name(CUSTOMER.name)
    write_extract(SourceFolder(spark, source_dir).table(CUSTOMER), extract)
    return read_extract(extract, CUSTOMER.schema)


def load_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export products as plain CSV, compress the extract into the landing area, and stage it."""
    warehouse = Warehouse.fresh(spark)
    extract = warehouse.extracts / extract_name(PRODUCT.name)
    write_extract(SourceFolder(spark, source_dir).table(PRODUCT), extract)
    compress_extract(extract, PRODUCT.schema, warehouse.landed_extract(PRODUCT))
    return stage_entity(warehouse, PRODUCT)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all products, then overwrite them with the latest product delivery."""
    source = SourceFolder(spark, source_dir)
    table = Warehouse.fresh(spark).staging.table(PRODUCT.name)
    refresh_in_full(table, PRODUCT, source.table(PRODUCT))
    return refresh_in_full(
        table, PRODUCT, get_latest_delivery(source.deliveries(PRODUCT))
    )


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project customer deliveries onto the work table's columns, preserving all rows and values."""
    return project(
        SourceFolder(spark, source_dir).deliveries(CUSTOMER), CUSTOMER.work_schema
    )


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename and cast the string fields of valid sales lines to match the declared schema."""
    return conform(
        _read_sales_fields(spark, source_dir).drop("file_name", "line_no"), SALES.schema
    )


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the missing audit columns to source products, using their default values."""
    schema = StructType([*PRODUCT.schema, *AUDIT_FIELDS])
    return with_defaults(
        SourceFolder(spark, source_dir).table(PRODUCT), schema, FULL_EXTRACT_TIME
    )


def lookup_parent_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each source product's subcategory key, dropping unmatched products."""
    source = SourceFolder(spark, source_dir)
    return resolve_keys(
        source.table(PRODUCT), build_source_lookups(source, PRODUCT.parents)
    )


def flatten_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each sale that passes id validation to its store, region and country."""
    source = SourceFolder(spark, source_dir)
    return attach_sale_locations(
        source.table(SALES), build_store_hierarchy(source.table)
    )


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign surrogate keys to distinct sale ids in ascending order, starting at 1."""
    ids = SourceFolder(spark, source_dir).table(SALES).select("id").dropna().distinct()
    return number_rows(materialize_if_large(ids), SALES.key, ["id"])


def auto_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign surrogate keys to new customers, continuing from the full extract's highest key."""
    source = SourceFolder(spark, source_dir)
    existing_keys = materialize_if_large(build_surrogate_key_map(source, CUSTOMER))
    incoming = deduplicate_per_delivery(source.deliveries(CUSTOMER)).select(
        "id", EXTRACTED_AT
    )
    new_customers = materialize_if_large(select_new_rows(incoming, existing_keys))
    return continue_numbering(
        new_customers, existing_keys, CUSTOMER.key, [EXTRACTED_AT, "id"]
    )


def month_start_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with the first day of its month."""
    month = calendar.month_start_date("transaction_time")
    return _read_sale_times(spark, source_dir).withColumn("month", month)


def month_start_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with its timestamp truncated to the start of the month."""
    month_start = calendar.month_start_timestamp("transaction_time")
    return _read_sale_times(spark, source_dir).withColumn("month_start", month_start)


def year_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with its year-month label."""
    label = calendar.year_month_label("transaction_time")
    return _read_sale_times(spark, source_dir).withColumn("year_month", label)


def load_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with the load timestamp."""
    loaded_at = calendar.load_timestamp(FULL_EXTRACT_TIME)
    return _read_sale_times(spark, source_dir).withColumn("loaded_at", loaded_at)


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each valid sales line."""
    raw_time = F.col("TRANSACTION_TIME")
    return _read_sales_fields(spark, source_dir, as_written=True).select(
        "file_name",
        "line_no",
        raw_time.alias("text"),
        coercions.parse_timestamp(raw_time).alias("time"),
    )


def to_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the amount of each valid sales line, both raw and rounded to cents."""
    raw_amount = F.col("AMOUNT")
    return _read_sales_fields(spark, source_dir, as_written=True).select(
        "file_name",
        "line_no",
        raw_amount.alias("text"),
        coercions.to_money(raw_amount).alias("money"),
    )


def _read_sale_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceFolder(spark, source_dir).table(SALES).select("id", "transaction_time")


def _read_sales_fields(
    spark: SparkSession, source_dir: str, as_written: bool = False
) -> DataFrame:
    lines = SourceFolder(spark, source_dir).delivered_lines(SALES)
    return get_valid_raw_fields(lines, SALES, as_written)
