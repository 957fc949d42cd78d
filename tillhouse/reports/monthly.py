"""The warehouse's two standard reports. Both sum ``amount`` as stored, before any discount."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.calendar import month_start_date, year_month_label
from tillhouse.functions.measures import money_sum
from tillhouse.model.retail import FULL_EXTRACT_TIME, SALES
from tillhouse.model.specs import AUDIT_FIELDS, INTEGER, MONEY, TEXT
from tillhouse.operators.frames import with_defaults
from tillhouse.operators.screening import get_accepted_rows
from tillhouse.operators.skew import aggregate_high_cardinality
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import build_source_lookups
from tillhouse.sources.warehouse import Warehouse

MONTHLY_SALES = "monthly_sales"
STORE_PRODUCT_MONTH_SALES = "store_product_month_sales"

STORE_PRODUCT_MONTH_SCHEMA = StructType(
    [
        StructField("store_key", INTEGER),
        StructField("product_key", INTEGER),
        StructField("year_month", TEXT),
        StructField("total_quantity", INTEGER),
        StructField("total_amount", MONEY),
        *AUDIT_FIELDS,
    ]
)


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Sum amounts by calendar month. Sales with a null timestamp are grouped under a null month."""
    month = month_start_date("transaction_time").alias("month")
    return sales.groupBy(month).agg(money_sum("amount").alias("total_sales_amount"))


def aggregate_store_product_month(
    keyed_sales: DataFrame, stored: bool = False
) -> DataFrame:
    """Sum quantity and amount by store key, product key and month.

    A large ``stored`` table is aggregated in one shuffle, which also clusters the result by month.
    """
    month = year_month_label("transaction_time").alias("year_month")
    agg_exprs = F.sum("quantity").alias("total_quantity"), money_sum("amount").alias(
        "total_amount"
    )
    if not stored:
        return keyed_sales.groupBy("store_key", "product_key", month).agg(*agg_exprs)
    sales = keyed_sales.select(month, "store_key", "product_key", "quantity", "amount")
    totals = aggregate_high_cardinality(
        sales, sales.columns[:3], *agg_exprs, in_ranges=True
    )
    return totals.select(
        "store_key", "product_key", "year_month", "total_quantity", "total_amount"
    )


def build_store_product_month_report(
    keyed_sales: DataFrame, load_time: datetime | None
) -> DataFrame:
    """Aggregate stored sales by store, product and month, and add the audit columns."""
    totals = aggregate_store_product_month(keyed_sales, stored=True)
    return with_defaults(totals, STORE_PRODUCT_MONTH_SCHEMA, load_time)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the total amount per month for all source sales, including duplicates."""
    totals = monthly_totals(SourceFolder(spark, source_dir).table(SALES))
    return Warehouse.fresh(spark).reports.table(MONTHLY_SALES).replace(totals)


@scratch_scope()
def store_product_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish total quantity and amount of accepted sales by store key, product key and month."""
    source = SourceFolder(spark, source_dir)
    lookups = build_source_lookups(source, SALES.required_parents)
    totals = aggregate_store_product_month(
        get_accepted_rows(source.table(SALES), ["id"], lookups)
    )
    report = Warehouse.fresh(spark).reports.table(STORE_PRODUCT_MONTH_SALES)
    report.create(STORE_PRODUCT_MONTH_SCHEMA)
    report.append_by_name(totals, FULL_EXTRACT_TIME)
    return report.read()
