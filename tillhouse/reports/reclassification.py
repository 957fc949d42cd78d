"""Sales reports that account for product subcategory changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_month_label
from tillhouse.functions.measures import money_sum
from tillhouse.model.retail import PRODUCT, SALES
from tillhouse.model.specs import EXTRACTED_AT
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import as_of_join
from tillhouse.operators.identity import (
    get_current_rows,
    get_latest_rows,
    deduplicate_per_delivery,
)
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows


def aggregate_by_subcategory_at_sale(
    sales: DataFrame, corrections: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate corrected sales by month and product subcategory as of the transaction time."""
    product_versions = union_all([products, changes]).selectExpr(
        "id AS product_id", "subcategory_id", EXTRACTED_AT
    )
    current_sales = get_current_rows(sales, corrections)
    joined = as_of_join(
        current_sales,
        product_versions,
        "product_id",
        "transaction_time",
        EXTRACTED_AT,
        sales,
    )
    month = year_month_label("transaction_time").alias("year_month")
    return joined.groupBy(month, "subcategory_id").agg(
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("amount").alias("total_amount"),
    )


def aggregate_reclassified_revenue(
    sales: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate monthly sales for products whose latest subcategory differs from the original."""
    original = products.selectExpr(
        "id AS product_id", "subcategory_id AS old_subcategory_id"
    )
    latest_changes = get_latest_rows(changes)
    updated = latest_changes.selectExpr(
        "id AS product_id", "subcategory_id AS new_subcategory_id"
    )
    reclassified = original.join(updated, "product_id").where(
        "NOT old_subcategory_id <=> new_subcategory_id"
    )
    month = year_month_label("transaction_time").alias("year_month")
    return (
        sales.groupBy("product_id", month)
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("money"))
        .join(reclassified, "product_id")
        .groupBy("old_subcategory_id", "new_subcategory_id", "year_month")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("sales").alias("sale_count"),
            money_sum("money").alias("moved_amount"),
        )
    )


def sales_by_subcategory_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales by subcategory as of the transaction time, applying the latest corrections."""
    source = SourceFolder(spark, source_dir)
    sales = source.table(SALES)
    corrections = source.deliveries(SALES)
    changes = deduplicate_per_delivery(source.deliveries(PRODUCT))
    return aggregate_by_subcategory_at_sale(
        sales, corrections, read_valid_rows(source, PRODUCT), changes
    )


def restate_reclassified_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report historical revenue reclassified when product deliveries overwrite the dimension."""
    source = SourceFolder(spark, source_dir)
    changes = deduplicate_per_delivery(source.deliveries(PRODUCT))
    return aggregate_reclassified_revenue(
        source.table(SALES), read_valid_rows(source, PRODUCT), changes
    )
