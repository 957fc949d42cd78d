"""Product performance reports over all source sales, including duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start_date, year_month_label
from tillhouse.functions.measures import (
    money_sum,
    money_sum_or_zero,
    ratio,
    sum_or_zero,
)
from tillhouse.model.retail import SALES, STORE
from tillhouse.operators.numbering import with_running_totals
from tillhouse.operators.skew import aggregate_high_cardinality, skew_join
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows


def rank_top_products(sales: DataFrame, stores: DataFrame, top: int = 5) -> DataFrame:
    """Return the ``top`` products by amount per region and month, breaking ties by lowest id.

    Spark applies the limit in each partition before the ranking shuffle, so no single task
    receives all the products for a region and month.
    """
    eligible = sales.where("product_id IS NOT NULL AND transaction_time IS NOT NULL")
    store_regions = stores.where("region_id IS NOT NULL").selectExpr(
        "id AS store_id", "region_id"
    )
    rank_window = Window.partitionBy("region_id", "month").orderBy(
        F.desc("money"), "product_id"
    )
    month = month_start_date("transaction_time").alias("month")
    regional_sales = skew_join(eligible, store_regions, ["store_id"], "inner").select(
        "region_id", month, "product_id", "quantity", "amount"
    )
    agg_exprs = sum_or_zero("quantity").alias("units"), money_sum_or_zero(
        "amount"
    ).alias("money")
    return (
        aggregate_high_cardinality(
            regional_sales, ["region_id", "month", "product_id"], *agg_exprs
        )
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top)
        .select(
            "region_id",
            year_month_label("month").alias("year_month"),
            "sales_rank",
            "product_id",
            F.col("units").alias("total_quantity"),
            F.col("money").alias("total_amount"),
        )
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share.

    A product is ``A`` if higher-ranked products account for less than ``a_percent`` of revenue,
    ``B`` if they account for less than ``b_percent``, and ``C`` otherwise.
    """
    totals = materialize_if_large(
        sales.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(money_sum("amount").alias("total_amount"))
        .where("total_amount > 0")
    )
    ranked = with_running_totals(
        totals.withColumn("descending_amount", -F.col("total_amount")),
        order_by=["descending_amount", "product_id"],
        values={"sales_rank": F.lit(1), "cumulative": F.col("total_amount")},
    ).withColumn("revenue", totals.agg(F.sum("total_amount")).scalar())
    preceding_revenue_x100 = F.expr("(cumulative - total_amount) * 100")
    total_revenue = F.col("revenue")
    return ranked.select(
        "product_id",
        "total_amount",
        "sales_rank",
        ratio(F.col("cumulative"), total_revenue).alias("cumulative_share"),
        F.when(preceding_revenue_x100 < total_revenue * a_percent, "A")
        .when(preceding_revenue_x100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def find_sales_gaps(
    sales: DataFrame, min_days: int = 14, mean_multiplier: int = 3
) -> DataFrame:
    """Find gaps between a product's sale dates that are long in days and relative to its mean gap.

    Sale dates are deduplicated first, so each window partition has at most one row per day.
    """
    sale_dates = (
        sales.where(
            "product_id IS NOT NULL AND transaction_time IS NOT NULL AND quantity > 0"
        )
        .select("product_id", F.to_date("transaction_time").alias("last_sold"))
        .distinct()
    )
    date_window = Window.partitionBy("product_id").orderBy("last_sold")
    product_window = Window.partitionBy("product_id")
    gap = F.col("gap_days")
    return (
        sale_dates.withColumn("next_sold", F.lead("last_sold").over(date_window))
        .withColumn("gap_days", F.date_diff("next_sold", "last_sold"))
        .withColumns(
            {
                "span": F.sum(gap).over(product_window),
                "gaps": F.count(gap).over(product_window),
            }
        )
        .where(
            (gap >= min_days) & (gap * F.col("gaps") >= F.col("span") * mean_multiplier)
        )
        .withColumn("mean_gap_days", F.expr("span / gaps"))
        .drop("span", "gaps")
    )


def top_products_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five best-selling products per region and month."""
    source = SourceFolder(spark, source_dir)
    return rank_top_products(source.table(SALES), read_valid_rows(source, STORE))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products as A (top 80% of revenue), B (next 15%) or C (the remainder)."""
    return assign_abc_classes(SourceFolder(spark, source_dir).table(SALES))


def product_sales_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unusually long sales gaps, which may indicate stock-outs or missing extracts."""
    return find_sales_gaps(SourceFolder(spark, source_dir).table(SALES))
