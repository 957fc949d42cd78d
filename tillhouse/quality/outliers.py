"""Detect unit price outliers, such as those caused by a misplaced decimal point."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import SALES
from tillhouse.model.specs import MONEY
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder


def find_price_outliers(
    sales: DataFrame, factor: int = 3, min_sales: int = 10
) -> DataFrame:
    """Find sales whose unit price is more than ``factor`` times above or below the product median.

    Unit prices are rounded to cents and compared with the exact lower median. Products with fewer
    than ``min_sales`` priced sales have no reliable baseline and are skipped.
    """
    unit_prices = sales.where(
        "product_id IS NOT NULL AND quantity > 0 AND amount > 0"
    ).select(
        "id",
        "store_id",
        "product_id",
        F.expr("amount / quantity").cast(MONEY).alias("unit_price"),
    )
    medians = materialize(
        exact_quantiles(unit_prices, "product_id", "unit_price", [Fraction(1, 2)])
        .where(F.col("group_size") >= min_sales)
        .selectExpr("product_id", "unit_price AS median_price")
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    return (
        skew_join(unit_prices, medians, ["product_id"], "inner")
        .where((price > median * factor) | (price * factor < median))
        .select(*unit_prices.columns, "median_price")
    )


def unit_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source sales priced at over three times, or under a third of, the product median."""
    return find_price_outliers(SourceFolder(spark, source_dir).table(SALES))
