"""Price elasticity of demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import PRODUCT, SALES
from tillhouse.operators.frames import drop_null_rows
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows

# With less variation in log prices than this, a slope would be rounding noise.
MIN_PRICE_VARIATION = 1e-6


def estimate_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the least-squares slope of log quantity on log unit price per subcategory.

    Both are mean-centred per product to control for price differences between products.
    The centred sums are each product's second moments, computed in a single aggregation.
    """
    log_sales = sales.where("quantity > 0 AND amount > 0").selectExpr(
        "product_id", "ln(double(amount) / quantity) AS x", "ln(quantity) AS y"
    )
    moments = log_sales.groupBy("product_id").agg(
        F.count("*").alias("sales"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_sxx("y", "x").alias("xx"),
    )
    categorized = drop_null_rows(products, "subcategory_id").withColumnRenamed(
        "id", "product_id"
    )
    slope = F.when(F.sum("xx") >= MIN_PRICE_VARIATION, F.sum("xy") / F.sum("xx"))
    return (
        moments.join(categorized, "product_id")
        .groupBy("subcategory_id")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.count("*").alias("product_count"),
            slope.alias("elasticity"),
        )
    )


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each subcategory."""
    source = SourceFolder(spark, source_dir)
    return estimate_elasticities(source.table(SALES), read_valid_rows(source, PRODUCT))
