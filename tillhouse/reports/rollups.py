"""Sales aggregates at every level of the location and product hierarchies.

All source sales are included, even duplicates. A sale with a missing dimension row is kept, with
null ids for the unresolved ancestor levels, so every level sums to the same total.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start_date, year_month_label
from tillhouse.functions.measures import money_sum, ratio
from tillhouse.model.retail import PRODUCT, REGION, SALES, STORE, SUBCATEGORY
from tillhouse.operators.lookups import flatten_levels
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_hierarchy_levels


def roll_up_by_location(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return monthly totals per store, region, country and overall; ``level`` gives the grain."""
    month = month_start_date("transaction_time").alias("month")
    store_totals = sales.groupBy("store_id", month).agg(
        F.count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("money"),
    )
    id_cols = ["country_id", "region_id", "store_id"]
    grouping_sets = [
        ["year_month", *id_cols[:depth]] for depth in range(len(id_cols) + 1)
    ]
    return (
        store_totals.join(stores, "store_id", "left")
        .withColumn("year_month", year_month_label("month"))
        .groupingSets(grouping_sets, "year_month", *id_cols)
        .agg(
            _rollup_level(id_cols).alias("level"),
            F.sum("sales").alias("sale_count"),
            F.sum("units").alias("total_quantity"),
            money_sum("money").alias("total_amount"),
        )
        .select(
            "level",
            "year_month",
            *id_cols,
            "sale_count",
            "total_quantity",
            "total_amount",
        )
    )


def roll_up_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return product, subcategory, category and grand totals, each with its share of its parent."""
    product_totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("money")
    )
    id_cols = ["category_id", "subcategory_id", "product_id"]
    totals = materialize_if_large(
        product_totals.join(products, "product_id", "left")
        .rollup(*id_cols)
        .agg(
            _rollup_level(id_cols).alias("level"),
            (len(id_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("units").alias("total_quantity"),
            money_sum("money").alias("total_amount"),
        )
    )

    def id_path(depth: Column) -> Column:
        return F.when(depth >= 0, F.slice(F.array(*id_cols), 1, depth))

    depth = F.col("depth")
    parents = totals.where(depth < len(id_cols)).select(
        id_path(depth).alias("parent"), F.col("total_amount").alias("parent_amount")
    )
    share = ratio(F.col("total_amount"), F.col("parent_amount"))
    return skew_join(
        totals.withColumn("parent", id_path(depth - 1)), parents, ["parent"]
    ).select(
        "level", *id_cols, "total_quantity", "total_amount", share.alias("parent_share")
    )


def build_sales_cube(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of totals and exact distinct customer counts by country, category and year."""
    with_country = skew_join(
        sales, stores.select("store_id", "country_id"), ["store_id"]
    )
    categories = products.select("product_id", "category_id")
    with_category = skew_join(with_country, categories, ["product_id"], keys_like=sales)
    dimensions = {
        "by_country": "country_id",
        "by_category": "category_id",
        "by_year": "sales_year",
    }
    # The cube expands each row into eight, so pre-aggregate the sales by customer first.
    return (
        with_category.withColumn("sales_year", F.year("transaction_time"))
        .groupBy(*dimensions.values(), "customer_id")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("money"))
        .cube(*dimensions.values())
        .agg(
            *(
                (F.grouping(column) == 0).alias(flag)
                for flag, column in dimensions.items()
            ),
            F.sum("sales").alias("sale_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_sum("money").alias("total_amount"),
        )
        .select(
            *dimensions,
            *dimensions.values(),
            "sale_count",
            "customer_count",
            "total_amount",
        )
    )


def _rollup_level(id_cols: list[str]) -> Column:
    """Return the name of each row's most granular grouping level in a rollup over ``id_cols``."""
    labels = [
        F.when(F.grouping(name) == 0, name.removesuffix("_id"))
        for name in reversed(id_cols)
    ]
    return F.coalesce(*labels, F.lit("all"))


def _read_store_hierarchy(source: SourceFolder) -> DataFrame:
    return flatten_levels(read_hierarchy_levels(source, STORE, REGION), "left")


def _read_product_hierarchy(source: SourceFolder) -> DataFrame:
    return flatten_levels(read_hierarchy_levels(source, PRODUCT, SUBCATEGORY), "left")


def location_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly sales at every level of the location hierarchy."""
    source = SourceFolder(spark, source_dir)
    return roll_up_by_location(source.table(SALES), _read_store_hierarchy(source))


def product_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales at every product hierarchy level, with each member's share of its parent."""
    source = SourceFolder(spark, source_dir)
    return roll_up_by_product(source.table(SALES), _read_product_hierarchy(source))


def country_category_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales cube over country, category and year."""
    source = SourceFolder(spark, source_dir)
    return build_sales_cube(
        source.table(SALES),
        _read_store_hierarchy(source),
        _read_product_hierarchy(source),
    )
