"""Denormalised tables that analysts can query without joins."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_month_label
from tillhouse.model.retail import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    PRODUCT,
    REGION,
    SALES,
    STORE,
    SUBCATEGORY,
)
from tillhouse.operators.identity import deduplicate_rows
from tillhouse.operators.lookups import flatten_levels
from tillhouse.operators.skew import lookup_join
from tillhouse.runtime.scratch import materialize_if_large, scratch_scope
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import MonthPartitionedTable
from tillhouse.sources.members import read_hierarchy_levels, read_valid_rows
from tillhouse.sources.pruning import in_months, within_range_of
from tillhouse.sources.warehouse import Warehouse

_LOCATION_LABELS = ["store_desc", "region_desc", "country_desc"]
_PRODUCT_LABELS = ["product_desc", "subcategory_desc", "category_desc"]
_CUSTOMER_LABELS = ["customer_first_name", "customer_last_name"]


def flatten_products(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Join products to their subcategory and category; ``chain_status`` flags a missing level."""
    levels = [
        (PRODUCT.name, products),
        (SUBCATEGORY.name, subcategories.withColumn("has_subcategory", F.lit(True))),
        (CATEGORY.name, categories.withColumn("has_category", F.lit(True))),
    ]
    return flatten_levels(levels, "left").select(
        "product_id",
        "product_desc",
        "subcategory_id",
        "subcategory_desc",
        "category_id",
        "category_desc",
        F.when(F.isnull("has_subcategory"), "no_subcategory")
        .when(F.isnull("has_category"), "no_category")
        .otherwise("complete")
        .alias("chain_status"),
    )


def sales_star(
    source: SourceFolder, months: Collection[str | None] | None = None
) -> DataFrame:
    """Return valid sales with location, product and customer labels, for all or given months."""
    stores = flatten_levels(read_hierarchy_levels(source, STORE, REGION, COUNTRY))
    products = flatten_levels(
        read_hierarchy_levels(source, PRODUCT, SUBCATEGORY, CATEGORY)
    )
    stores = stores.select("store_id", *_LOCATION_LABELS)
    products = products.select("product_id", *_PRODUCT_LABELS)
    customers = read_valid_rows(source, CUSTOMER).selectExpr(
        "id AS customer_id", *_CUSTOMER_LABELS
    )

    # Join the largest dimension first so that joins that may shuffle carry the fewest columns.
    sales = source.table(SALES)
    star = (
        deduplicate_rows(sales, stored=True)
        if months is None
        else _filter_unique_ids_in_months(sales, months)
    )
    for dim_df, how in ((customers, "left"), (products, "inner"), (stores, "inner")):
        lookup_df = materialize_if_large(dim_df)
        star = lookup_join(star, lookup_df, dim_df.columns[:1], how, keys_like=sales)
    return star.select(
        "id",
        year_month_label("transaction_time").alias("year_month"),
        "transaction_time",
        *_LOCATION_LABELS,
        *_PRODUCT_LABELS,
        *_CUSTOMER_LABELS,
        "quantity",
        "amount",
        "discount",
    )


def _filter_unique_ids_in_months(
    sales: DataFrame, months: Collection[str | None]
) -> DataFrame:
    """Deduplicate the sales in ``months`` and drop ids that also appear in other months.

    A row with the same id in another month is always a conflict, so only its id is needed.
    """
    month_filter = in_months("transaction_time", months)
    selected = sales.where(month_filter)
    other_month_ids = sales.where(
        within_range_of(selected, "id") & ~month_filter.eqNullSafe(True)
    ).select("id")
    return deduplicate_rows(selected).join(
        other_month_ids.distinct(), "id", "left_anti"
    )


@scratch_scope()
def publish_star(
    warehouse: Warehouse,
    source: SourceFolder,
    months: Collection[str | None] | None = None,
) -> DataFrame:
    """Overwrite the month-partitioned wide sales table, or only ``months``, and return it."""
    table = MonthPartitionedTable(warehouse.reports.table("sales_star"))
    if months is None:
        table.replace(sales_star(source))
    else:
        table.replace_months(sales_star(source, months), months)
    return table.read()


def flatten_product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product hierarchy as one flat dimension that flags missing parents."""
    source = SourceFolder(spark, source_dir)
    flattened = flatten_products(
        *(read_valid_rows(source, level) for level in (PRODUCT, SUBCATEGORY, CATEGORY))
    )
    return Warehouse.fresh(spark).reports.table("flat_product").replace(flattened)


def publish_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the sales with all dimension labels as one table, partitioned by month."""
    return publish_star(Warehouse.fresh(spark), SourceFolder(spark, source_dir))
