"""Market basket analysis: find products that are bought together.

Sales have no receipt number, so a basket is identified by store, customer and transaction time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.retail import SALES
from tillhouse.operators.frames import union_all, drop_null_rows
from tillhouse.operators.overlap import LARGE_GROUP, OverlapSearch
from tillhouse.operators.skew import (
    expanding_join,
    lookup_join,
    aggregate_high_cardinality,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder

_BASKET_KEY = ["store_id", "customer_id", "transaction_time"]


def build_basket_items(sales: DataFrame) -> DataFrame:
    """Materialize one row per basket (``group``) and distinct product (``member``).

    Rows are clustered by basket so they compress well and are pre-aggregated before a shuffle.
    """
    non_null = drop_null_rows(sales, *_BASKET_KEY, "product_id").select(
        *_BASKET_KEY, "product_id"
    )
    distinct = aggregate_high_cardinality(
        non_null, non_null.columns, F.count("*"), in_ranges=True
    )
    items = distinct.sortWithinPartitions(*non_null.columns).select(
        F.struct(*_BASKET_KEY).alias("group"), F.col("product_id").alias("member")
    )
    return materialize(items)


def compute_product_affinities(
    items: DataFrame, min_baskets: int = 5, large_basket: int = LARGE_GROUP
) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    pairs = _prepare_frequent_pair_search(items, min_baskets, large_basket).pairs()
    return pairs.withColumn(
        "baskets", items.agg(F.count_distinct("group")).scalar()
    ).selectExpr(
        "least(a, b) AS product_a",
        "greatest(a, b) AS product_b",
        "shared AS basket_count",
        "shared / if(a < b, size_a, size_b) AS confidence_a",
        "shared / if(a < b, size_b, size_a) AS confidence_b",
        "double(shared) * baskets / (double(size_a) * size_b) AS lift",
    )


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int = 10,
    max_size: int = 4,
    large_basket: int = LARGE_GROUP,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that occur in at least ``min_baskets`` baskets.

    Itemsets grow one product at a time, as in Eclat: two frequent itemsets that differ only in
    their last product form a candidate in each basket containing both. Products are ordered by
    ascending support to limit the extensions per itemset. Spark's FP-growth cannot cap itemset
    size, so a few large identical baskets would make it enumerate all of their subsets.
    """
    search = _prepare_frequent_pair_search(items, min_baskets, large_basket)
    pairs = materialize(search.pairs())
    levels = [pairs.selectExpr("array(a, b) AS products", "shared AS basket_count")]
    itemsets = search.shared_groups(pairs).selectExpr(
        "group", "a AS p1", "b AS p2", "size_b AS size"
    )
    for set_size in range(3, max_size + 1):
        item_cols = [f"p{position}" for position in range(1, set_size + 1)]
        candidates = materialize(_extend_itemsets(materialize(itemsets), item_cols))
        counts = candidates.groupBy(*item_cols).agg(F.count("*").alias("basket_count"))
        frequent = materialize(counts.where(counts.basket_count >= min_baskets))
        levels.append(
            frequent.select(F.array(*item_cols).alias("products"), "basket_count")
        )
        itemsets = lookup_join(
            candidates, frequent.select(*item_cols), item_cols, "left_semi"
        )
    return union_all(levels).select(
        F.array_join(F.sort_array("products").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("products").alias("set_size"),
        "basket_count",
    )


def _prepare_frequent_pair_search(
    items: DataFrame, min_baskets: int, large_basket: int
) -> OverlapSearch:
    return OverlapSearch.prepare(
        items, lambda *_: F.lit(min_baskets), min_baskets, min_baskets, large_basket
    )


def _extend_itemsets(itemsets: DataFrame, item_cols: list[str]) -> DataFrame:
    """Self-join each basket's itemsets on their prefix. ``size`` is the last item's support."""
    *prefix_cols, last_col, new_col = item_cols
    extensions = itemsets.withColumnsRenamed({last_col: new_col, "size": "added_size"})
    return (
        expanding_join(itemsets, extensions, ["group", *prefix_cols])
        .where(f"size < added_size OR size = added_size AND {last_col} < {new_col}")
        .selectExpr("group", *item_cols, "added_size AS size")
    )


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs bought together at least five times, with confidence and lift."""
    return compute_product_affinities(
        build_basket_items(SourceFolder(spark, source_dir).table(SALES))
    )


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return bundle candidates: two to four products bought together at least ten times."""
    return find_frequent_itemsets(
        build_basket_items(SourceFolder(spark, source_dir).table(SALES))
    )
