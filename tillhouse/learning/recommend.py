"""Recommend products that a customer has not bought yet.

The model is a mixture of latent classes (the ``taste`` column), each a distribution over all
products, fitted to every purchase by expectation-maximisation. A customer is recommended the most
popular products in their class. Each step is a join and an aggregation linear in the number of
purchases, so no product-product or customer-product cross join is needed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import is_before
from tillhouse.model.retail import SALES
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.skew import lookup_join, aggregate_high_cardinality, skew_join
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.sizing import (
    estimate_fan_out_task_count,
    is_cheap_to_shuffle,
    estimate_task_count,
)
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse

CUTOFF = date(2023, 10, 1)
NUM_LATENT_CLASSES = 24
ITERATIONS = 6

# Pseudo-count of buyers per product, split by class weight, to limit the effect of rare products.
PRIOR_BUYERS = 20

# Longer histories are chunked so that a high-volume customer does not produce an oversized row.
PRODUCTS_PER_LIST = 4096

# Responsibilities and log-likelihoods use fixed-point integers, so sums are order-independent.
_FIXED_POINT_SCALE = 1000


def recommendations(
    sales: DataFrame, cutoff: date, length: int = 10, tastes: int = NUM_LATENT_CLASSES
) -> DataFrame:
    """Return ranked unpurchased products for each customer with a purchase before ``cutoff``.

    Every product sold is a candidate, so a list is short only if no unpurchased ones remain.
    """
    training_sales = sales.where(
        is_before("transaction_time", cutoff) & (F.col("quantity") > 0)
    )
    purchases = _deduplicate_pairs(
        training_sales.select("customer_id", "product_id").dropna()
    )
    histories = _build_purchase_histories(purchases)
    counts = histories.groupBy("customer_id").agg(
        F.sum(F.size("products")).alias("bought")
    )
    customers = materialize(
        _fit_latent_classes(purchases, histories, tastes).join(counts, "customer_id")
    )
    owned = _join_and_explode_histories(histories, customers)
    ranking = materialize(_rank_products(owned, tastes))
    owned = skew_join(owned, ranking, ["taste", "product_id"], "inner")
    class_offset = F.col("taste").cast("long") * (ranking.count() // tastes)
    # Prune unreachable positions: a list skips at most as many products as the customer bought.
    owned_in_range = owned.where(
        F.col("position") < class_offset + F.col("bought") + length
    )
    top_positions = _top_unowned_positions(
        materialize(owned_in_range.select("customer_id", "taste", "position")),
        customers.select("customer_id", "taste", class_offset.alias("position")),
        length,
    )
    top_products = skew_join(
        materialize(top_positions), ranking, ["taste", "position"], "inner"
    )
    return top_products.select("customer_id", "list_rank", "product_id")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate customer-product pairs and materialize them clustered by customer."""
    distinct = aggregate_high_cardinality(
        pairs, pairs.columns, F.count("*"), in_ranges=True
    )
    if is_cheap_to_shuffle(pairs):
        distinct = distinct.repartition(
            estimate_fan_out_task_count(pairs), "customer_id"
        )
    return materialize(
        distinct.select(*pairs.columns).sortWithinPartitions(*pairs.columns)
    )


def _build_purchase_histories(purchases: DataFrame) -> DataFrame:
    """Collect each customer's ``products`` into arrays, chunked across rows to bound their size.

    Chunk boundaries do not affect any downstream sum.
    """
    chunk_id = F.expr(f"monotonically_increasing_id() DIV {PRODUCTS_PER_LIST}")
    chunked = purchases.withColumn("piece", chunk_id)
    num_partitions = estimate_task_count(purchases.sparkSession, purchases.count())
    grouped = chunked.repartition(num_partitions, "piece").groupBy(
        "customer_id", "piece"
    )
    return materialize(
        grouped.agg(F.collect_list("product_id").alias("products")).drop("piece")
    )


def _join_and_explode_histories(
    histories: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join customer columns before exploding to ``product_id``, so only arrays are shuffled."""
    joined = lookup_join(histories, customers, ["customer_id"], "inner")
    return joined.withColumn("product_id", F.explode("products")).drop("products")


def _fit_latent_classes(
    purchases: DataFrame, histories: DataFrame, tastes: int
) -> DataFrame:
    """Return each customer's most likely class, running EM initialized from a hash of the id."""
    class_ids = range(tastes)
    initial_class = F.pmod(F.xxhash64("customer_id"), F.lit(tastes)).alias("taste")
    responsibilities = _with_one_hot_weights(
        materialize(histories.select("customer_id", initial_class).distinct()), tastes
    )
    for _ in range(ITERATIONS):
        weighted_purchases = _join_and_explode_histories(histories, responsibilities)
        buyer_counts, weights = _count_buyers_by_class(weighted_purchases, tastes)
        # Leave out the customer's own contribution, or initial assignments would self-reinforce.
        log_lifts = (
            f"ln((buyers{k} - share{k}) / ({weights[k]} * (buyers - {_FIXED_POINT_SCALE})))"
            for k in class_ids
        )
        score_exprs = [
            F.expr(f"sum(bigint({log_lift} * {_FIXED_POINT_SCALE}))")
            for log_lift in log_lifts
        ]
        class_scores = (
            lookup_join(
                weighted_purchases,
                buyer_counts,
                ["product_id"],
                "inner",
                keys_like=purchases,
            )
            .groupBy("customer_id")
            .agg(F.array(*score_exprs).alias("fit"))
        )
        odds = class_scores.selectExpr(
            "customer_id",
            "int(array_position(fit, array_max(fit)) - 1) AS taste",
            f"transform(fit, own -> exp((own - array_max(fit)) / {_FIXED_POINT_SCALE})) AS odds",
        ).withColumn(
            "total", F.expr("aggregate(odds, 0D, (total, more) -> total + more)")
        )
        normalised = (
            f"bigint(odds[{k}] / total * {_FIXED_POINT_SCALE}) AS share{k}"
            for k in class_ids
        )
        responsibilities = materialize(
            odds.selectExpr("customer_id", "taste", *normalised)
        )
    return responsibilities.select("customer_id", "taste")


def _with_one_hot_weights(df: DataFrame, tastes: int) -> DataFrame:
    """One-hot encode ``taste`` into fixed-point ``share<k>`` columns."""
    weight_exprs = (
        f"if(taste = {k}, {_FIXED_POINT_SCALE}L, 0L) AS share{k}" for k in range(tastes)
    )
    return df.selectExpr("*", *weight_exprs)


def _count_buyers_by_class(
    weighted_purchases: DataFrame, tastes: int
) -> tuple[DataFrame, list[str]]:
    """Return each product's smoothed buyer counts, total and per class, and the class weights."""
    sums = [F.sum(f"share{k}").alias(f"share{k}") for k in range(tastes)]
    observed_counts = materialize(
        weighted_purchases.groupBy("product_id").agg(F.count("*").alias("real"), *sums)
    )
    totals = [
        (total or 0) + _FIXED_POINT_SCALE
        for total in observed_counts.agg(*sums).first()
    ]
    weights = [f"{total / sum(totals):.17e}" for total in totals]
    prior = PRIOR_BUYERS * _FIXED_POINT_SCALE
    smoothed_counts = observed_counts.selectExpr(
        "product_id",
        f"`real` * {_FIXED_POINT_SCALE} + {prior} AS buyers",
        *(
            f"share{k} + {prior} * {weight} AS buyers{k}"
            for k, weight in enumerate(weights)
        ),
    )
    return smoothed_counts, weights


def _rank_products(purchases: DataFrame, tastes: int) -> DataFrame:
    """Rank all products by popularity in each class, with ``position`` continuing across them."""
    negated_counts = F.array(*(-F.col(f"buyers{k}") for k in range(tastes)))
    buyer_counts, _ = _count_buyers_by_class(
        _with_one_hot_weights(purchases, tastes), tastes
    )
    scored = buyer_counts.select(
        "product_id", F.posexplode(negated_counts).alias("taste", "descending")
    )
    sort_keys = ["taste", "descending", "product_id"]
    return number_rows(materialize(scored), "position", sort_keys, start=0).drop(
        "descending"
    )


def _top_unowned_positions(
    owned: DataFrame, start_positions: DataFrame, length: int
) -> DataFrame:
    """Return each customer's first ``length`` unowned positions from their start position.

    These lie within ``length`` of the start of one of the first ``length`` gaps in the owned
    positions, so even a high-volume customer has few candidates. Positions past the end of a class
    are dropped by the later join to the ranking.
    """
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("position"))

    def select_top_unowned(candidates: DataFrame) -> DataFrame:
        unowned = candidates.join(owned, owned.columns, "left_anti")
        return unowned.withColumn("list_rank", rank).where(F.col("list_rank") <= length)

    gap_starts = select_top_unowned(
        owned.withColumn("position", F.col("position") + 1).unionByName(start_positions)
    )
    next_positions = F.expr(
        f"explode(sequence(position, position + {length - 1})) AS position"
    )
    return select_top_unowned(
        gap_starts.select("customer_id", "taste", next_positions).distinct()
    )


@scratch_scope()
def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ten recommendations per customer, trained on purchases before October 2023."""
    top_products = recommendations(SourceFolder(spark, source_dir).table(SALES), CUTOFF)
    return Warehouse.fresh(spark).models.table("recommendations").replace(top_products)
