"""Approximate reports that use sketches and sampling to trade accuracy for speed.

Sketches have a bounded size and are built per partition before the shuffle, so skew toward one
store or customer adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start_date, year_month_label
from tillhouse.model.retail import SALES
from tillhouse.operators.frames import drop_null_rows
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows
from tillhouse.sources.warehouse import Warehouse

# HyperLogLog with 2^13 registers: at most 8 KB, and a standard error of about 1.2%.
HLL_PRECISION = 13

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2000

# Frequent-items sketch capacity. Keeps the count error below 0.05% of the input size.
TRACKED_VALUES = 4000

# Shard each column's values across this many sketches to parallelize the merge.
SKETCHES_PER_COLUMN = 8


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers and a sale count per store and month."""
    month = month_start_date("transaction_time").alias("year_month")
    return (
        drop_null_rows(sales, "store_id", "customer_id", "transaction_time")
        .groupBy("store_id", month)
        .agg(
            F.count("*").alias("sale_count"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
        .withColumn("year_month", year_month_label("year_month"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store and month, per store, per month and overall."""
    level = F.get(
        F.lit(["store_month", "store", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("store_id", "year_month")
        .agg(
            level.alias("level"),
            F.sum("sale_count").alias("sale_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select("level", "store_id", "year_month", "sale_count", "customer_estimate")
    )


def estimate_amount_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per store, returning actual amounts within 0.05% rank error.

    The sketch stores doubles, which can lose precision for large amounts. Each estimate is
    therefore joined back to the store's largest amount that rounds to the same double.
    """
    amounts = drop_null_rows(sales, "store_id", "amount").selectExpr(
        "store_id", "amount", "double(amount) AS rounded"
    )
    probabilities = [percent / 100 for percent in percentiles]
    store_percentiles = amounts.groupBy("store_id").agg(
        F.count("*").alias("sale_count"),
        F.percentile_approx("rounded", probabilities, PERCENTILE_ACCURACY).alias(
            "found"
        ),
    )
    estimates = materialize_if_large(
        store_percentiles.select(
            "store_id", "sale_count", F.posexplode("found").alias("index", "rounded")
        )
    )
    matched_amounts = skew_join(amounts, estimates, ["store_id", "rounded"], "inner")
    return matched_amounts.groupBy("store_id", "sale_count").agg(
        *(
            F.max(F.when(F.col("index") == index, F.col("amount"))).alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find values in each column with an estimated frequency of at least ``min_share`` of all rows.

    Allowing for sketch error, the default reports every value above 0.5% and none below 0.4%.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "member_id").dropna()
    shard = F.pmod(F.hash("member_id"), F.lit(SKETCHES_PER_COLUMN))
    max_candidates = min(int(2 / min_share), TRACKED_VALUES)
    top_k = F.expr(f"approx_top_k(member_id, {max_candidates}, {TRACKED_VALUES})")
    return (
        unpivoted.groupBy("column_name", shard)
        .agg(top_k.alias("top"))
        .select("column_name", F.inline("top").alias("member_id", "row_estimate"))
        .withColumn("total_rows", df.agg(F.count("*")).scalar())
        .where(F.col("row_estimate") >= F.col("total_rows") * min_share)
    )


def sample_per_store(
    sales: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` sales per store, with weights that sum to its sale count.

    Sale ids must be unique. Rows with the smallest id hashes are selected, so the sample depends
    on ``seed`` but not on row order. Spark keeps only the top ``sample_size`` rows per store in
    each partition before the shuffle.
    """
    eligible = materialize_if_large(
        sales.where("store_id IS NOT NULL").select(
            "id", "store_id", "transaction_time", "amount"
        )
    )
    hash_window = Window.partitionBy("store_id").orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled = eligible.withColumn("draw", F.row_number().over(hash_window)).where(
        F.col("draw") <= sample_size
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(sample_size))
    weights = eligible.groupBy("store_id").agg(weight.alias("weight"))
    return sampled.join(weights, "store_id").select(*eligible.columns, "weight")


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save customer sketches per store and month, then estimate distinct counts at each level."""
    sketches = customer_sketches(SourceFolder(spark, source_dir).table(SALES))
    stored_sketches = (
        Warehouse.fresh(spark).reports.table("customer_sketches").replace(sketches)
    )
    return roll_up_sketches(stored_sketches)


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each store's sale amounts."""
    return estimate_amount_percentiles(SourceFolder(spark, source_dir).table(SALES))


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stores, products and customers that each account for about 0.5% or more of sale rows."""
    sales = SourceFolder(spark, source_dir).table(SALES)
    return find_heavy_hitters(sales, [parent.column for parent in SALES.parents])


def sample_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic audit sample of 50 sales per store."""
    return sample_per_store(read_valid_rows(SourceFolder(spark, source_dir), SALES))
