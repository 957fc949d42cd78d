"""Customer purchase reports over all sales with a customer id, including duplicates and returns."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import is_before, month_number, month_start_date
from tillhouse.functions.measures import money_sum_or_zero
from tillhouse.model.retail import FULL_EXTRACT_TIME, SALES
from tillhouse.model.specs import MONEY
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.sources.folder import SourceFolder

SCORE_LEVELS = 5


def compute_rfm_scores(sales: DataFrame, report_date: date) -> DataFrame:
    """Score each customer's recency, frequency and spend before ``report_date`` from 1 to 5.

    A score is 1 plus the number of quintile boundaries the customer exceeds, so ties share a
    score. Exceeding the k-th boundary is equivalent to at least k/5 of customers being strictly
    worse on that metric. Twelve cut points therefore score all customers without a global ranking.
    """
    sale_date = F.to_date("transaction_time")
    customers = materialize_if_large(
        sales.where(
            F.isnotnull("customer_id") & is_before("transaction_time", report_date)
        )
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(report_date), F.max(sale_date)).alias("recency_days"),
            F.count_distinct(sale_date).alias("frequency"),
            money_sum_or_zero("amount").alias("monetary"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    metrics_df = customers.select(
        *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
    )
    metrics_df = metrics_df.unpivot([], None, "score", "merit")
    probabilities = [Fraction(k, SCORE_LEVELS) for k in range(1, SCORE_LEVELS)]
    cut_points = exact_quantiles(metrics_df, "score", "merit", probabilities).collect()

    def score_metric(name: str) -> Column:
        exceeded = [
            (metrics[name] > row.merit).cast("int")
            for row in cut_points
            if row.score == name
        ]
        return sum(exceeded, F.lit(1))

    return customers.withColumns({name: score_metric(name) for name in metrics})


def build_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    month = month_start_date("transaction_time").alias("month")
    cohort_activity = (
        sales.where("customer_id IS NOT NULL AND transaction_time IS NOT NULL")
        .groupBy("customer_id", month)
        .agg(F.sum("amount").alias("money"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", month_number("month") - month_number("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("money").alias("money"),
        )
    )
    # Every customer is active in the cohort's first month, so the peak count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "money AS total_amount",
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return RFM scores for each customer with purchases, as of the full extract date."""
    return compute_rfm_scores(
        SourceFolder(spark, source_dir).table(SALES), FULL_EXTRACT_TIME.date()
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return build_cohorts(SourceFolder(spark, source_dir).table(SALES))
