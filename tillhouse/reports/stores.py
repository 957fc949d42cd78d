"""Store-level sales reports.

Each report first aggregates sales to one row per store and period. This bounds a store's window
partition by the number of calendar periods, regardless of its sales volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    month_number,
    month_start_date,
    year_month_label,
)
from tillhouse.functions.coercions import to_money
from tillhouse.functions.measures import money_sum_or_zero, ratio, sum_or_zero
from tillhouse.model.retail import SALES
from tillhouse.runtime.sizing import estimate_fan_out_task_count
from tillhouse.sources.folder import SourceFolder

WEEK_DAYS = 7
TRAILING_DAYS = 28


def compute_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute each store's monthly and year-to-date totals, and its MoM and YoY growth.

    Growth is null unless the month exactly one or twelve months earlier has a positive total.
    """
    month = month_start_date("transaction_time").alias("month")
    totals = _drop_null_store_or_time(sales).groupBy("store_id", month)
    totals = totals.agg(money_sum_or_zero("amount").alias("total_amount"))
    month_window = Window.partitionBy("store_id").orderBy("month_number")
    ytd_window = Window.partitionBy("store_id", F.year("month")).orderBy("month")

    def growth_rate(months: int) -> Column:
        prior_total = F.max("total_amount").over(
            month_window.rangeBetween(-months, -months)
        )
        return F.when(
            prior_total > 0, ratio(F.col("total_amount") - prior_total, prior_total)
        )

    return (
        totals.withColumn("month_number", month_number("month"))
        .withColumns({"month_growth": growth_rate(1), "year_growth": growth_rate(12)})
        .withColumn(
            "year_to_date_amount", to_money(F.sum("total_amount").over(ytd_window))
        )
        .select(*totals.columns, "year_to_date_amount", "month_growth", "year_growth")
    )


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute each store's daily revenue with trailing 7-day and 28-day totals.

    Gaps between trading days are zero-filled only while the trailing 28-day window contains a
    trading day. A sale with an outlier timestamp therefore adds 28 rows, not years of zeros.
    """
    day = F.to_date("transaction_time").alias("trading_day")
    daily_totals = (
        _drop_null_store_or_time(sales)
        .groupBy("store_id", day)
        .agg(sum_or_zero("amount").alias("taken"))
    )
    trading_day_window = Window.partitionBy("store_id").orderBy("trading_day")
    days_to_next = F.date_diff(
        F.lead("trading_day").over(trading_day_window), "trading_day"
    )
    date_window = Window.partitionBy("store_id").orderBy("sales_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap_filled = (
        daily_totals.repartition(estimate_fan_out_task_count(sales), "store_id")
        .withColumn(
            "days", F.least(F.coalesce(days_to_next, F.lit(1)), F.lit(TRAILING_DAYS))
        )
        .withColumn("days_later", F.expr("explode(sequence(0, days - 1))"))
        .withColumn("sales_date", F.date_add("trading_day", "days_later"))
        .withColumn("taken", F.expr("if(days_later = 0, taken, 0)"))
        .withColumns(
            {
                "taken_so_far": F.sum("taken").over(cumulative_window),
                "days_so_far": F.count_if(F.col("days_later") == 0).over(
                    cumulative_window
                ),
            }
        )
    )

    def trailing_sum(cumulative_col: str, days: int) -> Column:
        # A row-based lag is exact because dates are contiguous wherever the window contains sales.
        return F.col(cumulative_col) - F.lag(cumulative_col, days, 0).over(date_window)

    return gap_filled.select(
        "store_id",
        "sales_date",
        to_money(F.col("taken")).alias("day_amount"),
        to_money(trailing_sum("taken_so_far", WEEK_DAYS)).alias("amount_7d"),
        to_money(trailing_sum("taken_so_far", TRAILING_DAYS)).alias("amount_28d"),
        trailing_sum("days_so_far", TRAILING_DAYS)
        .cast("int")
        .alias("trading_days_28d"),
    )


def aggregate_by_weekday_hour(sales: DataFrame) -> DataFrame:
    """Aggregate by store, weekday (Monday is 1) and hour, with shares of the store's sale count."""
    date = F.to_date("transaction_time")
    hour = F.hour("transaction_time")
    hourly_groups = _drop_null_store_or_time(sales).groupBy(
        "store_id", date.alias("date"), hour.alias("hour_of_day")
    )
    store_total = F.sum("sale_count").over(Window.partitionBy("store_id"))
    return (
        hourly_groups.agg(
            F.count("*").alias("sales"),
            F.count_if(F.isnull("customer_id")).alias("anonymous"),
            F.sum("amount").alias("money"),
        )
        .groupBy(
            "store_id", (F.weekday("date") + 1).alias("day_of_week"), "hour_of_day"
        )
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("anonymous").alias("anonymous_sales"),
            F.count("*").alias("trading_days"),
            money_sum_or_zero("money").alias("total_amount"),
        )
        .withColumn("store_share", F.col("sale_count") / store_total)
    )


def aggregate_revenue_by_discount(sales: DataFrame) -> DataFrame:
    """Aggregate gross revenue, discounts and net revenue by store, month and discount band."""
    band = F.expr("""CASE WHEN amount IS NULL OR amount <= 0 THEN 'not_priced'
                WHEN discount IS NULL OR discount <= 0 THEN 'none'
                WHEN discount * 20 <= amount THEN 'up_to_5'
                WHEN discount * 10 <= amount THEN 'up_to_10'
                ELSE 'over_10' END""")
    month = month_start_date("transaction_time").alias("year_month")
    return (
        sales.groupBy("store_id", month, band.alias("band"))
        .agg(
            F.count("*").alias("sale_count"),
            money_sum_or_zero("amount").alias("gross_amount"),
            money_sum_or_zero("discount").alias("total_discount"),
        )
        .withColumn("year_month", year_month_label("year_month"))
        .withColumn("net_amount", to_money(F.expr("gross_amount - total_discount")))
    )


def _drop_null_store_or_time(sales: DataFrame) -> DataFrame:
    return sales.where("store_id IS NOT NULL AND transaction_time IS NOT NULL")


def store_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth for each store."""
    return compute_monthly_growth(SourceFolder(spark, source_dir).table(SALES))


def store_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's gap-filled daily revenue series with trailing totals."""
    return compute_daily_trend(SourceFolder(spark, source_dir).table(SALES))


def store_trading_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's sales by weekday and hour, including anonymous sale counts."""
    return aggregate_by_weekday_hour(SourceFolder(spark, source_dir).table(SALES))


def discount_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's monthly revenue by discount band."""
    return aggregate_revenue_by_discount(SourceFolder(spark, source_dir).table(SALES))
