"""Reconcile sales between the source and the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start_date, year_month_label
from tillhouse.functions.measures import money_sum
from tillhouse.model.retail import SALES
from tillhouse.operators.frames import union_all
from tillhouse.operators.identity import summarize_keys
from tillhouse.operators.lookups import Lookup, attach_keys, missing_parent_reason
from tillhouse.operators.screening import CONFLICTING_ID, NULL_ID
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize_if_large
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import build_source_lookups


def summarize_load_outcomes(sales: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Aggregate row count, quantity and amount by month and load outcome.

    A row's ``outcome`` is the first match among ``null_id``, ``conflicting_id``, ``repeat``
    (duplicates after the first occurrence), ``no_<parent>`` and ``loaded``. Every row has exactly
    one outcome, so each month's outcomes sum to its source totals.
    """
    key_summary = materialize_if_large(summarize_keys(sales))
    deduplicated = key_summary.where("NOT conflicting")
    conflicting = skew_join(
        sales, key_summary.where("conflicting").select("id"), ["id"], "left_semi"
    )

    def tag_outcome(df: DataFrame, outcome: Column, count_expr: str = "1") -> DataFrame:
        return df.select(
            month_start_date("transaction_time").alias("year_month"),
            outcome.alias("outcome"),
            F.expr(f"{count_expr} AS times"),
            "quantity",
            "amount",
        )

    lookup_outcome = F.coalesce(missing_parent_reason(lookups), F.lit("loaded"))
    outcome_dfs = [
        tag_outcome(sales.where("id IS NULL"), F.lit(NULL_ID)),
        tag_outcome(conflicting, F.lit(CONFLICTING_ID)),
        tag_outcome(
            deduplicated.where("copies > 1"), F.lit("repeat"), count_expr="copies - 1"
        ),
        tag_outcome(attach_keys(deduplicated, lookups), lookup_outcome),
    ]
    return (
        union_all(outcome_dfs)
        .groupBy("year_month", "outcome")
        .agg(
            F.sum("times").alias("row_count"),
            F.sum(F.expr("quantity * times")).alias("total_quantity"),
            money_sum(F.expr("amount * times")).alias("total_amount"),
        )
        .withColumn("year_month", year_month_label("year_month"))
    )


def reconcile_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source sales counts and amounts by month and load outcome."""
    source = SourceFolder(spark, source_dir)
    return summarize_load_outcomes(
        source.table(SALES), build_source_lookups(source, SALES.required_parents)
    )
