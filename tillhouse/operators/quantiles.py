"""Exact quantiles for groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.numbering import with_running_totals
from tillhouse.operators.skew import hot_key_predicate, skew_join
from tillhouse.runtime.scratch import materialize


def exact_quantiles(
    df: DataFrame, group_column: str, value_column: str, fractions: Sequence[Fraction]
) -> DataFrame:
    """Return the value at rank ``ceil(fraction * n)`` for each fraction and group of n values.

    A regular group is sorted by one task. A skewed group is range partitioned by value and sorted
    in parallel. Neither column may be null.

    Returns:
        The group and value columns, ``quantile`` (the index of the fraction) and ``group_size``.
    """
    df = df.select(group_column, value_column)
    is_hot = hot_key_predicate(df, [group_column])
    if is_hot is None:
        ranked = _rank_within_partition(df, group_column, value_column)
    else:
        non_skewed = _rank_within_partition(
            df.where(~is_hot), group_column, value_column
        )
        ranked = non_skewed.unionByName(
            _rank_across_partitions(df.where(is_hot), group_column, value_column)
        )
    positions = [
        F.expr(
            f"(group_size * {fraction.numerator} - 1) DIV {fraction.denominator} + 1"
        )
        for fraction in fractions
    ]
    return (
        ranked.select(
            "*", F.posexplode(F.array(*positions)).alias("quantile", "position")
        )
        .where("position > last_position - copies AND position <= last_position")
        .select(group_column, value_column, "quantile", "group_size")
    )


def _count_values(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _rank_within_partition(
    df: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Return each group's distinct values with ``copies``, ``last_position`` and ``group_size``."""
    window = Window.partitionBy(group_column).orderBy(value_column)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _count_values(df.repartition(group_column)).withColumns(
        {
            "last_position": F.sum("copies").over(running_window),
            "group_size": F.sum("copies").over(full_window),
        }
    )


def _rank_across_partitions(
    df: DataFrame, group_column: str, value_column: str
) -> DataFrame:
    """Like :func:`_rank_within_partition`, using a global running total minus group offsets."""
    counts = materialize(_count_values(df))
    cumulative = materialize(
        with_running_totals(
            counts, [group_column, value_column], {"total": F.col("copies")}
        )
    )
    group_stats = cumulative.groupBy(group_column).agg(
        F.expr("min(total - copies) AS preceding"), F.sum("copies").alias("group_size")
    )
    return skew_join(cumulative, group_stats, [group_column], "inner").selectExpr(
        *counts.columns, "total - preceding AS last_position", "group_size"
    )
