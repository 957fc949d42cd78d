"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.coercions import to_money


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum as money, or null if there are no values. Overflow fails the job."""
    return to_money(F.sum(amount))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, treating nulls as 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum as money, treating nulls as 0."""
    return to_money(sum_or_zero(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
