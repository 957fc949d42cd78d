"""Predicates built from literals, so that scans can skip files unaffected by a change."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.model.specs import TIME


def within_range_of(df: DataFrame, col_name: str) -> Column:
    """Match values within the column's min/max range in ``df``, and nulls if ``df`` has any."""
    *bounds, has_null = df.agg(
        F.min(col_name).cast("string"),
        F.max(col_name).cast("string"),
        F.bool_or(F.isnull(col_name)),
    ).first()
    data_type = df.schema[col_name].dataType
    in_range = F.col(col_name).between(
        *(F.lit(bound).cast(data_type) for bound in bounds)
    )
    return in_range | F.isnull(col_name) if has_null else in_range


def on_days_of(df: DataFrame, time_col: str) -> Column:
    """Match rows whose ``time_col`` falls on a date present in that column of ``df``.

    Unlike a single min/max range, this stays selective when there is an outlier timestamp.
    """
    return _any_of(
        [
            _in_time_range(time_col, *bounds)
            for bounds in _collect_contiguous_date_ranges(df, time_col)
        ]
    )


def overlaps_days_of(
    df: DataFrame, time_col: Column, start_col: str, end_col: str
) -> Column:
    """Match ``[start_col, end_col]`` intervals that overlap any date of ``time_col`` in ``df``."""
    ranges = _collect_contiguous_date_ranges(df.select(time_col.alias("time")), "time")
    return _any_of(
        [
            (F.col(end_col) >= lower) & (F.col(start_col) < upper)
            for lower, upper in ranges
        ]
    )


def in_months(time_col: str, months: Collection[str | None]) -> Column:
    """Match timestamps in any of the given ``yyyy-MM`` months. None matches null timestamps."""
    month_starts = [
        F.lit(f"{month}-01").cast(TIME) for month in months if month is not None
    ]
    conditions = [
        _in_time_range(time_col, start, start + F.expr("INTERVAL 1 MONTH"))
        for start in month_starts
    ]
    return _any_of(conditions + [F.isnull(time_col)] * (None in months))


def _collect_contiguous_date_ranges(df: DataFrame, time_col: str) -> list[list[Column]]:
    """Return the ``[start, end)`` bounds of each range of consecutive dates in ``time_col``."""
    days = df.select(F.unix_date(F.to_date(time_col))).dropna().distinct().collect()
    ranges: list[list[int]] = []
    for (day,) in sorted(days):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + 1
        else:
            ranges.append([day, day + 1])
    return [
        [F.date_from_unix_date(F.lit(day)).cast(TIME) for day in bounds]
        for bounds in ranges
    ]


def _in_time_range(time_col: str, start: Column, end: Column) -> Column:
    return (F.col(time_col) >= start) & (F.col(time_col) < end)


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree; a long chain would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
