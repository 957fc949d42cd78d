"""Global row numbers and running totals without a single-partition sort.

Rows are range partitioned at sampled boundaries, and each task sorts one range. Offsetting a task's
local result by the total of the preceding ranges gives the global result. Boundaries and offsets
are fixed as literals before the main pass, so task retries are deterministic.

Numbering by a single id avoids shuffling the rows if the id bitmaps can be broadcast: only the
bitmaps are sorted in that case.

The input is scanned several times, mostly just its sort columns, so pass a stored table or a
materialized DataFrame.
"""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillhouse.operators.bitmaps import (
    FIRST_KEY,
    ID_COUNT,
    PAGE,
    build_id_pages,
    with_paged_keys,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import count_if_large, get_rows_per_task

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 64
_RANGE_COLUMN = "_range"
_POSITION_COLUMN = "_position"


def number_rows(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Prepend a sequence column from ``start``, in ascending order of unique key ``order_by``."""
    pages = _build_numbered_pages(df, order_by[0]) if len(order_by) == 1 else None
    if pages is not None:
        ranked = with_paged_keys(df, pages, order_by[0], _POSITION_COLUMN)
        return ranked.select(
            (F.col(_POSITION_COLUMN) * step + start).alias(output_column), *df.columns
        )
    partitioned, (row_offset,) = _partition_by_range(df, order_by, [F.count("*")])
    position = (
        row_offset
        + F.row_number().over(_range_partition_window(order_by)).cast("bigint")
        - 1
    )
    return partitioned.select(
        (position * step + start).alias(output_column), *df.columns
    )


def continue_numbering(
    df: DataFrame, existing: DataFrame, output_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Number ``df`` after the maximum ``output_column`` in ``existing``, or from 1 if empty."""
    max_number = existing.agg(F.max(output_column)).first()[0]
    return number_rows(df, output_column, order_by, start=(max_number or 0) + 1)


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive running total of each value, ordered by the unique key ``order_by``."""
    totals = [F.sum(F.coalesce(value, F.lit(0))) for value in values.values()]
    partitioned, offsets = _partition_by_range(df, order_by, totals)
    running_totals = {
        name: offset + total.over(_range_partition_window(order_by))
        for name, total, offset in zip(values, totals, offsets)
    }
    return partitioned.withColumns(running_totals).drop(_RANGE_COLUMN)


def _build_numbered_pages(df: DataFrame, id_column: str) -> DataFrame | None:
    """Build a large table's id pages with starting offsets, if its ids are unique and non-null."""
    row_count = count_if_large(df)
    pages = (
        build_id_pages(df, id_column)
        if row_count > get_rows_per_task(df.sparkSession)
        else None
    )
    id_count = F.col(ID_COUNT)
    if pages is None or pages.agg(F.sum(id_count)).first()[0] != row_count:
        return None
    cumulative = with_running_totals(pages, [PAGE], {FIRST_KEY: id_count})
    return materialize(cumulative.withColumn(FIRST_KEY, F.col(FIRST_KEY) - id_count))


def _range_partition_window(order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _partition_by_range(
    df: DataFrame, order_by: Sequence[str], totals: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Return the range-partitioned rows and, for each total, its sum over the preceding ranges."""
    row_count = count_if_large(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        max(parallelism, math.ceil(row_count / ROWS_PER_RANGE)), row_count, MAX_RANGES
    )
    if num_ranges <= 1:
        return df.coalesce(1).withColumn(_RANGE_COLUMN, F.spark_partition_id()), [
            F.lit(0)
        ] * len(totals)

    boundaries = _compute_range_boundaries(df.select(*order_by), row_count, num_ranges)
    with_range_ids = _with_range(df, F.struct(*order_by), boundaries, num_ranges)
    range_totals = with_range_ids.groupBy(_RANGE_COLUMN).agg(*totals)
    totals_by_range = {row[0]: row[1:] for row in range_totals.collect()}
    ordered_totals = [
        totals_by_range.get(index, [0] * len(totals)) for index in range(num_ranges)
    ]
    offsets = [
        F.get(
            _array_literal(accumulate(subtotals, initial=0), field.dataType),
            _RANGE_COLUMN,
        )
        for subtotals, field in zip(zip(*ordered_totals), range_totals.schema[1:])
    ]
    return with_range_ids.repartitionById(num_ranges, _RANGE_COLUMN), offsets


def _array_literal(numbers: Iterable, element_type: DataType) -> Column:
    """Build an array literal from one JSON string, because a JVM call per element would be slow."""
    strings = F.from_json(
        F.lit(json.dumps([str(number) for number in numbers])), "array<string>"
    )
    return strings.cast(ArrayType(element_type))


def _compute_range_boundaries(
    keys: DataFrame, row_count: int, num_ranges: int
) -> Column:
    """Return an array literal of the lower bound of every range except the first."""
    stride = max(1, row_count // (num_ranges * _SAMPLES_PER_RANGE))
    sampled_keys = keys.where(F.pmod(F.xxhash64(*keys.columns), F.lit(stride)) == 0)
    sample = sampled_keys.agg(
        F.sort_array(F.collect_set(F.struct(*keys.columns))).alias("sample")
    )
    boundaries = F.expr(
        f"transform(sequence(1L, {num_ranges - 1}), i -> get(sample, int(i * size(sample) / {num_ranges})))"
    )
    options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    boundaries_json = sample.select(F.to_json(boundaries, options)).first()[0]
    return F.from_json(F.lit(boundaries_json), ArrayType(keys.schema), options)


def _with_range(
    df: DataFrame, key: Column, boundaries: Column, num_ranges: int
) -> DataFrame:
    """Assign each row's range id by binary search, unrolled into one projection per iteration."""
    result = df.withColumn(_RANGE_COLUMN, F.lit(0))
    range_id = F.col(_RANGE_COLUMN)
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = range_id + (1 << bit)
        meets_lower_bound = key >= F.get(boundaries, candidate_id - 1)
        result = result.withColumn(
            _RANGE_COLUMN, F.when(meets_lower_bound, candidate_id).otherwise(range_id)
        )
    return result
