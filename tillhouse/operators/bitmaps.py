"""Bitmap encoding of id sets, used to join two large tables without shuffling either.

Each row encodes up to 64 consecutive ids, which can make a fact table's ids small enough to
broadcast. The size is estimated per table. If the ids are too numerous or too sparse, no bitmaps
are built and callers fall back to a shuffle that gives the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import (
    is_cheap_to_shuffle,
    get_lookup_memory_budget,
    estimate_lookup_bytes,
)

WORD = "_word"
BITS = "_bits"
FIRST_KEY = "_first_key"
PAGE = "_page"
ID_COUNT = "_id_count"
_WORDS = "_words"
_BEFORE = "_before"

# Page size estimate: a fixed overhead, measured in scalar columns, plus bytes per bitmap.
_PAGE_COLUMNS, _PAGED_BITMAP_BYTES = 10, 10


def build_id_bitmaps(
    df: DataFrame,
    id_column: str,
    group_columns: Sequence[str] = (),
    *aggregates: Column,
) -> DataFrame | None:
    """Build bitmaps of a stored table's non-null ids per group; None if too large to broadcast."""
    budget = get_lookup_memory_budget(df)
    if not budget or dict(df.dtypes)[id_column] != "bigint":
        return None
    words = df.where(F.isnotnull(id_column)).withColumn(WORD, word_index(id_column))
    bitmap_count = words.agg(
        F.approx_count_distinct(F.xxhash64(WORD, *group_columns))
    ).first()[0]
    if (
        estimate_lookup_bytes(bitmap_count, 2 + len(group_columns) + len(aggregates))
        > budget
    ):
        return None
    bits = F.bit_or(bit_mask(id_column)).alias(BITS)
    return materialize(words.groupBy(WORD, *group_columns).agg(bits, *aggregates))


def build_key_bitmaps(
    df: DataFrame, id_column: str, key: str, group_columns: Sequence[str] = ()
) -> DataFrame | None:
    """Build bitmaps that map ids to ``key`` and ``group_columns`` via :func:`with_bitmap_keys`.

    Keys must be consecutive in id order within each bitmap, as they are for a single load. Every
    row is validated, and None is returned on any mismatch.
    """
    bitmaps = build_id_bitmaps(
        df, id_column, group_columns, F.min(key).alias(FIRST_KEY)
    )
    if bitmaps is None:
        return None
    decoded = with_bitmap_keys(
        df.select(id_column, key), bitmaps.drop(*group_columns), id_column, "_found"
    )
    return (
        bitmaps
        if decoded.where(~F.col(key).eqNullSafe(F.col("_found"))).count() == 0
        else None
    )


def with_bitmap_keys(
    df: DataFrame, bitmaps: DataFrame, id_column: str, key: str, how: str = "left"
) -> DataFrame:
    """Add ``key``, computed as the bitmap's first key plus the number of smaller ids in it."""
    offset = F.expr(f"bit_count({BITS} & ~shiftleft(-1L, int(`{id_column}` & 63)))")
    keyed = join_bitmaps(df, bitmaps, id_column, how).withColumn(
        key, F.col(FIRST_KEY) + offset
    )
    return keyed.drop(WORD, BITS, FIRST_KEY)


def join_bitmaps(
    df: DataFrame, bitmaps: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Join each row to the bitmap containing its id, using a broadcast to avoid a shuffle."""
    contains_id = (word_index(id_column) == F.col(WORD)) & (
        bit_mask(id_column).bitwiseAND(F.col(BITS)) != 0
    )
    return df.join(F.broadcast(bitmaps), contains_id, how)


def build_id_pages(df: DataFrame, id_column: str) -> DataFrame | None:
    """Build pages of a stored table's non-null ids, with id counts; None if too large to broadcast.

    A page stores the non-empty bitmaps among 64 consecutive ones. They share one row of the join's
    hash table, so pages can use a fifth of the memory that :func:`build_id_bitmaps` would.
    """
    budget = get_lookup_memory_budget(df)
    if not budget or dict(df.dtypes)[id_column] != "bigint":
        return None
    words = df.where(F.isnotnull(id_column)).withColumn(WORD, word_index(id_column))
    word_count, page_count = words.agg(
        *map(F.approx_count_distinct, (WORD, word_index(WORD)))
    ).first()
    if (
        estimate_lookup_bytes(page_count, _PAGE_COLUMNS)
        + word_count * _PAGED_BITMAP_BYTES
        > budget
    ):
        return None
    bitmaps = words.groupBy(WORD).agg(F.bit_or(bit_mask(id_column)).alias(BITS))
    pages = bitmaps.groupBy(word_index(WORD).alias(PAGE)).agg(
        F.bit_or(bit_mask(WORD)).alias(_WORDS),
        F.sort_array(F.collect_list(F.struct(WORD, BITS)))[BITS].alias(BITS),
        F.sum(F.bit_count(BITS)).alias(ID_COUNT),
    )
    prefix_sum_sql = (
        "(sums, bits) -> array_append(sums, element_at(sums, -1) + bit_count(bits))"
    )
    prefix_counts = F.expr(f"aggregate({BITS}, array(0), {prefix_sum_sql})").cast(
        "array<smallint>"
    )
    return materialize(pages.withColumn(_BEFORE, prefix_counts))


def with_paged_keys(
    df: DataFrame, pages: DataFrame, id_column: str, key: str
) -> DataFrame:
    """Like :func:`with_bitmap_keys`, using pages that have a first key and cover all input ids."""
    bitmap_index = (
        f"bit_count({_WORDS} & ~shiftleft(-1L, int(shiftright(`{id_column}`, 6) & 63)))"
    )
    offset = f"bit_count(get({BITS}, {bitmap_index}) & ~shiftleft(-1L, int(`{id_column}` & 63)))"
    broadcast_pages = F.broadcast(pages.select(PAGE, FIRST_KEY, _WORDS, BITS, _BEFORE))
    joined = df.join(
        broadcast_pages, F.shiftright(id_column, 12) == F.col(PAGE), "left"
    )
    key_expr = F.expr(f"{FIRST_KEY} + get({_BEFORE}, {bitmap_index}) + {offset}")
    return joined.select(*df.columns, key_expr.alias(key))


def filter_by_ids(
    df: DataFrame, stored_df: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Filter ``df`` with a ``left_semi`` or ``left_anti`` join against a stored table's ids."""
    if is_cheap_to_shuffle(stored_df):
        return df.join(stored_df, id_column, how)
    bitmaps = build_id_bitmaps(stored_df, id_column)
    if bitmaps is None:
        return df.join(stored_df.select(id_column).hint("merge"), id_column, how)
    return join_bitmaps(df, bitmaps, id_column, how)


def word_index(id_column: str) -> Column:
    return F.shiftright(id_column, 6)


def bit_mask(id_column: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")
