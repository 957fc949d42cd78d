"""Bloom filter joins that shuffle only candidate rows when few rows have a match.

Join keys too numerous to broadcast are encoded as a Bloom filter, regardless of their type or
distribution. The filter has no false negatives, and an exact join then resolves false positives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.bitmaps import BITS, WORD
from tillhouse.operators.frames import union_all
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import (
    fits_lookup_budget,
    is_small,
    get_lookup_memory_budget,
    estimate_lookup_bytes,
)

# Each key sets this many bits in one 64-bit word. At maximum load, false positives are about 3%.
_BITS_PER_KEY = 4
_MIN_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 3, 8


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a :func:`skew_join` to a stored table that few rows match, prefiltering if needed.

    The join keys must have the same types on both sides.
    """
    if is_small(df):
        return skew_join(df, lookup_df, on, how)
    if fits_lookup_budget(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    num_words = _bloom_filter_word_count(lookup_df)
    if not num_words:
        return skew_join(df, lookup_df, on, how)

    word_index, mask = _bloom_word_and_mask(on, num_words)
    filter_words = lookup_df.groupBy(word_index.alias(WORD)).agg(
        F.bit_or(mask).alias(BITS)
    )
    bloom = F.broadcast(materialize(filter_words))
    might_match = (word_index == F.col(WORD)) & (
        mask.bitwiseAND(F.bitwise_not(BITS)) == 0
    )
    joined = skew_join(
        df.join(bloom, might_match, "left_semi"), lookup_df, on, how, keys_like=df
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, df.join(bloom, might_match, "left_anti")])


def fits_bloom_filter(lookup_df: DataFrame) -> bool:
    """Check whether a :func:`bloom_filter_join` to this table avoids shuffling unmatched rows."""
    return fits_lookup_budget(lookup_df) or _bloom_filter_word_count(lookup_df) > 0


def _bloom_filter_word_count(lookup_df: DataFrame) -> int:
    """Return the filter size in words, or 0 if the budget would cause too many false positives."""
    num_keys = lookup_df.count()
    max_words = get_lookup_memory_budget(lookup_df) // estimate_lookup_bytes(1, 2)
    num_words = min(num_keys // _MIN_KEYS_PER_WORD + 1, max_words)
    return num_words if num_keys <= num_words * _MAX_KEYS_PER_WORD else 0


def _bloom_word_and_mask(on: Sequence[str], num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask, derived from separate parts of its hash."""
    parts = [
        F.shiftrightunsigned(F.xxhash64(*on), 6 * i) for i in range(_BITS_PER_KEY + 1)
    ]
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, (part % 64).cast("int"))
        for part in parts[:-1]
    ]
    return parts[-1] % num_words, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
