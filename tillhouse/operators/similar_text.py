"""Exact similarity join for strings within edit distance two, in blocks of any size.

Small blocks are compared pairwise. In large blocks, only strings that share a signature are
compared. Each string is split into eight segments, of which two edits can affect at most two. A
signature hashes what remains after removing two segments: a prefix, a middle and a suffix. Any
string within two edits matches at least one signature, with the same prefix and suffix and the
middle at nearly the same offset. The number of signatures per string is independent of its length.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import estimate_fan_out_task_count

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 64
_SEGMENTS = 8

# Pairs of (extra length of the other string, possible right shift of the middle).
_GROWTH_AND_SHIFT = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]


def find_similar_pairs(
    texts: DataFrame, large_block_threshold: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find the similar pairs in each block, given distinct rows of ``block`` and ``text``.

    Returns:
        ``block``, ``text_a`` < ``text_b`` and their Levenshtein ``distance``, counted in
        insertions, deletions and substitutions of code points.
    """
    sizes = texts.groupBy("block").count()
    large_blocks = materialize(
        sizes.where(F.col("count") > large_block_threshold).select("block")
    )
    small_block_df = skew_join(texts, large_blocks, ["block"], "left_anti")
    other_df = small_block_df.withColumnRenamed("text", "other")
    pairs = _filter_by_edit_distance(
        small_block_df.join(other_df, "block"), "text < other"
    )
    if large_blocks.isEmpty():
        return pairs

    large_block_df = skew_join(texts, large_blocks, ["block"], "left_semi")
    large_block_df = large_block_df.repartition(
        estimate_fan_out_task_count(texts), "block", "text"
    )
    shorter = _generate_signatures(large_block_df, [(0, 0)])
    longer = _generate_signatures(large_block_df, _GROWTH_AND_SHIFT).withColumnRenamed(
        "text", "other"
    )
    matches = _filter_by_edit_distance(
        shorter.join(longer.hint("merge"), ["block", "signature"]), "text != other"
    )
    return pairs.unionByName(matches.distinct())


def _filter_by_edit_distance(candidates: DataFrame, condition: str) -> DataFrame:
    return (
        candidates.where(condition)
        .select(
            "block",
            F.least("text", "other").alias("text_a"),
            F.greatest("text", "other").alias("text_b"),
            F.levenshtein("text", "other", MAX_EDITS).alias("distance"),
        )
        .where("distance >= 0")
    )


def _generate_signatures(
    texts: DataFrame, growth_and_shift: list[tuple[int, int]]
) -> DataFrame:
    """Generate the signatures a similar string would have if it were shorter by ``growth``."""
    variants = [
        (first, second, growth, shift)
        for first, second in combinations(range(_SEGMENTS), 2)
        for growth, shift in growth_and_shift
    ]
    variant_array = F.expr(f"array({', '.join(map(str, variants))})")
    length = F.length("text") - F.col("growth")

    def get_offset(segment: Column) -> Column:
        return (length * segment / _SEGMENTS).cast("int")

    first, second = F.col("first"), F.col("second")
    prefix = F.left("text", get_offset(first))
    mid_start = get_offset(first + 1)
    middle = F.substring(
        "text", mid_start + F.col("shift") + 1, get_offset(second) - mid_start
    )
    suffix = F.right("text", length - get_offset(second + 1))
    signature = F.xxhash64(length, first, second, prefix, middle, suffix)
    exploded = texts.select(
        "*", F.inline(variant_array).alias("first", "second", "growth", "shift")
    )
    return exploded.select("block", "text", signature.alias("signature"))
