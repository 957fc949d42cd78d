"""Skew-aware joins and aggregations for tables dominated by a few hot keys."""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.sizing import (
    estimate_fan_out_task_count,
    fits_broadcast,
    fits_lookup_budget,
    is_cheap_to_shuffle,
    is_small,
    get_shuffle_partitions,
    estimate_task_count,
)

HOT_KEY_ROWS_CONF = "spark.tillhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the top 1,000 accounts for under 0.1% of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 100

_hot_key_predicate_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a table that has few rows per key, salting hot keys to avoid skew.

    If ``other`` is under the session's broadcast threshold, Spark broadcasts it and ``df`` is not
    shuffled. Otherwise hot keys, including null, are detected by sampling. Their rows are salted
    across all shuffle partitions, and the matching rows in ``other`` are replicated for each salt.
    Sampling affects only partitioning, never the join result.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: a DataFrame with the same keys as ``df`` that is cheaper to sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    on = list(on)
    keys_df = df if keys_like is None else keys_like
    is_hot = (
        None
        if is_small(keys_df) or fits_broadcast(other)
        else hot_key_predicate(keys_df, on)
    )
    if is_hot is None:
        return df.join(other, on, how)

    id_columns = [
        name
        for name, dtype in keys_df.dtypes
        if dtype == "bigint" and name in df.columns
    ]
    num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted = df.withColumn(
        "_salt", _salt([name for name in id_columns if name not in on], num_salts)
    )
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`skew_join` to a stored table, broadcasting the table if it fits in memory."""
    if not is_small(df) and fits_lookup_budget(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return skew_join(df, lookup_df, on, how, keys_like)


def aggregate_high_cardinality(
    df: DataFrame, key: Sequence[str], *aggs: Column, in_ranges: bool = False
) -> DataFrame:
    """Aggregate by a key whose cardinality is close to the row count.

    Spark's map-side partial aggregation saves nothing here and spills. Rows are instead shuffled
    directly into partitions of bounded size, and only hot keys are pre-aggregated.

    Args:
        in_ranges: use range partitioning, for a result that is stored by key.
    """
    if is_cheap_to_shuffle(df):
        return df.groupBy(*key).agg(*aggs)
    num_tasks = estimate_task_count(df.sparkSession, df.count())
    is_hot = hot_key_predicate(df, key)
    non_hot_df = df if is_hot is None else df.where(~is_hot)
    repartition = non_hot_df.repartitionByRange if in_ranges else non_hot_df.repartition
    result = repartition(num_tasks, *key).groupBy(*key).agg(*aggs)
    return (
        result
        if is_hot is None
        else result.union(df.where(is_hot).groupBy(*key).agg(*aggs))
    )


def expanding_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a high fan-out inner join with enough tasks for its much larger output."""
    num_tasks = estimate_fan_out_task_count(left)
    return left.repartition(num_tasks, *on).join(
        right.repartition(num_tasks, *on).hint("merge"), on
    )


def hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys in a sample of ``df``, or None if there are none.

    Results are cached, so each DataFrame is sampled once per key across all joins.
    """
    if is_small(df):
        return None
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    cache = _hot_key_predicate_cache.setdefault(df, {})
    cache_key = (*key, threshold)
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, key, threshold)
    return cache[cache_key]


def _sample_hot_keys(
    df: DataFrame, key: Sequence[str], threshold: int
) -> Column | None:
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    # Cast so that the hash also matches on another DataFrame whose key has a narrower type.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key)
    )
    counts = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=1)
        .groupBy("hash")
        .count()
    )
    hot_keys = counts.where(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    hashes = [row.hash for row in hot_keys.take(MAX_HOT_KEYS)]
    return key_hash.isin(hashes) if hashes else None


def _salt(id_columns: list[str], num_salts: Column) -> Column:
    """Return a deterministic salt that, unlike a random one, is stable across task retries.

    Hashing an id outside the join key distributes rows within a partition, and the partition id
    distributes exact duplicates.
    """
    row_offset = F.pmod(F.hash(id_columns[0]), num_salts) if id_columns else 0
    return (F.spark_partition_id() + row_offset) % num_salts
