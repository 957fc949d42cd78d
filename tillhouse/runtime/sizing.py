"""Size checks that let small inputs skip the extra passes that large ones need."""

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.tillhouse.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 1 << 20

LOOKUP_BYTES_SETTING = "spark.tillhouse.lookupBytes"
MAX_LOOKUP_BYTES = 512 << 20

ROWS_PER_TASK_SETTING = "spark.tillhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Below this multiple of the small-input threshold, a shuffle costs less than the passes to avoid it.
_CHEAP_SHUFFLE_MULTIPLIER = 8

_FAN_OUT_BYTES_PER_TASK = 1 << 20
_LOOKUPS_PER_HEAP = 5
_HASH_TABLE_ROW_BYTES = 40


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs to ``df``; very large if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(df: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the input to ``df`` is too small to benefit from splitting the work.

    ``multiplier`` scales the threshold for steps that can handle larger inputs.
    """
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) < multiplier * int(threshold)


def is_cheap_to_shuffle(df: DataFrame) -> bool:
    """Return whether the input to ``df`` is small enough that a full shuffle is fastest."""
    return is_small(df, _CHEAP_SHUFFLE_MULTIPLIER)


def count_if_large(df: DataFrame) -> int:
    """Return the row count, or 0 if the input is too small for the count to affect planning."""
    return 0 if is_small(df) else df.count()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_lookup_memory_budget(df: DataFrame) -> int:
    """Return the memory budget in bytes for one broadcast lookup; 0 if broadcasting is disabled."""
    spark = df.sparkSession
    if _get_sql_conf(df).autoBroadcastJoinThreshold() < 0:
        return 0
    sc = spark.sparkContext._jsc.sc()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not sc.isLocal():
        heap_bytes = min(heap_bytes, sc.executorMemory() << 20)
    default_budget = min(heap_bytes // _LOOKUPS_PER_HEAP, MAX_LOOKUP_BYTES)
    return int(spark.conf.get(LOOKUP_BYTES_SETTING, str(default_budget)))


def estimate_lookup_bytes(row_count: int, column_count: int) -> int:
    """Estimate the size of a join hash table holding fixed-width rows."""
    return row_count * (_HASH_TABLE_ROW_BYTES + 8 * column_count)


def fits_lookup_budget(df: DataFrame) -> bool:
    """Return whether a materialized table of scalar columns fits the broadcast lookup budget.

    Counts the rows, because compressed file size is a poor estimate of in-memory size.
    """
    if is_small(df) and fits_broadcast(df):
        return True
    budget = get_lookup_memory_budget(df)
    if not budget:
        return False
    size_exprs = [
        f"sum(octet_length(`{name}`) + 8)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_count, *string_bytes = df.selectExpr("count(*)", *size_exprs).first()
    return (
        estimate_lookup_bytes(row_count, len(df.columns))
        + sum(filter(None, string_bytes))
        <= budget
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of rows that one task can sort or group in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count for a step that holds its rows in memory."""
    return max(
        spark.sparkContext.defaultParallelism, row_count // get_rows_per_task(spark) + 1
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_fan_out_task_count(df: DataFrame) -> int:
    """Estimate the task count for a step that explodes each row of ``df`` into many rows.

    Spark sizes tasks by their input and would use too few.
    """
    spark = df.sparkSession
    task_count = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // _FAN_OUT_BYTES_PER_TASK,
    )
    return min(task_count, get_shuffle_partitions(spark))


def repartition_to_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, ahead of expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        estimate_input_bytes(df) >= cores * _get_sql_conf(df).filesOpenCostInBytes()
    )
    return df if has_enough_splits or is_small(df) else df.repartition(cores)


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
