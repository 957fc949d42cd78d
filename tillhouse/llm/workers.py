"""Helpers for running vectorised UDFs over text within scan tasks, using bounded memory."""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.columns import pack_record, unpack_record

# Intermediate arrays are tens of times larger than the input text and run fastest near cache size.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

State = TypeVar("State")

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def with_computed_columns(
    df: DataFrame,
    schema_ddl: str,
    compute: Callable[..., Sequence],
    *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` without a shuffle. Only ``inputs`` are sent to Python.

    ``compute`` takes an Arrow array per input and returns an Arrow or NumPy array per field. Each
    call receives about ``SLICE_BYTES`` of the first input, or a single value if that is larger.
    """
    schema = StructType.fromDDL(schema_ddl)
    result_fields = list(to_arrow_type(schema))

    def compute_batch(*batch: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in _iter_slices(batch[0]):
            computed = zip(
                compute(*(col[row_slice] for col in batch)), result_fields, strict=True
            )
            arrays = [_as_arrow(values, field.type) for values, field in computed]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=result_fields))
        return pa.concat_arrays(chunks)

    limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it per filter on its result.
    compute_udf = F.arrow_udf(compute_batch, schema).asNondeterministic()
    packed = pack_record(df, computed=compute_udf(*inputs))
    return unpack_record(
        packed, **{name: F.col("computed")[name] for name in schema.names}
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Broadcast ``factory`` and its closure. Return a getter that calls it once per Python worker.

    The result lives as long as the worker holds the broadcast, so it can cache data across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_state() -> State:
        cache = broadcast.value
        if "state" not in cache:
            cache["state"] = cloudpickle.loads(cache["recipe"])()
            del cache["recipe"]
        return cache["state"]

    return get_state


class BoundedCache(dict):
    """A memoization cache for ``compute`` that is cleared when full and never stores long keys."""

    def __init__(self, compute: Callable, capacity: int, longest_key: int = 128):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    # A fixed per-row overhead bounds the rows per slice even when the values are empty.
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 64
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(values):
        max_offset = end_offsets[start] - sizes[start] + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def _as_arrow(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )
