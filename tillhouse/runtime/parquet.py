"""Parquet write settings for large tables."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Parquet v2 delta-encodes increasing ids, keys and timestamps, and dictionary-encodes amounts.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
}

MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_CONCURRENT_WRITERS = 24

_active_writes: Counter = Counter()
_active_writes_lock = Lock()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes avoid a sort and spill.

    Spark only exposes this as a session-level setting. It is unset when the last active write
    finishes, and left unchanged if the caller has already set it.
    """
    session = spark._jsparkSession
    with _active_writes_lock:
        owns_setting = (
            session in _active_writes
            or spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(MAX_CONCURRENT_WRITERS_SETTING, str(MAX_CONCURRENT_WRITERS))
            _active_writes[session] += 1
    try:
        yield
    finally:
        with _active_writes_lock:
            if owns_setting:
                _active_writes[session] -= 1
                if not _active_writes[session]:
                    del _active_writes[session]
                    spark.conf.unset(MAX_CONCURRENT_WRITERS_SETTING)
