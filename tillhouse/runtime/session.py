"""Spark session setup for the CLI. Library functions work with any session they are given."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # A build compiles several hundred stages, exceeding the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the Python call site of every column expression triples the time to build plans.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
