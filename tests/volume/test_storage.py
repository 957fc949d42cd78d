"""Tests that tables are stored compactly and that writes restore the session configuration."""

from pathlib import Path
from urllib.parse import urlparse

from tests.support import settings
from tillhouse.runtime.parquet import MAX_CONCURRENT_WRITERS_SETTING, unsorted_writes


def test_sequential_keys_compress_to_under_one_byte_each(spark, warehouse):
    df = warehouse.work.table("keys").replace(spark.range(100_000).coalesce(1))
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())
        < 100_000
    )
    assert df.selectExpr("sum(id)").first()[0] == sum(range(100_000))


def test_max_concurrent_writers_is_restored_after_last_write(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING)) > 0
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING, None) is None
    with settings(spark, {MAX_CONCURRENT_WRITERS_SETTING: "0"}), unsorted_writes(spark):
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_SETTING) == "0"
