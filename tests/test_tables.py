import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame
from tillhouse.sources import catalog
from tillhouse.sources.layouts import (
    BatchPartitionedTable,
    KeyPartitionedTable,
    MonthPartitionedTable,
)
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.work.table("things")


def read_via_catalog(table):
    return catalog.read_table(table.spark, table.database.name, table.name)


def test_failed_or_unpublished_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(2), note={"run": 1})
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken'), id) AS id")
        )
    table.draft(spark.range(5), note={"run": 2})
    assert table.note() == {"run": 1}
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(read_via_catalog(table), [(0,), (1,)])


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    snapshot_df = table.replace(spark.range(2))
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(read_via_catalog(table), [(10,), (11,)])
    assert table.unused_folders() == [f"{table.folder.path}/version=1"]


def test_append_truncate_and_drop(spark, table):
    table.create(spark.range(0).schema)
    for _ in range(2):
        table.append(frame(spark, [("4",)], "other_name string"))
    assert_rows_equal(read_via_catalog(table), [(4,), (4,)])
    table.truncate()
    assert table.read().dtypes == [("id", "bigint")]
    assert table.read().isEmpty()
    table.drop()
    assert catalog.list_tables(spark, table.database.name) == []
    with pytest.raises(LookupError):
        table.read()


def test_stored_tables_can_be_attached_under_another_name(spark, warehouse, table):
    df = frame(spark, [(1, "2023-01"), (2, None)], "id bigint, year_month string")
    MonthPartitionedTable(table).replace(df)
    Warehouse(spark, warehouse.root.path, "reopened").attach()
    assert_rows_equal(spark.sql("SELECT * FROM reopened_work.things"), df.collect())


def test_replace_months_preserves_files_in_other_partitions(spark, table):
    schema = "year_month string, id bigint"
    monthly_table = MonthPartitionedTable(table)
    monthly_table.replace(
        frame(spark, [("2023-01", 1), ("2023-02", 2), (None, 3)], schema)
    )
    january_files = [
        path for path in monthly_table.read().inputFiles() if "2023-01" in path
    ]
    updates_df = frame(spark, [("2023-01", 7), ("2023-02", 8)], schema)
    monthly_table.replace_months(updates_df, ["2023-02", None])
    assert_rows_equal(monthly_table.read(), [("2023-01", 1), ("2023-02", 8)])
    assert set(january_files) < set(monthly_table.read().inputFiles())
    superseded = ["year_month=2023-02", "year_month=__HIVE_DEFAULT_PARTITION__"]
    assert table.unused_folders() == [
        f"{table.folder.path}/version=1/{partition}" for partition in superseded
    ]


def test_replayed_batch_overwrites_previous_attempt(spark, table):
    batch_table = BatchPartitionedTable(table)
    for batch_id, df in (
        (0, spark.range(1)),
        (1, spark.range(5, 9)),
        (1, spark.range(5, 6)),
    ):
        batch_table.add(df, batch_id)
    assert_rows_equal(batch_table.read(), [(0,), (5,)])


def test_old_batches_are_compacted(spark, table):
    batch_table = BatchPartitionedTable(table)
    for batch_id in (98, 99, 100, 100, 199, 200):
        batch_table.add(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(table.partition_values()) == ["0", "100", "200"]
    assert_rows_equal(batch_table.read_before(200), [(98,), (99,), (100,), (199,)])


def test_draft_change_rewrites_only_affected_key_partitions(spark, table, as_if_large):
    keyed_table = KeyPartitionedTable(table, "key", "id")
    keyed_table.draft(
        spark.range(1000).selectExpr("id + 1 AS key", "id", "0 AS seen"), 1000
    ).publish()
    changes_df = spark.range(250, 251)
    keyed_table.draft_change(
        changes_df, lambda df: df.withColumn("seen", F.lit(1))
    ).publish()
    expected = [(id + 1, id, int(id // 200 in (1, 4))) for id in range(1000)]
    assert_rows_equal(keyed_table.read(), expected)


def test_database_copy_is_independent_and_drops_stale_tables(spark, warehouse, table):
    copy_db = warehouse.layer("copy")
    copy_db.table("stale").replace(spark.range(1))
    table.replace(spark.range(2))
    copy_db.copy_from(warehouse.work.name)
    table.append(spark.range(2))
    assert catalog.list_tables(spark, copy_db.name) == ["things"]
    assert copy_db.tables() == [copy_db.table("things")]
    assert_rows_equal(copy_db.table("things").read(), [(0,), (1,)])


def test_drop_external_table_rejects_managed_table(spark, table):
    table.database.table("other").create(spark.range(0).schema)
    spark.range(3).write.saveAsTable(f"{table.database.name}.{table.name}")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_external_table(spark, table.database.name, table.name)
    assert read_via_catalog(table).count() == 3
