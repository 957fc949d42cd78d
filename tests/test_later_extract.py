"""Tests for merging a later full extract, soft-deleting missing members, and erasing customers."""

from datetime import timedelta

import pytest

from tests.samples import WEEKS
from tests.support import (
    assert_rows_equal,
    frame,
    settings,
)
from tillhouse.model.retail import (
    COUNTRY,
    CUSTOMER,
    FULL_EXTRACT_TIME,
    LOCATION_HIERARCHY,
    REGION,
    SALES,
    STORE,
)
from tillhouse.plans.build import Build
from tillhouse.plans.closing import close_members
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.load import merge_deliveries, replace_target
from tillhouse.sources.extracts import extract_name, read_extract, write_extract


def get_table_versions(layer):
    return {table.name: table.version() for table in layer.tables()}


def test_soft_delete_is_idempotent_and_redelivery_reactivates_members(
    spark, warehouse, dirty
):
    Build.start(warehouse, dirty, FULL_EXTRACT_TIME).load(SALES, through_extracts=False)
    versions_after_load = get_table_versions(warehouse.target)
    close_members(warehouse, dirty.later_table, WEEKS[0])
    versions_after_close = get_table_versions(warehouse.target)
    close_members(warehouse, dirty.later_table, WEEKS[0] + timedelta(days=1))
    assert (
        get_table_versions(warehouse.target) == versions_after_close
        and versions_after_close["sales"] == versions_after_load["sales"]
    )

    def read_countries():
        return (
            warehouse.target_of(COUNTRY).read().select("id", "active_flag", "closed_at")
        )

    assert_rows_equal(read_countries(), [(1, False, None), (3, False, WEEKS[0])])
    delivery_df = frame(
        spark, [(3, "Back", WEEKS[1]), (4, "New", WEEKS[1])], COUNTRY.delivery_schema
    )
    merge_deliveries(warehouse, COUNTRY, delivery_df)
    assert_rows_equal(
        read_countries(), [(1, False, None), (3, True, None), (4, False, None)]
    )
    close_members(warehouse, dirty.later_table, WEEKS[2])
    assert_rows_equal(
        read_countries(), [(1, False, None), (3, False, WEEKS[2]), (4, False, WEEKS[2])]
    )


def test_erasure_removes_customers_from_all_warehouse_files(
    spark, warehouse, dirty, tmp_path
):
    Build.start(warehouse, dirty, FULL_EXTRACT_TIME).load(SALES)
    merge_deliveries(warehouse, CUSTOMER, dirty.deliveries(CUSTOMER))
    export_path = warehouse.extracts / extract_name(CUSTOMER.name)
    write_extract(dirty.table(CUSTOMER), export_path)
    expected_sales = (
        warehouse.target_of(SALES).read().drop("customer_id", "customer_key").collect()
    )

    assert erase_customers(warehouse, spark.range(1, 30)) == []

    for entity, column in ((CUSTOMER, "id"), (SALES, "customer_id")):
        files = (tmp_path / "warehouse").glob(f"*/{entity.name}*/**/*.parquet")
        stored_df = spark.read.schema(f"{column} bigint").parquet(*map(str, files))
        for df in (
            stored_df,
            read_extract(warehouse.landed_extract(entity), entity.schema),
        ):
            assert df.where(f"{column} BETWEEN 1 AND 29").isEmpty() and not df.isEmpty()
    assert (
        read_extract(export_path, CUSTOMER.schema)
        .where("id BETWEEN 1 AND 29")
        .isEmpty()
    )
    assert_rows_equal(
        warehouse.target_of(SALES).read().drop("customer_id", "customer_key"),
        expected_sales,
    )
    versions_after_erasure = [table.version() for table in warehouse.stored_tables()]
    erase_customers(warehouse, spark.range(1, 30))
    assert [
        table.version() for table in warehouse.stored_tables()
    ] == versions_after_erasure


def test_erasure_interrupted_during_extract_rewrite_preserves_other_customers(
    spark, warehouse, dirty, monkeypatch
):
    landing_path = warehouse.landed_extract(CUSTOMER)
    erased_ids_df = spark.range(1, 30)
    write_extract(dirty.table(CUSTOMER), landing_path, compress=True)
    retained_rows = (
        read_extract(landing_path, CUSTOMER.schema)
        .join(erased_ids_df, "id", "left_anti")
        .collect()
    )

    def fail_during_write(df, *destination):
        write_extract(
            df.where("raise_error(concat_ws(' ', 'stop', id)) IS NULL"), *destination
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr("tillhouse.plans.erasure.write_extract", fail_during_write)
        erase_customers(warehouse, erased_ids_df)
    assert not landing_path.children("part-")

    assert erase_customers(warehouse, erased_ids_df) == []
    assert_rows_equal(read_extract(landing_path, CUSTOMER.schema), retained_rows)
    assert all(table.read().isEmpty() for table in warehouse.stored_tables())


def test_erasure_reports_but_does_not_delete_copies_from_earlier_runs(
    spark, warehouse, dirty, monkeypatch
):
    replace_target(warehouse, CUSTOMER, dirty.table(CUSTOMER), FULL_EXTRACT_TIME)
    monkeypatch.setattr("tillhouse.sources.tables._written_here", set())
    remaining_paths = erase_customers(warehouse, spark.range(1, 30))
    assert remaining_paths and all(
        spark.read.parquet(path).where("id < 30").count() for path in remaining_paths
    )
