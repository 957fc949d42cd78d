"""Check that interrupted, repeated and incremental runs match a single uninterrupted run."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import WEEKS, write_source
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    frame,
    stop_before_publishing,
)
from tillhouse.functions.calendar import load_timestamp
from tillhouse.model.retail import (
    COUNTRY,
    CUSTOMER,
    FULL_EXTRACT_TIME,
    PRODUCT,
    REGION,
    SALES,
)
from tillhouse.model.specs import Parent
from tillhouse.operators.lookups import Lookup
from tillhouse.plans.aggregate import MonthAggregate, maintain_month_aggregate
from tillhouse.plans.appends import append_new_ids
from tillhouse.plans.build import Build
from tillhouse.plans.history import History, customer_history
from tillhouse.plans.load import merge_deliveries, replace_target
from tillhouse.plans.merges import merge_restamp
from tillhouse.plans.repairs import SalesWithQuarantine, LateCustomerSales, remap_keys
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.layouts import BatchPartitionedTable, MonthPartitionedTable
from tillhouse.sources.members import read_valid_rows
from tillhouse.sources.warehouse import Warehouse

LATER_LOAD_TIME = FULL_EXTRACT_TIME + timedelta(hours=1)


def filter_deliveries_through_week(week: int, deliveries_df):
    return deliveries_df.where(F.col("extracted_at") <= load_timestamp(WEEKS[week]))


def test_resumed_build_skips_completed_tables_and_new_build_replaces_them(
    spark, warehouse, dirty, monkeypatch
):
    country_table, region_table = (
        warehouse.target.table(entity.name) for entity in (COUNTRY, REGION)
    )
    with stop_before_publishing(monkeypatch, region_table), pytest.raises(Stopped):
        Build.start(warehouse, dirty, FULL_EXTRACT_TIME).load(REGION)
    assert not region_table.exists()
    completed_versions = (
        country_table.version(),
        warehouse.staging.table(REGION.name).version(),
    )

    Build.resume(Warehouse(spark, warehouse.root.path), LATER_LOAD_TIME).load(REGION)
    assert (
        country_table.version(),
        warehouse.staging.table(REGION.name).version(),
    ) == completed_versions
    resumed_rows = region_table.read().collect()
    assert {row.created_at for row in resumed_rows} == {LATER_LOAD_TIME}

    Build.start(warehouse, dirty, LATER_LOAD_TIME).load(REGION)
    assert country_table.version() > completed_versions[0]
    assert_rows_equal(region_table.read(), resumed_rows)
    reasons_df = warehouse.quarantine.table(REGION.name).read().select("id", "reason")
    assert_rows_equal(
        reasons_df,
        [(30, "no_country"), (40, "no_country"), *[(50, "conflicting_id")] * 2],
    )


def test_interrupted_rebuild_preserves_referential_integrity_of_published_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    def start_build(name, countries):
        tables = {"retail_country": countries, "retail_region": [(1, 5, "Coast")]}
        source = SourceFolder(spark, write_source(tmp_path / name, tables))
        return Build.start(warehouse, source, FULL_EXTRACT_TIME)

    def assert_joins_by_key(expected_key):
        table_names = (REGION.name, COUNTRY.name)
        stored_dfs = [warehouse.target.table(name).read() for name in table_names]
        catalog_dfs = [
            spark.table(f"{warehouse.target.name}.{name}") for name in table_names
        ]
        for regions_df, countries_df in (stored_dfs, catalog_dfs):
            joined_df = regions_df.join(countries_df, "country_key")
            assert_rows_equal(
                joined_df.select("country_key", "country_desc"), [(expected_key, "Old")]
            )

    start_build("first", [(5, "Old")]).load(REGION)
    rebuild = start_build("second", [(2, "New"), (5, "Old")])
    with stop_before_publishing(monkeypatch, warehouse.target.table(REGION.name)):
        with pytest.raises(Stopped):
            rebuild.load(REGION)
    with pytest.raises(ValueError, match="parents of region"):
        rebuild.release()
    assert_joins_by_key(1)
    Build.resume(warehouse, LATER_LOAD_TIME).load(REGION)
    assert_joins_by_key(2)


def test_deliveries_merge_exactly_once_regardless_of_batching(
    warehouse, dirty, monkeypatch
):
    deliveries_df = dirty.deliveries(CUSTOMER)
    target = warehouse.target_of(CUSTOMER)
    replace_target(warehouse, CUSTOMER, dirty.table(CUSTOMER), FULL_EXTRACT_TIME)
    merge_deliveries(
        warehouse, CUSTOMER, filter_deliveries_through_week(0, deliveries_df)
    )
    with stop_before_publishing(monkeypatch, target.table), pytest.raises(Stopped):
        merge_deliveries(
            warehouse, CUSTOMER, filter_deliveries_through_week(2, deliveries_df)
        )
    for _ in range(2):
        merge_deliveries(warehouse, CUSTOMER, deliveries_df)
    assert_matches_sql(target.read().drop("arrived_at"), merge_restamp, dirty.path)
    quarantined_df = warehouse.quarantine.table("customer_deliveries").read()
    assert (
        quarantined_df.where("reason = 'null_id'").count()
        == deliveries_df.where("id IS NULL").count()
    )


def test_merge_rejects_out_of_order_deliveries(warehouse, dirty):
    deliveries_df = dirty.deliveries(CUSTOMER)
    replace_target(warehouse, CUSTOMER, dirty.table(CUSTOMER), FULL_EXTRACT_TIME)
    merge_deliveries(
        warehouse,
        CUSTOMER,
        deliveries_df.exceptAll(filter_deliveries_through_week(0, deliveries_df)),
    )
    last_week_df = deliveries_df.exceptAll(
        filter_deliveries_through_week(2, deliveries_df)
    )
    for late_df in (
        deliveries_df,
        filter_deliveries_through_week(0, deliveries_df),
        last_week_df.where("id > 30"),
    ):
        with pytest.raises(ValueError, match="out of order"):
            merge_deliveries(warehouse, CUSTOMER, late_df)
    version = warehouse.target_of(CUSTOMER).table.version()
    merge_deliveries(warehouse, CUSTOMER, last_week_df)
    assert warehouse.target_of(CUSTOMER).table.version() == version


def test_month_aggregate_recovers_from_ledger_after_interruption(
    warehouse, dirty, monkeypatch
):
    totals = MonthPartitionedTable(warehouse.reports.table("totals"))
    deliveries_df = dirty.deliveries(SALES)
    aggregate = MonthAggregate(
        totals, BatchPartitionedTable(warehouse.work.table("ledger"))
    )
    aggregate.start(dirty.table(SALES), FULL_EXTRACT_TIME)
    aggregate.apply(filter_deliveries_through_week(0, deliveries_df))
    with stop_before_publishing(monkeypatch, totals.table), pytest.raises(Stopped):
        aggregate.apply(filter_deliveries_through_week(2, deliveries_df))
    for _ in range(2):
        aggregate.apply(deliveries_df)
    assert_matches_sql(aggregate.read(), maintain_month_aggregate, dirty.path)


def test_replayed_delivery_adds_no_history_versions(warehouse, dirty):
    history = History(warehouse.target.table("history"), CUSTOMER)
    history.start(read_valid_rows(dirty, CUSTOMER), FULL_EXTRACT_TIME)
    history.record(filter_deliveries_through_week(1, dirty.deliveries(CUSTOMER)))
    closed_version_files = {
        file for file in history.read().inputFiles() if "closed_in=0" not in file
    }
    for week in (1, 3, 0):
        history.record(filter_deliveries_through_week(week, dirty.deliveries(CUSTOMER)))
    assert closed_version_files and closed_version_files < set(
        history.read().inputFiles()
    )
    assert_matches_sql(history.read(), customer_history, dirty.path)


def test_append_new_ids_is_idempotent(warehouse, dirty):
    table = warehouse.work.table("product")
    deliveries_df = dirty.deliveries(PRODUCT)
    table.create(deliveries_df.schema)
    append_new_ids(table, deliveries_df)
    first_run_rows = table.read().collect()
    append_new_ids(table, deliveries_df)
    assert first_run_rows
    assert_rows_equal(table.read(), first_run_rows)


def test_quarantined_sales_are_released_exactly_once(spark, warehouse, monkeypatch):
    def make_product_lookup(count):
        members = [(id, id * 10, WEEKS[id]) for id in range(count)]
        schema = "id bigint, product_key bigint, arrived_at timestamp_ntz"
        return Lookup(Parent(PRODUCT), frame(spark, members, schema))

    sales = SalesWithQuarantine(
        BatchPartitionedTable(warehouse.work.table("sales")),
        warehouse.quarantine.table("sales"),
    )
    sales.load(
        spark.range(4).selectExpr("id", "id AS product_id"), make_product_lookup(1)
    )
    with stop_before_publishing(monkeypatch, sales.held), pytest.raises(Stopped):
        sales.retry(make_product_lookup(2))
    for _ in range(2):
        sales.retry(make_product_lookup(3))
    fact_df = sales.fact.read().select("id", "product_key", "released_at")
    assert_rows_equal(fact_df, [(0, 0, None), (1, 10, WEEKS[1]), (2, 20, WEEKS[2])])
    assert_rows_equal(sales.held.read().select("id"), [(3,)])


def test_repeated_backfill_preserves_resolved_keys(spark, warehouse):
    def make_customer_lookup(*members):
        schema = "id bigint, customer_key bigint, arrived_at timestamp_ntz"
        return Lookup(Parent(CUSTOMER), frame(spark, members, schema))

    sales = LateCustomerSales(warehouse.work.table("sales"))
    input_df = frame(
        spark, [(1, 1), (2, 2), (3, 3), (4, None)], "id bigint, customer_id bigint"
    )
    sales.load(input_df, make_customer_lookup((1, 10, None)))
    sales.backfill(make_customer_lookup((2, 20, WEEKS[0])))
    sales.backfill(
        make_customer_lookup((1, 77, None), (2, 88, WEEKS[0]), (3, 30, WEEKS[1]))
    )
    stored_df = sales.table.read().select("id", "customer_key", "resolved_at")
    assert_rows_equal(
        stored_df,
        [(1, 10, None), (2, 20, WEEKS[0]), (3, 30, WEEKS[1]), (4, None, None)],
    )


def test_remap_keys_preserves_other_columns_and_allows_later_merges(spark, warehouse):
    def load_target(entity, rows):
        replace_target(
            warehouse, entity, frame(spark, rows, entity.schema), FULL_EXTRACT_TIME
        )

    load_target(COUNTRY, [(5, "Old")])
    load_target(REGION, [(1, 5, "Coast")])
    load_target(COUNTRY, [(2, "New"), (5, "Old")])
    region_target = warehouse.target_of(REGION)
    remap_keys(region_target.table, *warehouse.lookups(REGION))
    delivery_df = frame(spark, [(2, 2, "Hills", WEEKS[0])], REGION.delivery_schema)
    merge_deliveries(warehouse, REGION, delivery_df)
    stored_df = region_target.read().select(
        "region_key", "region_desc", "old_country_key", "country_key"
    )
    assert_rows_equal(stored_df, [(1, "Coast", 1, 2), (2, "Hills", None, 1)])
