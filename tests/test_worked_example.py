"""End-to-end warehouse tests on four synthetic sales, with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.samples import make_sale, write_source
from tests.support import assert_rows_equal
from tillhouse.model.retail import LOCATION_HIERARCHY
from tillhouse.plans.build import build
from tillhouse.plans.resolution import resolve_bridge_keys, resolve_fact_keys
from tillhouse.quality.constraints import audit_foreign_keys
from tillhouse.reports.star import publish_star
from tillhouse.sources.folder import SourceFolder

LOAD_TIME = datetime(2030, 5, 6, 7, 8)
AUDIT_COLUMNS = ["active_flag", "created_at", "updated_at"]

TABLES = {
    "retail_country": [(1, "Northland"), (2, "Southland")],
    "retail_region": [(10, 1, "Coast"), (20, 1, "Hills"), (30, 9, "Orphan")],
    "retail_store": [(100, 10, "Harbour"), (200, 20, "Ridge")],
    "retail_category": [(1, "Tools")],
    "retail_subcategory": [(5, 1, "Hand tools")],
    "retail_product": [(7, 5, "Hammer"), (8, 5, "Saw")],
    "retail_customer": [
        (1, "Ada", None, "Stone", 'Pier 4, "East"'),
        (2, "Bo", "K", "Reed", "Fen"),
    ],
    "retail_sales": [
        make_sale(1, 100, 7, 1, datetime(2023, 12, 31, 23, 59, 59), 2, "10.10"),
        make_sale(2, 100, 7, None, datetime(2023, 12, 1), 3, "20.20", "1.01"),
        make_sale(3, 200, 7, 1, datetime(2024, 1, 1), 1, None),
        make_sale(4, 200, 7, 1, None, 4, "5.00", "0.25"),
    ],
}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("example"), TABLES)


@pytest.fixture(scope="module")
def table(spark, source_dir, tmp_path_factory):
    """Build the warehouse and return a function that reads its tables through the Spark catalog."""
    warehouse = build(
        spark, source_dir, str(tmp_path_factory.mktemp("built")), LOAD_TIME
    )
    return lambda name: spark.table(f"{warehouse.name}_{name}")


def test_orphaned_region_is_reported_and_quarantined(spark, source_dir, table):
    assert_rows_equal(
        audit_foreign_keys(spark, source_dir), [("retail_region", "country_id", 9, 1)]
    )
    assert_rows_equal(table("quarantine.region"), [(30, 9, "Orphan", "no_country")])
    assert_rows_equal(
        table("target.region").select("region_key", "id"), [(1, 10), (2, 20)]
    )


def test_sales_get_surrogate_keys_and_start_inactive(table):
    keys_df = table("target.sales").select(
        "sales_key", "store_key", "product_key", "customer_key"
    )
    assert_rows_equal(
        keys_df, [(1, 1, 1, 1), (2, 1, 1, None), (3, 2, 1, 1), (4, 2, 1, 1)]
    )
    assert_rows_equal(
        table("target.sales").select(*AUDIT_COLUMNS).distinct(),
        [(False, LOAD_TIME, LOAD_TIME)],
    )


def test_bridge_maps_every_sale_to_its_location(table):
    bridge_df = table("target.location_hierarchy").select(
        "id", "sales_key", "region_id", "country_id"
    )
    assert_rows_equal(
        bridge_df, [(1, 1, 10, 1), (2, 2, 10, 1), (3, 3, 20, 1), (4, 4, 20, 1)]
    )


def test_reports_preserve_null_months_and_null_sums(table):
    december_total = Decimal("30.30")
    undated_total = Decimal("5.00")
    assert_rows_equal(
        table("reports.monthly_sales"),
        [
            (date(2023, 12, 1), december_total),
            (date(2024, 1, 1), None),
            (None, undated_total),
        ],
    )
    report_df = table("reports.store_product_month_sales")
    assert_rows_equal(
        report_df.select(
            "store_key", "product_key", "year_month", "total_quantity", "total_amount"
        ),
        [
            (1, 1, "2023-12", 5, december_total),
            (2, 1, "2024-01", 1, None),
            (2, 1, None, 4, undated_total),
        ],
    )
    assert_rows_equal(
        report_df.select(*AUDIT_COLUMNS).distinct(), [(True, LOAD_TIME, LOAD_TIME)]
    )


def test_unreferenced_members_appear_as_null_padded_rows(spark, source_dir):
    facts_df = resolve_fact_keys(spark, source_dir).where("id IS NULL")
    assert_rows_equal(
        facts_df.select("product_key", "customer_key"), [(2, None), (None, 2)]
    )
    bridge_df = resolve_bridge_keys(spark, source_dir).where("id IS NULL")
    assert_rows_equal(
        bridge_df.select("store_key", "region_key", "country_key"), [(None, None, 2)]
    )


def test_republishing_month_preserves_other_months(
    spark, source_dir, warehouse, tmp_path
):
    doubled_sales = [(*row[:5], row[5] * 2, *row[6:]) for row in TABLES["retail_sales"]]
    corrected_dir = write_source(
        tmp_path / "corrected", {**TABLES, "retail_sales": doubled_sales}
    )
    publish_star(warehouse, SourceFolder(spark, source_dir))
    star_df = publish_star(warehouse, SourceFolder(spark, corrected_dir), ["2023-12"])
    assert_rows_equal(
        star_df.select("id", "quantity"), [(1, 4), (2, 6), (3, 1), (4, 4)]
    )
