"""Boundary tests for reports and audits, checked against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.samples import WEEKS, make_sale, write_source
from tests.support import assert_rows_equal
from tillhouse.jobs import all_jobs

MARCH = datetime(2023, 3, 1)

# Store 2 and product 2 have conflicting rows, so they count as unknown. Store 3's region is missing.
HIERARCHIES = {
    "retail_store": [
        (1, 10, "a"),
        (1, 10, "a"),
        (2, 10, "b"),
        (2, 10, "B"),
        (3, 99, "c"),
    ],
    "retail_region": [(10, 100, "r")],
    "retail_product": [(1, 20, "a"), (2, 20, "b"), (2, 20, None), (3, 20, "c")],
    "retail_subcategory": [(20, 200, "s")],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, sales=(), **tables):
        return all_jobs()[name](
            spark, write_source(tmp_path, {"retail_sales": sales, **tables})
        )

    return run_job


def test_location_rollup_distinguishes_unknown_members_from_subtotals(run):
    sales = [
        make_sale(1, store, time=MARCH, amount=str(store)) for store in (1, 1, 2, 3)
    ]
    assert_rows_equal(
        run("location_rollup", sales, **HIERARCHIES).drop(
            "year_month", "total_quantity"
        ),
        [
            ("store", 100, 10, 1, 2, 2),
            ("store", None, None, 2, 1, 2),
            ("store", None, 99, 3, 1, 3),
            ("region", 100, 10, None, 2, 2),
            ("region", None, None, None, 1, 2),
            ("region", None, 99, None, 1, 3),
            ("country", 100, None, None, 2, 2),
            ("country", None, None, None, 2, 5),
            ("all", None, None, None, 4, 7),
        ],
    )


def test_product_rollup_share_is_null_when_parent_total_is_zero(run):
    sales = [
        make_sale(1, product=id, amount=amount)
        for id, amount in [(1, "5"), (3, "-5"), (2, "4")]
    ]
    assert_rows_equal(
        run("product_rollup", sales, **HIERARCHIES).drop("total_quantity"),
        [
            ("product", 200, 20, 1, 5, None),
            ("product", 200, 20, 3, -5, None),
            ("product", None, None, 2, 4, 1.0),
            ("subcategory", 200, 20, None, 0, None),
            ("subcategory", None, None, None, 4, 1.0),
            ("category", 200, None, None, 0, 0.0),
            ("category", None, None, None, 4, 1.0),
            ("all", None, None, None, 4, None),
        ],
    )


def test_cube_counts_distinct_customers_per_cell(run):
    sales = [
        make_sale(1, 1, 1, 7, MARCH),
        make_sale(2, 1, 1, 7, None),
        make_sale(3, 1, 1, None, MARCH),
    ]
    expected = [
        (
            bool(country),
            bool(category),
            by_year,
            country,
            category,
            year,
            count,
            1,
            count,
        )
        for country in (100, None)
        for category in (200, None)
        for by_year, year, count in [(True, 2023, 2), (True, None, 1), (False, None, 3)]
    ]
    assert_rows_equal(run("country_category_cube", sales, **HIERARCHIES), expected)


def test_rfm_scores_ties_equally_and_excludes_report_date(run):
    period_end = datetime(2023, 12, 31, 23, 59, 59)
    report_date = datetime(2024, 1, 1)
    purchases = [
        (1, period_end, "5"),
        (1, MARCH, "5"),
        (2, period_end, "10"),
        (3, MARCH, None),
    ]
    purchases += [(3, report_date, "99"), (4, report_date, "99")]
    sales = [
        make_sale(1, customer=id, time=time, amount=amount)
        for id, time, amount in purchases
    ]
    expected = [(1, 1, 2, 10, 2, 4, 2), (2, 1, 1, 10, 2, 1, 2), (3, 306, 1, 0, 1, 1, 1)]
    assert_rows_equal(run("customer_rfm", sales), expected)


def test_abc_class_thresholds_are_inclusive(run):
    amounts = {4: "40", 2: "40", 3: "15", 1: "5", 5: "0", 6: "-1"}
    sales = [make_sale(1, product=id, amount=amount) for id, amount in amounts.items()]
    assert_rows_equal(
        run("product_abc_classes", sales),
        [
            (2, 40, 1, 0.4, "A"),
            (4, 40, 2, 0.8, "A"),
            (3, 15, 3, 0.95, "B"),
            (1, 5, 4, 1.0, "C"),
        ],
    )


def test_growth_requires_exact_baseline_month_with_positive_total(run):
    amounts = {
        (2022, 1): "10",
        (2022, 11): "0",
        (2022, 12): "20",
        (2023, 1): "15",
        (2023, 3): "1",
    }
    sales = [
        make_sale(1, time=datetime(*month, 28), amount=amount)
        for month, amount in amounts.items()
    ]
    assert_rows_equal(
        run("store_month_growth", sales).drop("store_id"),
        [
            (date(2022, 1, 1), 10, 10, None, None),
            (date(2022, 11, 1), 0, 10, None, None),
            (date(2022, 12, 1), 20, 30, None, None),
            (date(2023, 1, 1), 15, 15, -0.25, 0.5),
            (date(2023, 3, 1), 1, 16, None, None),
        ],
    )


def test_daily_trend_uses_7_and_28_day_rolling_windows(run):
    sales = [
        make_sale(1, time=MARCH, amount="3"),
        make_sale(2, time=MARCH + timedelta(30), amount=None),
    ]
    days = [(n, 3 * (n == 0), 3 * (n < 7), 3, 1) for n in range(28)] + [
        (30, 0, 0, 0, 1)
    ]
    expected = [(100, MARCH.date() + timedelta(n), *metrics) for n, *metrics in days]
    assert_rows_equal(run("store_daily_trend", sales), expected)


def test_discount_bands_include_their_upper_bounds(run):
    discounts = [None, "-1", "5", "5.01", "10", "10.01"]
    sales = [make_sale(1, amount="100", discount=discount) for discount in discounts]
    sales += [make_sale(1, amount=amount, discount="1") for amount in ("0", None)]
    assert_rows_equal(
        run("discount_bands", sales).select("band", "sale_count", "net_amount"),
        [
            ("not_priced", 2, -2),
            ("none", 2, 201),
            ("up_to_5", 1, 95),
            ("up_to_10", 2, Decimal("184.99")),
            ("over_10", 1, Decimal("89.99")),
        ],
    )


def test_length_audit_counts_code_points_and_trailing_spaces(run):
    countries = [(1, "🛒" * 256), (2, "x" * 256 + " "), (3, None)]
    violations_df = run(
        "audit_length", retail_country=countries, retail_category=[(1, "x" * 1024)]
    )
    assert_rows_equal(violations_df, [("retail_country", 2, "country_desc", 257, 256)])


def test_primary_key_audit_distinguishes_duplicates_from_conflicts(run):
    countries = [(1, None), (1, None), (2, ""), (2, None), (3, "fine"), (None, "alone")]
    products = [(1, 1, "a", WEEKS[0]), (1, 1, "b", WEEKS[1]), (1, 1, "b", WEEKS[1])]
    assert_rows_equal(
        run("audit_primary_key", retail_country=countries, product_delta=products),
        [
            ("retail_country", 1, None, 2, 1),
            ("retail_country", 2, None, 2, 2),
            ("retail_country", None, None, 1, 1),
            ("product_delta", 1, WEEKS[1], 2, 1),
        ],
    )


def test_foreign_key_audit_accepts_any_matching_parent_row(run):
    regions = [(1, 5, "a"), (2, 6, "b"), (2, 6, "b"), (3, None, "c")]
    violations_df = run(
        "audit_foreign_keys", retail_region=regions, retail_country=[(5, "x"), (5, "y")]
    )
    assert_rows_equal(violations_df, [("retail_region", "country_id", 6, 2)])


def test_not_null_audit_reports_each_null_column(run):
    violations_df = run(
        "audit_not_null", [make_sale(1, None, None), make_sale(None)]
    ).select("column_name", "id")
    assert_rows_equal(violations_df, [("store_id", 1), ("product_id", 1)])
