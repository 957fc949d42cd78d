from tests.movement import record_shuffles, record_writes, sale
from tests.samples import write_source
from tests.support import assert_matches_sql, assert_rows_equal
from tillhouse.plans.closing import close_missing_members


def test_closing_members_does_not_shuffle_full_sales_rows(
    spark, dirty_dir, past_threshold, monkeypatch
):
    shuffles = record_shuffles(monkeypatch)
    assert_matches_sql(
        close_missing_members(spark, dirty_dir), close_missing_members, dirty_dir
    )
    assert not any("discount" in shuffle.columns for shuffle in shuffles)


def test_aggregates_only_sales_referencing_closed_members(
    spark, tmp_path, past_threshold, monkeypatch
):
    # Synthetic data: customer 0, product 0 and category 1 (which contains product 1) are closed.
    customers = [(member_id, "Jo", None, "Reed", "4 Moor") for member_id in range(150)]
    products = [(member_id, int(member_id == 1), "Item") for member_id in range(7)]
    hierarchy = [
        ("country", 0, None, None, None, None, "North"),
        ("region", 0, 0, None, None, None, "Coast"),
        *(("store", None, 0, member_id, None, None, "Shop") for member_id in range(3)),
        ("category", None, None, None, 0, None, "Kept"),
        *(
            ("subcategory", None, None, None, member_id, member_id, "Shelf")
            for member_id in range(2)
        ),
    ]
    tables = {
        "retail_country": [(0, "North")],
        "retail_region": [(0, 0, "Coast")],
        "retail_store": [(member_id, 0, "Shop") for member_id in range(3)],
        "retail_category": [(0, "Kept"), (1, "Gone")],
        "retail_subcategory": [
            (member_id, member_id, "Shelf") for member_id in range(2)
        ],
        "retail_product": products,
        "retail_customer": customers,
        "retail_sales": [sale(sale_id) for sale_id in range(300)],
        "second_hierarchy": hierarchy,
        "second_product": products[1:],
        "second_customer": customers[1:],
    }
    source_dir = write_source(tmp_path, tables)
    written_dfs = record_writes(monkeypatch)
    assert_matches_sql(
        close_missing_members(spark, source_dir), close_missing_members, source_dir
    )
    totals_by_key = {
        df.columns[0]: df for df in written_dfs if "sale_count" in df.columns
    }
    expected = {
        "customer_key": [(1, 2)],
        "product_key": [(1, 43), (2, 43)],
        "store_key": [],
    }
    for key, counts in expected.items():
        assert_rows_equal(totals_by_key[key].select(key, "sale_count"), counts)
