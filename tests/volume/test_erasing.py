from tests.movement import filter_shuffles_by_column, record_shuffles, sale
from tests.support import assert_rows_equal, frame
from tillhouse.model.retail import SALES
from tillhouse.plans.erasure import erase_customers


def test_sales_are_anonymized_without_shuffle(
    spark, warehouse, past_threshold, monkeypatch
):
    table = warehouse.work.table(SALES.name)
    original_df = table.replace(
        frame(spark, map(sale, range(300)), SALES.schema), "store_id"
    )
    shuffles = record_shuffles(monkeypatch)
    erase_customers(warehouse, frame(spark, [(1,), (2,)], "id bigint"))
    assert not filter_shuffles_by_column(shuffles, original_df, "amount")
    anonymized_df = table.read().where("customer_id IS NULL").select("id")
    assert_rows_equal(anonymized_df, [(1,), (2,), (151,), (152,)])
    assert table.read().count() == 300
