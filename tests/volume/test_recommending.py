from tests.movement import record_shuffles, sale, stored
from tests.support import assert_rows_equal
from tillhouse.learning.recommend import CUTOFF, recommendations
from tillhouse.model.retail import SALES


def test_share_columns_are_not_shuffled_per_purchase(spark, request, monkeypatch):
    sales_df = stored(spark, map(sale, range(400)), SALES.schema)
    expected = recommendations(sales_df, CUTOFF, length=3, tastes=2).collect()
    request.getfixturevalue("past_threshold")
    shuffles = record_shuffles(monkeypatch)
    assert_rows_equal(recommendations(sales_df, CUTOFF, length=3, tastes=2), expected)
    assert len(expected) == 150 * 3
    assert not any(
        {"customer_id", "product_id", "share0"} <= shuffle.columns
        for shuffle in shuffles
    )
