from pyspark.sql import functions as F

from tests.movement import sale, get_shuffles, stored
from tests.support import assert_rows_equal, settings
from tillhouse.model.retail import SALES
from tillhouse.operators.skew import HOT_KEY_ROWS_CONF, aggregate_high_cardinality
from tillhouse.reports.products import rank_top_products
from tillhouse.runtime.sizing import get_rows_per_task


def test_product_aggregation_limits_rows_per_task(spark, past_threshold):
    sales_df = stored(spark, map(sale, range(2100)), SALES.schema)
    stores_df = stored(
        spark, [(store_id, 1) for store_id in range(3)], "id bigint, region_id bigint"
    )
    top_products_df = rank_top_products(sales_df, stores_df, top=1)
    assert max(
        shuffle.tasks for shuffle in get_shuffles(top_products_df)
    ) >= 2100 / get_rows_per_task(spark)
    expected = [("2023-01", 4, 100), ("2023-02", 5, 100), ("2023-03", 6, 100)]
    assert_rows_equal(
        top_products_df.select("year_month", "product_id", "total_quantity"), expected
    )


def test_hot_and_null_keys_are_aggregated_once(spark, past_threshold):
    df = stored(spark, [(None,)] * 60 + [(1,)] * 70 + [(2,), (2,), (3,)], "key bigint")
    with settings(spark, {HOT_KEY_ROWS_CONF: "50"}):
        totals_df = aggregate_high_cardinality(df, ["key"], F.count("*"))
    assert_rows_equal(totals_df, [(None, 60), (1, 70), (2, 2), (3, 1)])
