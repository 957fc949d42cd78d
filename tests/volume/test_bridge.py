from tests.movement import sale, get_shuffles, stored
from tests.support import assert_rows_equal
from tillhouse.model.retail import SALES
from tillhouse.plans.bridge import attach_sale_locations


def test_sales_are_deduplicated_without_shuffle(spark, past_threshold):
    conflicting_sale = (6, *sale(7)[1:])
    null_id_sale = (None, *sale(7)[1:])
    sales_df = stored(
        spark,
        [*map(sale, [*range(200), 5]), conflicting_sale, null_id_sale],
        SALES.schema,
    )
    schema = "store_id bigint, region_id bigint, country_id bigint"
    hierarchy_df = stored(
        spark, [(store_id, 1, 1) for store_id in range(3)], schema
    ).hint("broadcast")
    locations_df = attach_sale_locations(sales_df, hierarchy_df)
    assert get_shuffles(locations_df) == []
    assert_rows_equal(
        locations_df,
        [(sale_id, sale_id % 3, 1, 1) for sale_id in range(200) if sale_id != 6],
    )
