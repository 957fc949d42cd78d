from tests.movement import get_shuffles
from tests.support import assert_matches_sql
from tillhouse.reports.star import publish_sales_star, sales_star


def test_sales_star_joins_dimensions_without_shuffle(dirty, past_threshold):
    star_df = sales_star(dirty)
    assert get_shuffles(star_df) == []
    assert_matches_sql(star_df, publish_sales_star, dirty.path)
