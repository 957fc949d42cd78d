from tests.movement import record_shuffles
from tests.support import assert_matches_sql
from tillhouse.plans.repairs import remap_fact_keys


def test_remap_fact_keys_does_not_shuffle_full_sales_rows(
    spark, dirty_dir, past_threshold, monkeypatch
):
    shuffles = record_shuffles(monkeypatch)
    assert_matches_sql(remap_fact_keys(spark, dirty_dir), remap_fact_keys, dirty_dir)
    assert not any("discount" in shuffle.columns for shuffle in shuffles)
