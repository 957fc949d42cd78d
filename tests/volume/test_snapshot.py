from tests.movement import get_shuffles
from tests.support import assert_matches_sql, settings
from tillhouse.model.retail import SALES
from tillhouse.plans.databases import snapshot_database
from tillhouse.runtime.sizing import ROWS_PER_TASK_SETTING


def test_distinct_count_limits_rows_per_task(spark, dirty, past_threshold):
    with settings(
        spark, {ROWS_PER_TASK_SETTING: str(dirty.table(SALES).count() // 12)}
    ):
        counts_df = snapshot_database(spark, dirty.path)
    (sales_shuffle,) = [
        shuffle for shuffle in get_shuffles(counts_df) if "discount" in shuffle.columns
    ]
    assert sales_shuffle.tasks >= 12
    assert_matches_sql(counts_df, snapshot_database, dirty.path)
