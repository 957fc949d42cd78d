from tests.movement import get_shuffles, stored
from tillhouse.learning.classify import suggest_subcategories
from tillhouse.runtime.sizing import get_rows_per_task


def test_subcategory_scoring_limits_rows_per_task(spark, past_threshold):
    rows = [(i, i % 5, f"brand{i} kind{i % 5} large") for i in range(240)]
    products_df = stored(
        spark, rows, "id bigint, subcategory_id bigint, product_desc string"
    )
    suggestions_df = suggest_subcategories(products_df, spark.range(5))
    task_counts = [
        shuffle.tasks
        for shuffle in get_shuffles(suggestions_df)
        if {"id", "word"} <= shuffle.columns
    ]
    assert min(task_counts) >= 240 * 5 / get_rows_per_task(spark)
    assert (
        suggestions_df.where("suggested_subcategory_id = subcategory_id").count() == 240
    )
