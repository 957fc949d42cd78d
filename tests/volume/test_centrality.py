from tests.movement import stored
from tests.support import assert_rows_equal, get_executed_plan
from tillhouse.mining import centrality


def test_pagerank_broadcasts_scores_without_changing_result(
    spark, request, monkeypatch
):
    baskets = [
        (group, member) for group in range(1, 12) for member in range(0, 30, group)
    ]
    items_df = stored(spark, baskets, "group bigint, member bigint")
    expected = centrality.compute_copurchase_pagerank(items_df, iterations=2).collect()
    request.getfixturevalue("past_threshold")
    plans = []
    original_materialize = centrality.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(centrality, "materialize", materialize_spy)
    assert_rows_equal(
        centrality.compute_copurchase_pagerank(items_df, iterations=2, large_basket=12),
        expected,
    )
    assert "BroadcastHashJoin [neighbour" in plans[-1]
