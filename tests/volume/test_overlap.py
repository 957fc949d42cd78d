from pyspark.sql import functions as F

from tests.movement import stored
from tests.support import assert_rows_equal
from tillhouse.operators import overlap
from tillhouse.runtime.scratch import materialize


def test_shared_groups_joins_only_paired_members(spark, past_threshold, monkeypatch):
    paired_rows = [(group, member) for group in range(3) for member in (100, 101)]
    unpaired_rows = [
        (group, member) for member in range(3) for group in (member, 10 + member, 20)
    ]
    items_df = stored(spark, paired_rows + unpaired_rows, "group bigint, member bigint")
    search = overlap.OverlapSearch.prepare(items_df, lambda *_: F.lit(3), 3, 3)
    pairs_df = materialize(search.pairs())
    left_row_counts = []
    original_join = overlap.expanding_join

    def join_spy(left, right, on):
        left_row_counts.append(left.count())
        return original_join(left, right, on)

    monkeypatch.setattr(overlap, "expanding_join", join_spy)
    shared_groups_df = search.shared_groups(pairs_df).select("a", "b", "group")
    assert_rows_equal(shared_groups_df, [(100, 101, group) for group in range(3)])
    assert sum(left_row_counts) == len(paired_rows)
