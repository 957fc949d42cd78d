import pytest

from tests.movement import filter_shuffles_by_column, get_shuffles, stored
from tests.support import assert_rows_equal, settings
from tillhouse.operators.numbering import number_rows
from tillhouse.runtime.sizing import LOOKUP_BYTES_SETTING

IDS = [-(2**63), *range(-130, 130), *range(1000, 10**6, 9973), 2**63 - 1]


@pytest.mark.parametrize(
    "ids, memory, moves",
    [(IDS, {}, 0), (IDS, {LOOKUP_BYTES_SETTING: "1"}, 1), ([None, *IDS], {}, 1)],
)
def test_number_rows_avoids_shuffle_if_all_ids_fit_in_bitmap(
    spark, past_threshold, ids, memory, moves
):
    df = stored(
        spark, [(row_id, "x") for row_id in reversed(ids)], "id bigint, name string"
    )
    with settings(spark, memory):
        numbered_df = number_rows(df, "key", ["id"], start=5, step=2)
    assert (
        len(filter_shuffles_by_column(get_shuffles(numbered_df), df, "name")) == moves
    )
    assert_rows_equal(
        numbered_df, [(5 + 2 * index, row_id, "x") for index, row_id in enumerate(ids)]
    )


def test_number_rows_avoids_shuffle_with_few_bits_of_memory_per_row(
    spark, past_threshold
):
    sparse_ids = [row_id for row_id in range(5000, 20_000, 3) if row_id // 64 % 5]
    ids = [-(2**63), *range(-4200, 4200), *sparse_ids, 2**63 - 1]
    df = stored(
        spark, [(row_id, "x") for row_id in reversed(ids)], "id bigint, name string"
    )
    with settings(spark, {LOOKUP_BYTES_SETTING: str(len(ids) // 2)}):
        numbered_df = number_rows(df, "key", ["id"])
    assert not filter_shuffles_by_column(get_shuffles(numbered_df), df, "name")
    assert_rows_equal(
        numbered_df, [(index, row_id, "x") for index, row_id in enumerate(ids, 1)]
    )
