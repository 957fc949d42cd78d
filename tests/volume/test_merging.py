"""Tests that merge shuffles target rows at most once and returns the same rows on every path."""

from datetime import datetime

import pytest

from tests.movement import (
    ABOVE_BROADCAST_THRESHOLD_CONF,
    filter_shuffles_by_column,
    get_shuffles,
    stored,
)
from tests.support import assert_rows_equal, settings
from tillhouse.model.retail import PRODUCT, SALE_LOCATION, SALES
from tillhouse.model.specs import ARRIVED_AT, EXTRACTED_AT, TIME, Parent
from tillhouse.operators.lookups import Lookup, attach_keys
from tillhouse.operators.merge import merge
from tillhouse.runtime.sizing import LOOKUP_BYTES_SETTING

LOADED, FIRST, SECOND = (datetime(2024, 1, day) for day in (1, 8, 15))


@pytest.mark.parametrize("memory, moves", [({}, 0), ({LOOKUP_BYTES_SETTING: "1"}, 1)])
def test_merge_shuffles_target_only_if_changed_ids_exceed_memory(spark, memory, moves):
    target_rows = [
        (key, key * 5 - 9, 1, 1, "old", False, LOADED, LOADED, None)
        for key in (1, 2, 3)
    ]
    target_df = stored(spark, target_rows, PRODUCT.target_schema.add(ARRIVED_AT, TIME))
    change_rows = [
        (-4, 2, 2, "a", FIRST),
        (-4, 3, 3, None, SECOND),
        (9, 2, 2, "b", FIRST),
    ]
    change_rows += [
        (9, 3, 3, "c", SECOND),
        (2, 3, 3, "d", SECOND),
        (6, 2, 2, "e", FIRST),
    ]
    changes_df = stored(spark, change_rows, PRODUCT.work_schema.add(EXTRACTED_AT, TIME))
    with settings(spark, ABOVE_BROADCAST_THRESHOLD_CONF | memory):
        merged_df = merge(target_df, changes_df, PRODUCT)
        assert (
            len(
                filter_shuffles_by_column(
                    get_shuffles(merged_df), target_df, "product_key"
                )
            )
            == moves
        )
        expected = [
            (1, -4, 3, 3, None, True, LOADED, LOADED, None),
            target_rows[1],
            (3, 6, 2, 2, "e", True, LOADED, LOADED, None),
            (4, 9, 3, 3, "c", True, FIRST, FIRST, FIRST),
            (5, 2, 3, 3, "d", False, SECOND, SECOND, SECOND),
        ]
        assert_rows_equal(merged_df, expected)


def test_bridge_merge_shuffles_once_and_preserves_ids(spark, past_threshold):
    target_rows = [(key, key, *[1] * 6, True, LOADED, LOADED, None) for key in (1, 2)]
    target_df = stored(
        spark, target_rows, SALE_LOCATION.target_schema.add(ARRIVED_AT, TIME)
    )
    schema = SALE_LOCATION.work_schema.add(EXTRACTED_AT, TIME)
    merged_df = merge(
        target_df, stored(spark, [(2, *[7] * 6, FIRST)], schema), SALE_LOCATION
    )
    assert (
        len(
            filter_shuffles_by_column(
                get_shuffles(merged_df), target_df, "location_key"
            )
        )
        == 1
    )
    assert_rows_equal(
        merged_df, [target_rows[0], (2, 2, *[1, 7] * 3, True, LOADED, LOADED, None)]
    )


@pytest.mark.parametrize("step", [1, -1, 2])
def test_attach_keys_avoids_shuffle_for_any_key_sequence(spark, past_threshold, step):
    ids = [-(2**63), *range(-200, 200, 3), 2**63 - 1]
    keys_by_id = {sale_id: index * step for index, sale_id in enumerate(ids)}
    parent_df = stored(spark, keys_by_id.items(), "id bigint, sales_key bigint")
    lookup_ids = [*ids, -1, 0, 63, 5000, None]
    child_df = stored(spark, [(sale_id,) for sale_id in lookup_ids], "sales_id bigint")
    keyed_df = attach_keys(child_df, [Lookup(Parent(SALES), parent_df)])
    assert get_shuffles(keyed_df) == []
    assert_rows_equal(
        keyed_df, [(sale_id, keys_by_id.get(sale_id)) for sale_id in lookup_ids]
    )
