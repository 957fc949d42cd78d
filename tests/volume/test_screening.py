"""Tests that validation finds every duplicate id without shuffling the remaining rows."""

from collections import Counter

import pytest

from tests.movement import (
    filter_shuffles_by_column,
    record_shuffles,
    record_writes,
    count_shuffled_rows,
    sale,
    get_shuffles,
    stored,
)
from tests.support import assert_rows_equal, settings
from tillhouse.model.retail import CUSTOMER, SALES
from tillhouse.model.specs import Parent
from tillhouse.operators.identity import find_duplicate_keys, deduplicate_rows
from tillhouse.operators.lookups import Lookup
from tillhouse.operators.screening import validate_rows
from tillhouse.runtime.sizing import LOOKUP_BYTES_SETTING


def test_finds_duplicate_keys_for_any_duplicate_count(spark, past_threshold):
    counts_by_id = {
        -(2**63): 2,
        -1: 3,
        -2: 1,
        0: 1,
        1: 2,
        63: 2,
        64: 4,
        65: 1,
        200: 1,
        2**63 - 1: 5,
    }
    ids = [*Counter(counts_by_id).elements(), None, None]
    df = stored(spark, [(row_id, "x") for row_id in ids], "id bigint, name string")
    duplicates_df = find_duplicate_keys(df).select("id", "copies")
    assert_rows_equal(
        duplicates_df, [item for item in counts_by_id.items() if item[1] > 1]
    )


def test_sales_are_not_shuffled_if_lookups_fit_in_memory(
    spark, past_threshold, monkeypatch
):
    sales_df = stored(spark, map(sale, [*range(300), 5]), SALES.schema)
    parent_rows = [(parent_id, parent_id + 1) for parent_id in range(1, 150)]
    lookups = [
        Lookup(
            parent, stored(spark, parent_rows, f"id bigint, {parent.entity.key} bigint")
        )
        for parent in SALES.parents
    ]
    shuffles = record_shuffles(monkeypatch)
    valid_df, rejected_df = validate_rows(sales_df, ["id"], lookups)
    assert not filter_shuffles_by_column(
        shuffles + get_shuffles(valid_df) + get_shuffles(rejected_df),
        sales_df,
        "amount",
    )
    valid_ids = [sale_id for sale_id in range(300) if sale_id % 3 and sale_id % 7]
    assert_rows_equal(
        valid_df.select("id", "customer_key"), [(n, n % 150 + 1) for n in valid_ids]
    )
    assert rejected_df.count() == 300 - len(valid_ids)


@pytest.mark.parametrize(
    "kind, id_of",
    [("bigint", int), ("bigint", lambda n: (n - 99) * 10**15), ("string", str)],
)
def test_few_rows_are_shuffled_if_duplicate_ids_exceed_memory(
    spark, past_threshold, kind, id_of
):
    base_rows = [(id_of(i), "x") for i in range(4000)]
    exact_duplicates = base_rows[::80]
    conflict_originals = base_rows[40::80]
    conflict_variants = [(row_id, "y") for row_id, _ in conflict_originals]
    df = stored(
        spark,
        [*base_rows, *exact_duplicates, *conflict_variants, (None, "x")],
        f"id {kind}, name string",
    )
    with settings(spark, {LOOKUP_BYTES_SETTING: "2000"}):
        duplicates_df = find_duplicate_keys(df)
        deduplicated_df = deduplicate_rows(df, stored=True)
        valid_df, rejected_df = validate_rows(df, ["id"], [])
    for result_df in (duplicates_df, deduplicated_df, valid_df, rejected_df):
        assert count_shuffled_rows(result_df, "name") < len(base_rows) // 10
    assert_rows_equal(
        duplicates_df.select("id", "copies"),
        [(row_id, 2) for row_id, _ in exact_duplicates + conflict_originals],
    )
    assert_rows_equal(deduplicated_df, set(base_rows) - set(conflict_originals))
    assert_rows_equal(valid_df, set(base_rows) - set(conflict_originals))
    expected_conflicts = [
        (*row, "conflicting_id") for row in conflict_originals + conflict_variants
    ]
    assert_rows_equal(rejected_df, [*expected_conflicts, (None, "x", "null_id")])


@pytest.mark.parametrize("spacing, copies", [(1, 0), (1000, 1)])
def test_validation_results_are_materialized_only_if_lookup_shuffles_sales(
    spark, past_threshold, monkeypatch, spacing, copies
):
    sales_df = stored(spark, map(sale, range(300)), SALES.schema)
    keys_by_id = {i * spacing: i + 1 for i in range(140)}
    customers_df = stored(spark, keys_by_id.items(), "id bigint, customer_key bigint")
    written_dfs = record_writes(monkeypatch)
    with settings(spark, {LOOKUP_BYTES_SETTING: "2000"}):
        valid_df, rejected_df = validate_rows(
            sales_df, ["id"], [Lookup(Parent(CUSTOMER), customers_df)]
        )
    assert sum("reason" in df.columns for df in written_dfs) == copies
    expected = [
        (sale_id, keys_by_id[sale_id % 150])
        for sale_id in range(300)
        if sale_id % 150 in keys_by_id
    ]
    assert_rows_equal(valid_df.select("id", "customer_key"), expected)
    assert rejected_df.count() == 300 - len(expected)
