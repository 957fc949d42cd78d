"""Unit tests for the load operators, using inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.samples import WEEKS
from tests.support import assert_rows_equal, frame
from tillhouse.model.retail import COUNTRY, REGION
from tillhouse.model.specs import KEYS_ONLY, RESTAMP, STANDARD, Parent
from tillhouse.operators.append import select_new_rows_not_in
from tillhouse.operators.frames import conform, with_defaults
from tillhouse.operators.history import as_of_join
from tillhouse.operators.lookups import Lookup, attach_keys, attach_keys_with_padding
from tillhouse.operators.merge import build_initial_target, merge
from tillhouse.operators.screening import get_accepted_rows, validate_rows

LOAD_TIME = datetime(2024, 1, 1)
FIRST, SECOND, THIRD = WEEKS[:3]
CHANGES_SCHEMA = REGION.work_schema.add("extracted_at", "timestamp_ntz")


@pytest.fixture
def countries(spark):
    rows = [(1, 11, None), (2, 12, SECOND)]
    members_df = frame(
        spark, rows, "id bigint, country_key bigint, arrived_at timestamp_ntz"
    )
    return [Lookup(Parent(COUNTRY), members_df)]


def test_validation_accepts_or_rejects_every_row(spark, countries, any_size):
    valid_rows = [(1, 1, None), (1, 1, None), (5, 1, "once")]
    invalid_rows = {
        (None, 1, "a"): "null_id",
        (2, 1, ""): "conflicting_id",
        (2, 1, None): "conflicting_id",
        (2, 9, "also an orphan"): "conflicting_id",
        (3, 9, "a"): "no_country",
        (4, None, "a"): "no_country",
    }
    staged_df = frame(spark, [*valid_rows, *invalid_rows, *invalid_rows], REGION.schema)
    accepted_df, rejected_df = validate_rows(staged_df, ["id"], countries)
    for df in (accepted_df, get_accepted_rows(staged_df, ["id"], countries)):
        assert_rows_equal(df, [(1, 1, 11, None), (5, 1, 11, "once")])
    assert_rows_equal(
        rejected_df, [(*row, reason) for row, reason in invalid_rows.items()] * 2
    )


def test_key_lookup_ignores_parents_arriving_after_delivery(spark, countries):
    deliveries_df = frame(
        spark, [(1, 2, "a", week) for week in WEEKS[:3]], REGION.delivery_schema
    )
    keyed_df = attach_keys(deliveries_df, countries).select(
        "extracted_at", "country_key"
    )
    assert_rows_equal(keyed_df, [(FIRST, None), (SECOND, 12), (THIRD, 12)])


def test_padding_adds_key_only_rows_for_unreferenced_members(spark, countries):
    regions_df = frame(spark, [(1, 1, "a"), (2, None, "b")], REGION.schema)
    expected = [(1, 1, 11, "a"), (2, None, None, "b"), (None, None, 12, None)]
    assert_rows_equal(attach_keys_with_padding(regions_df, countries), expected)


@pytest.mark.parametrize(
    "policy, expected",
    [
        (
            STANDARD,
            [
                (1, 10, 2, 12, None, True, LOAD_TIME, LOAD_TIME),
                (2, 20, 1, 11, "untouched", False, LOAD_TIME, LOAD_TIME),
                (3, 30, 2, 12, "again", True, FIRST, FIRST),
                (4, 5, 1, 11, "late", False, SECOND, SECOND),
            ],
        ),
        (
            RESTAMP,
            [
                (1, 10, 2, 12, None, True, FIRST, FIRST),
                (2, 20, 1, 11, "untouched", True, LOAD_TIME, LOAD_TIME),
                (3, 30, 2, 12, "again", True, SECOND, SECOND),
                (4, 5, 1, 11, "late", True, SECOND, SECOND),
            ],
        ),
        (
            KEYS_ONLY,
            [
                (1, 10, 1, 12, "old", True, LOAD_TIME, LOAD_TIME),
                (2, 20, 1, 11, "untouched", True, LOAD_TIME, LOAD_TIME),
                (3, 30, 1, 12, "new", True, FIRST, FIRST),
                (4, 5, 1, 11, "late", True, SECOND, SECOND),
            ],
        ),
    ],
    ids=["standard", "restamp", "keys_only"],
)
def test_merge_policies(spark, policy, expected):
    assert_rows_equal(merge_regions(spark, policy).drop("arrived_at"), expected)


def test_rekey_restarts_surrogate_keys_at_one_for_delivered_ids(spark):
    keys_df = merge_regions(spark, STANDARD, rekey=True).select("id", "region_key")
    assert_rows_equal(keys_df, [(5, 1), (10, 2), (30, 3), (20, 2)])


def merge_regions(spark, policy, rekey=False):
    entity = replace(REGION, policy=policy)
    work_df = frame(
        spark, [(20, 1, 11, "untouched"), (10, 1, 11, "old")], REGION.work_schema
    )
    changes = [
        (10, 2, 12, None, FIRST),
        (30, 1, 11, "new", FIRST),
        (30, 2, 12, "again", SECOND),
        (5, 1, 11, "late", SECOND),
    ]
    target_df = build_initial_target(work_df, entity, LOAD_TIME)
    return merge(target_df, frame(spark, changes, CHANGES_SCHEMA), entity, rekey)


@pytest.mark.parametrize(
    "existing, delivered, expected",
    [
        (
            [1],
            [(1, FIRST), (None, FIRST), (2, FIRST), (2, FIRST), (2, SECOND)],
            [(2, FIRST)] * 2,
        ),
        ([1, None], [(2, FIRST)], []),
        ([], [(1, FIRST), (None, FIRST), (2, SECOND)], [(1, FIRST), (None, FIRST)]),
        (
            [],
            [(1, FIRST), (1, SECOND), (2, SECOND), (None, SECOND)],
            [(1, FIRST), (2, SECOND)],
        ),
        ([], [], []),
    ],
)
def test_append_follows_three_valued_logic(spark, existing, delivered, expected):
    target_df = frame(spark, [(id,) for id in existing], "id bigint")
    deliveries_df = frame(spark, delivered, "id bigint, extracted_at timestamp_ntz")
    assert_rows_equal(select_new_rows_not_in(deliveries_df, target_df), expected)


def test_as_of_join_returns_each_row_once(spark):
    history = [
        (1, "always", None),
        (1, "later", SECOND),
        (2, "new", SECOND),
        (2, "newer", THIRD),
    ]
    expected = [
        (1, FIRST, "always"),
        (1, SECOND, "later"),
        (1, None, None),
        (2, FIRST, None),
        (2, THIRD, "newer"),
        (3, FIRST, None),
        (None, FIRST, None),
    ]
    events_df = frame(
        spark, [row[:2] for row in expected], "id bigint, time timestamp_ntz"
    )
    versions_df = frame(spark, history, "id bigint, label string, since timestamp_ntz")
    assert_rows_equal(
        as_of_join(events_df, versions_df, "id", "time", "since"), expected
    )


def test_conform_matches_columns_by_position(spark):
    schema = StructType.fromDDL("id bigint, amount decimal(20,2)")
    conformed_df = conform(
        frame(spark, [("7", "1.5")], "amount string, id string"), schema
    )
    assert conformed_df.columns == ["id", "amount"]
    assert_rows_equal(conformed_df, [(7, Decimal("1.50"))])
    with pytest.raises(ValueError, match="expected the 2 columns"):
        conform(spark.range(1), schema)


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    input_df = frame(spark, [(None, 1)], "created_at timestamp_ntz, id bigint")
    filled_df = with_defaults(input_df, COUNTRY.target_schema, LOAD_TIME)
    assert_rows_equal(filled_df, [(None, 1, None, True, None, LOAD_TIME)])
