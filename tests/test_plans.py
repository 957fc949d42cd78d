"""Tests for physical plan properties whose performance impact only shows at scale."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, get_executed_plan, settings
from tillhouse.jobs import all_jobs
from tillhouse.model.retail import SALES
from tillhouse.operators.identity import deduplicate_rows
from tillhouse.operators.screening import validate_rows
from tillhouse.quality.reconciliation import summarize_load_outcomes
from tillhouse.reports.monthly import monthly_totals
from tillhouse.reports.star import sales_star
from tillhouse.runtime.sizing import SMALL_INPUT_SETTING
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.lines import get_invalid_lines, parse_lines
from tillhouse.sources.members import build_source_lookups
from tillhouse.sources.pruning import on_days_of, overlaps_days_of


@pytest.fixture
def source(spark, data_dir: Path) -> SourceFolder:
    return SourceFolder(spark, str(data_dir / "sf0.1"))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_monthly_report_prunes_columns_and_shuffles_partial_sums(source):
    plan = get_executed_plan(monthly_totals(source.table(SALES)))
    assert (
        "ReadSchema: struct<transaction_time:timestamp_ntz,amount:decimal(20,2)>"
        in plan
    )
    assert "partial_sum" in plan
    assert count_shuffles(plan) == 1


def test_deduplication_uses_partial_aggregation_and_one_shuffle(source):
    plan = get_executed_plan(deduplicate_rows(source.table(SALES)))
    assert "partial_min" in plan
    assert "Window" not in plan
    assert count_shuffles(plan) == 1


def test_small_dimension_joins_avoid_sort_merge_join(source):
    keyed_df = all_jobs()["resolve_fact_keys"](source.spark, source.path)
    for result_df in (keyed_df, sales_star(source)):
        assert "SortMergeJoin" not in get_executed_plan(result_df)


def test_validation_avoids_shuffling_sales_and_matches_reconciliation(source):
    sales_df = source.table(SALES)
    lookups = build_source_lookups(source, SALES.parents, reused=True)
    with settings(source.spark, {SMALL_INPUT_SETTING: "0"}):
        accepted_df, rejected_df = validate_rows(sales_df, ["id"], lookups)
    assert (
        count_shuffles(get_executed_plan(accepted_df))
        == count_shuffles(get_executed_plan(rejected_df))
        == 0
    )
    outcomes_df = summarize_load_outcomes(sales_df, lookups).where(
        "outcome IN ('null_id', 'conflicting_id')"
    )
    expected = outcomes_df.groupBy("outcome").sum("row_count").collect()
    assert set(map(tuple, expected)) < set(
        map(tuple, rejected_df.groupBy("reason").count().collect())
    )


def test_republishing_a_month_pushes_down_month_filter(spark, source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        star_df = sales_star(source, ["2023-03", None])
        plan = get_executed_plan(star_df)
    assert "LessThan(transaction_time,2023-04-01T00:00)" in plan
    assert "LessThanOrEqual(id," in plan
    expected_df = sales_star(source).where(
        "year_month = '2023-03' OR year_month IS NULL"
    )
    assert_rows_equal(star_df.select("id"), expected_df.select("id").collect())


def test_outlier_timestamp_does_not_widen_history_scan(spark, source):
    timestamps = [
        datetime(2020, 1, 1),
        datetime(2023, 5, 1, 23, 59),
        datetime(2023, 5, 2),
        None,
    ]
    batch_df = frame(
        spark, [(ts,) for ts in timestamps], "transaction_time timestamp_ntz"
    )
    pruned_df = source.table(SALES).where(on_days_of(batch_df, "transaction_time"))
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(transaction_time"
        in get_executed_plan(pruned_df)
    )
    days = {
        str(day) for (day,) in pruned_df.selectExpr("date(transaction_time)").collect()
    }
    assert days - {"2020-01-01"} == {"2023-05-01", "2023-05-02"}


def test_reads_only_intervals_overlapping_changed_days(spark, tmp_path):
    def may_date(day):
        return datetime(2023, 5, day)

    overlapping = [
        (may_date(1), may_date(20)),
        (may_date(9), may_date(10)),
        (may_date(10), may_date(10)),
    ]
    intervals = [*overlapping, (may_date(2), may_date(9)), (may_date(11), may_date(12))]
    frame(spark, intervals, "first timestamp_ntz, last timestamp_ntz").write.parquet(
        f"{tmp_path}/s"
    )
    batch_df = frame(
        spark, [(datetime(2020, 1, 1),), (may_date(10),)], "time timestamp_ntz"
    )
    condition = overlaps_days_of(batch_df, F.col("time"), "first", "last")
    pruned_df = spark.read.parquet(f"{tmp_path}/s").where(condition)
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(last" in get_executed_plan(
        pruned_df
    )
    assert_rows_equal(pruned_df, overlapping)


def test_filtering_parsed_lines_evaluates_split_once(source):
    plan = get_executed_plan(
        get_invalid_lines(parse_lines(source.delivered_lines(SALES), SALES))
    )
    assert plan.count("split(") == 1


def test_null_audit_filter_is_pushed_down(source):
    plan = get_executed_plan(all_jobs()["audit_not_null"](source.spark, source.path))
    assert "PushedFilters: [Or(IsNull(store_id),IsNull(product_id))]" in plan


@pytest.mark.parametrize(
    "name", ["top_products_by_region_month", "sample_sales_by_store"]
)
def test_window_group_limit_applies_before_shuffle(spark, dirty_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(all_jobs()[name](spark, dirty_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_foreign_keys",
        "country_category_cube",
        "product_affinity",
        "sales_by_subcategory_as_of",
        "unused_dimension_members",
    ],
)
def test_large_inputs_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, dirty_dir, as_if_large, name
):
    plan = get_executed_plan(all_jobs()[name](spark, dirty_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)
