"""Tests that distributed operators match naive implementations and spread work across tasks."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import support
from tests.support import assert_rows_equal, frame, get_executed_plan, collect_sorted
from tillhouse.operators.numbering import number_rows, with_running_totals
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(ids=st.lists(st.integers(-(2**63), 2**63 - 1), unique=True, max_size=40))
def test_number_rows_follows_id_order(spark, as_if_large, ids):
    df = frame(spark, [(id,) for id in ids], "id bigint")
    expected = [(10 + 5 * index, id) for index, id in enumerate(sorted(ids))]
    assert_rows_equal(number_rows(df, "key", ["id"], start=10, step=5), expected)


def test_number_rows_balances_partitions_with_skewed_ids(spark, as_if_large):
    ids_df = materialize(
        spark.range(6000).selectExpr("if(id < 5000, id, id * 1000000000) AS id")
    )
    numbered_df = number_rows(ids_df, "key", ["id"])
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    assert (
        largest_partition_share(numbered_df) < 2 / spark.sparkContext.defaultParallelism
    )
    assert collect_sorted(numbered_df) == [
        (key, id) for key, (id,) in enumerate(collect_sorted(ids_df), start=1)
    ]


def test_running_totals_with_composite_sort_key(spark, any_size):
    rows = [(None, 0, 4)] + [
        (id // 150, id, None if id % 7 == 0 else id - 50) for id in range(200)
    ]
    df = frame(spark, rows, "major bigint, minor bigint, value bigint")
    totals = accumulate(row[2] or 0 for row in rows)
    result_df = with_running_totals(df, ["major", "minor"], {"total": F.col("value")})
    assert_rows_equal(result_df, [(*row, total) for row, total in zip(rows, totals)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    left_df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    right_df = spark.range(0, 600, 7).selectExpr("int(id) AS key", "id * 2 AS value")
    joined_df = skew_join(left_df, right_df, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_skew_join_distributes_duplicate_rows_of_hot_key(spark, as_if_large, hot_key):
    df = spark.range(4000, numPartitions=8).selectExpr(
        f"if(id % 4 > 0, {hot_key}, id) AS key"
    )
    with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(
            df, spark.range(4000).selectExpr("id AS key", "id"), ["key"]
        )
        assert largest_partition_share(joined_df) < 0.4


def test_skew_join_distributes_hot_key_from_single_partition(spark, as_if_large):
    df = spark.range(4000, numPartitions=1).selectExpr(
        "id", "if(id % 4 > 0, 7, id) AS key"
    )
    with support.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(
            df, spark.range(4000).selectExpr("id AS key", "id AS x"), ["key"]
        )
        assert largest_partition_share(joined_df) < 0.4


def test_skew_join_broadcasts_small_side_without_salting(spark):
    plan = get_executed_plan(skew_join(spark.range(10**9), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_exact_quantiles_with_skewed_group_sizes(spark, any_size):
    rng = random.Random(3)
    sizes = (1, 2, 9, 10, 300, 401)
    groups = {size: sorted(rng.randrange(40) for _ in range(size)) for size in sizes}
    fractions = [Fraction(1, 5), Fraction(1, 2), Fraction(1)]
    rows = [(size, value) for size, values in groups.items() for value in values]
    expected = [
        (size, values[math.ceil(fraction * size) - 1], index, size)
        for size, values in groups.items()
        for index, fraction in enumerate(fractions)
    ]
    df = frame(spark, rows, "g bigint, v bigint")
    assert_rows_equal(exact_quantiles(df, "g", "v", fractions), expected)
