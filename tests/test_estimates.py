"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter
from decimal import Decimal

import pytest

from tests.samples import make_sale
from tests.support import connect_duckdb, frame, collect_sorted
from tillhouse.equivalent_sql import with_shared_relations
from tillhouse.model.retail import SALES
from tillhouse.reports import estimates
from tillhouse.sources.members import read_valid_rows


@pytest.fixture(params=["sample", "dirty"])
def source_dir(request, data_dir, dirty_dir):
    return str(data_dir / "sf0.1") if request.param == "sample" else dirty_dir


def run_duckdb_query(source_dir, sql):
    return connect_duckdb(source_dir).execute(with_shared_relations(sql)).fetchall()


def test_distinct_customers(spark, source_dir):
    exact = run_duckdb_query(
        source_dir,
        """SELECT store_id, strftime(transaction_time, '%Y-%m') AS month,
               count(*), count(DISTINCT customer_id)
           FROM retail_sales
           WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_time IS NOT NULL
           GROUP BY CUBE (store_id, month)""",
    )
    exact = {row[:2]: row[2:] for row in exact}
    levels = {(1, 1): "store_month", (1, 0): "store", (0, 1): "month", (0, 0): "all"}
    rows = estimates.approx_distinct_customers(spark, source_dir).collect()
    assert len(rows) == len(exact)
    for level, store, month, sales, estimate in rows:
        exact_sales, exact_customers = exact[store, month]
        assert (level, sales) == (
            levels[store is not None, month is not None],
            exact_sales,
        )
        assert abs(estimate - exact_customers) <= max(2, 0.05 * exact_customers)


def test_amount_percentiles(spark, source_dir):
    sql = """SELECT store_id, list(amount ORDER BY amount) FROM retail_sales
             WHERE store_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1"""
    amounts_by_store = dict(run_duckdb_query(source_dir, sql))
    rows = estimates.approx_amount_percentiles(spark, source_dir).collect()
    assert len(rows) == len(amounts_by_store)
    for store, count, *percentiles in rows:
        amounts = amounts_by_store[store]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            assert (
                estimate
                in amounts[min_rank - 1 : math.ceil((quantile + 0.002) * count) + 1]
            )


def test_percentiles_of_amounts_exceeding_double_precision(spark):
    amounts = ["1.00", "123456789012345678.91", "999999999999999999.99"]
    sales_df = frame(
        spark, [make_sale(1, amount=amount) for amount in amounts], SALES.schema
    )
    median, maximum = map(Decimal, amounts[1:])
    assert collect_sorted(estimates.estimate_amount_percentiles(sales_df)) == [
        (100, 3, median, maximum, maximum)
    ]


def test_outlier_amount_does_not_affect_other_stores(spark):
    baseline_df = spark.range(20_000).selectExpr(
        "1L AS store_id", "CAST(id AS decimal(20, 2)) AS amount"
    )
    outlier_df = frame(
        spark, [(2, Decimal(10**17))], "store_id bigint, amount decimal(20, 2)"
    )
    result_df = estimates.estimate_amount_percentiles(
        baseline_df.coalesce(1).union(outlier_df)
    )
    assert collect_sorted(result_df)[:1] == collect_sorted(
        estimates.estimate_amount_percentiles(baseline_df.coalesce(1))
    )


def test_heavy_hitters(spark, source_dir):
    columns = ("store_id", "product_id", "customer_id")
    sales = run_duckdb_query(
        source_dir, f"SELECT {', '.join(columns)} FROM retail_sales"
    )
    exact = Counter(
        pair for row in sales for pair in zip(columns, row) if pair[1] is not None
    )
    rows = estimates.approx_heavy_hitters(spark, source_dir).collect()
    assert {row[:2] for row in rows} >= {
        key for key, n in exact.items() if n >= 0.005 * len(sales)
    }
    for column, member, estimate, total in rows:
        assert total == len(sales)
        assert exact[column, member] >= 0.004 * total
        assert abs(estimate - exact[column, member]) <= 0.001 * total


def test_stratified_sample_is_uniform_and_weighted(spark, source_dir):
    sql = """SELECT id, store_id, row_number() OVER (PARTITION BY store_id ORDER BY id)
             FROM known_sales WHERE store_id IS NOT NULL"""
    population = run_duckdb_query(source_dir, sql)
    ranks = {row[0]: row[2] for row in population}
    sizes = Counter(row[1] for row in population)
    sample = estimates.sample_sales_by_store(spark, source_dir).collect()
    assert len({row.id for row in sample}) == len(sample)
    expected_sizes = {store: min(size, 50) for store, size in sizes.items()}
    assert Counter(row.store_id for row in sample) == expected_sizes
    assert sum(row.weight for row in sample) == pytest.approx(len(population))
    mean_rank = sum(
        (ranks[row.id] - 0.5) / sizes[row.store_id] for row in sample
    ) / len(sample)
    assert abs(mean_rank - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_row_order(dirty):
    sales_df = read_valid_rows(dirty, SALES)
    sample = collect_sorted(estimates.sample_per_store(sales_df))
    assert collect_sorted(estimates.sample_per_store(sales_df.repartition(5))) == sample
    assert collect_sorted(estimates.sample_per_store(sales_df, seed=1)) != sample
