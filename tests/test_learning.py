"""Check that models beat simple baselines on held-out data and have no target leakage."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.samples import make_sale
from tests.support import assert_rows_equal, connect_duckdb, frame, collect_sorted
from tillhouse.functions.calendar import is_before
from tillhouse.learning import classify, forecast, lapse, recommend, segments
from tillhouse.learning.storage import load_model, save_model
from tillhouse.model.retail import PRODUCT, SALES


@pytest.fixture
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


def test_forecast_beats_previous_month_baseline(spark, sample_dir):
    result_df = forecast.forecast_product_demand(spark, sample_dir)
    sql = """SELECT product_id,
                 sum(if(strftime(transaction_time, '%Y-%m') = '2023-11', quantity, 0)),
                 sum(if(strftime(transaction_time, '%Y-%m') = '2023-12', quantity, 0))
             FROM retail_sales WHERE product_id IS NOT NULL AND quantity > 0
             GROUP BY 1 HAVING min(transaction_time) < DATE '2023-12-01'"""
    assert_rows_equal(
        result_df.drop("forecast_quantity"),
        connect_duckdb(sample_dir).execute(sql).fetchall(),
    )
    _, previous, actual, predicted = np.array(result_df.collect()).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).sum() <= 0.9 * np.abs(previous - actual).sum()


def test_forecast_ignores_future_sales(dirty):
    def predict(df):
        return forecast.forecast_demand(df, month).select(
            "product_id", "forecast_quantity"
        )

    sales_df = dirty.table(SALES)
    month = forecast.FORECAST_MONTH
    history_df = sales_df.where(is_before("transaction_time", month))
    assert_rows_equal(predict(sales_df), predict(history_df).collect())


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    customers_pdf = segments.segment_customers(spark, sample_dir).toPandas()
    features = np.log(customers_pdf[list(segments.MEASURES)].astype(float))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == customers_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[customers_pdf.index, customers_pdf.segment].sum()
        <= (features**2).sum().sum() / 3
    )


def test_customer_features_count_only_valid_purchases(spark):
    morning, evening, next_day = (
        datetime(2023, 1, *day_hour) for day_hour in [(1, 0), (1, 23), (2, 0)]
    )
    valid_sales = [
        (morning, 1, "2.50"),
        (morning, 1, "2.50"),
        (evening, 2, "1"),
        (next_day, 6, "4"),
    ]
    invalid_sales = [
        (None, 1, "9"),
        (morning, 0, "9"),
        (morning, 1, "0"),
        (morning, 1, None),
    ]
    rows = [
        make_sale(1, 1, 1, customer, *sale)
        for sale in valid_sales + invalid_sales
        for customer in (7, None)
    ]
    features_df = segments.compute_customer_features(frame(spark, rows, SALES.schema))
    assert_rows_equal(
        features_df.select("customer_id", *segments.MEASURES), [(7, 2, 10, 2.5)]
    )


def test_segment_model_round_trips_through_storage(warehouse, dirty):
    features_df = segments.compute_customer_features(dirty.table(SALES))
    model = segments.SegmentModel.fit(features_df)
    save_model(warehouse.models.table("segments"), model)
    assert (
        load_model(warehouse.models.table("segments"), segments.SegmentModel) == model
    )


def test_customers_with_identical_features_share_a_segment(spark):
    rows = [
        make_sale(id, customer=id, time=datetime(2023, 1, 1), amount="3.30")
        for id in range(7)
    ]
    features_df = segments.compute_customer_features(frame(spark, rows, SALES.schema))
    assignments_df = segments.SegmentModel.fit(features_df).assign(features_df)
    assert {row.segment for row in assignments_df.collect()} == {0}


def test_lapse_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    result_df = lapse.predict_customer_lapse(spark, sample_dir)
    sql = """SELECT customer_id,
                 DATE '2023-10-01' - max(day) FILTER (day < '2023-10-01') AS recency,
                 NOT bool_or(day BETWEEN '2023-10-01' AND '2023-12-31')
             FROM (SELECT customer_id, transaction_time::DATE AS day FROM retail_sales)
             WHERE customer_id IS NOT NULL GROUP BY 1 HAVING recency IS NOT NULL"""
    assert_rows_equal(
        result_df.drop("lapse_probability"),
        connect_duckdb(sample_dir).execute(sql).fetchall(),
    )
    scored_pdf = result_df.toPandas()
    num_lapsed = scored_pdf.lapsed.sum()
    num_retained = (~scored_pdf.lapsed).sum()
    rank_sum = scored_pdf.lapse_probability.rank()[scored_pdf.lapsed].sum()
    assert (rank_sum - num_lapsed * (num_lapsed + 1) / 2) / (
        num_lapsed * num_retained
    ) >= 0.78
    assert scored_pdf.lapse_probability.mean() == pytest.approx(
        scored_pdf.lapsed.mean(), abs=0.1
    )


def test_lapse_model_ignores_future_sales(dirty):
    def fit_and_score(df):
        model = lapse.LapseModel.fit(df, lapse.CUTOFF)
        scored_df = model.score(lapse.build_features_at_cutoff(df, lapse.CUTOFF))
        return dict(scored_df.select("customer_id", "lapse_probability").collect())

    visit_days_df = lapse.get_visit_days(dirty.table(SALES))
    assert fit_and_score(visit_days_df) == pytest.approx(
        fit_and_score(visit_days_df.where(F.col("day") < F.lit(lapse.CUTOFF)))
    )


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.25), ("sf0.1", 0.65)])
def test_subcategory_classifier_meets_accuracy_threshold(
    spark, data_dir, scale, accuracy
):
    products_pdf = classify.classify_product_subcategory(
        spark, str(data_dir / scale)
    ).toPandas()
    labelled_pdf = products_pdf[products_pdf.labelled]
    assert products_pdf.id.is_unique
    assert products_pdf.suggested_subcategory_id.isin(labelled_pdf.subcategory_id).all()
    assert (
        labelled_pdf.suggested_subcategory_id == labelled_pdf.subcategory_id
    ).mean() >= accuracy


def collect_suggestions(spark, products):
    subcategories_df = spark.range(1, 4)
    result_df = classify.suggest_subcategories(
        frame(spark, products, PRODUCT.schema), subcategories_df
    )
    return {row.id: row.suggested_subcategory_id for row in result_df.collect()}


def test_product_label_does_not_leak_into_its_own_suggestion(spark):
    saws = [(id, 1, f"brand{id} saw") for id in range(20)]
    ropes = [(id, 2, f"brand{id} rope") for id in range(20, 30)]
    suggestions = collect_suggestions(
        spark, [*saws, *ropes, (30, 3, " Odd ROPE "), (31, 9, None)]
    )
    assert (suggestions[30], suggestions[31]) == (2, 1)


def test_suggests_subcategories_when_all_descriptions_are_null(spark):
    assert set(
        collect_suggestions(spark, [(id, 1, None) for id in range(10)]).values()
    ) == {1}


def collect_recommendation_lists(recommendations_df):
    recommendations = defaultdict(list)
    for customer, rank, product in collect_sorted(recommendations_df):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations


def test_recommendations_meet_popularity_baseline_hit_rate_and_add_novelty(
    spark, sample_dir
):
    sql = """SELECT DISTINCT customer_id, product_id, transaction_time < '2023-10-01' AS earlier
             FROM retail_sales
             WHERE customer_id + product_id IS NOT NULL AND earlier IS NOT NULL AND quantity > 0"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_before_cutoff in (
        connect_duckdb(sample_dir).execute(sql).fetchall()
    ):
        (history if is_before_cutoff else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = collect_recommendation_lists(
        recommend.recommend_products(spark, sample_dir)
    )
    assert recommendations.keys() == history.keys()
    hits = baseline_hits = novel_count = 0
    for customer, purchased in history.items():
        recommended = set(recommendations[customer])
        baseline = set(
            [product for product in popularity_ranking if product not in purchased][:10]
        )
        assert (
            len(recommended - purchased)
            == len(recommendations[customer])
            == len(baseline)
        )
        hits += len(recommended & holdout[customer])
        baseline_hits += len(baseline & holdout[customer])
        novel_count += len(recommended - baseline)
    assert hits >= baseline_hits
    assert novel_count >= 1.9 * len(history)


def run_recommendations(spark, history, future_purchases=(), **options):
    purchases = [
        (id, product, datetime(2023, 1, 1)) for id in history for product in history[id]
    ]
    purchases += [
        (id, product, datetime(2023, 10, 1)) for id, product in future_purchases
    ]
    rows = [
        make_sale(1, product=product, customer=id, time=time)
        for id, product, time in purchases
    ]
    sales_df = frame(spark, rows, SALES.schema)
    return collect_recommendation_lists(
        recommend.recommendations(sales_df, recommend.CUTOFF, **options)
    )


def test_recommendation_list_is_short_only_when_candidates_are_exhausted(spark):
    history = {1: range(8), 2: range(7), 3: range(3), 4: range(2), 5: range(1)}
    recommendations = run_recommendations(spark, history, length=3, tastes=1)
    assert recommendations == {2: [7], 3: [3, 4, 5], 4: [2, 3, 4], 5: [1, 2, 3]}


def test_recommendations_reflect_niche_purchases_and_ignore_future_sales(spark):
    mainstream_history = {
        id: [product for product in range(8) if product != id % 8] for id in range(160)
    }
    niche_history = {
        id: [product for product in range(100, 108) if product != 100 + id % 8]
        for id in range(200, 280)
    }
    history = (
        mainstream_history | niche_history | {900: [1, 2, 3], 901: [101, 102, 103]}
    )
    recommendations = run_recommendations(spark, history, length=2, tastes=2)
    assert max(recommendations[900]) < 100 <= min(recommendations[901])
    future_purchases = [(id, product) for id in history for product in (107, 555)] + [
        (999, 1)
    ]
    assert (
        run_recommendations(spark, history, future_purchases, length=2, tastes=2)
        == recommendations
    )
