"""Predict customer lapse (churn), defined as no purchases in the next quarter."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning.storage import load_model, save_model
from tillhouse.model.retail import SALES
from tillhouse.operators.frames import drop_null_rows
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse

CUTOFF = date(2023, 10, 1)
HORIZON_MONTHS = 3

FEATURES = (
    "ln(recency_days)",
    "recency_days / 365",
    "ln(tenure_days)",
    "ln(visits)",
    "ln(1 + visits_in_90_days)",
    "ln(1 + visits_in_365_days)",
    # Expected number of visits since the last one, at the customer's historical visit rate.
    "ln(1 + recency_days * visits / (tenure_days - recency_days + 30))",
)


def get_visit_days(sales: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``day`` pairs in the sales."""
    valid_sales = drop_null_rows(sales, "customer_id", "transaction_time")
    return valid_sales.select(
        "customer_id", F.to_date("transaction_time").alias("day")
    ).distinct()


def build_features_at_cutoff(
    visit_days: DataFrame, cutoff: date, months_earlier: int = 0
) -> DataFrame:
    """Build each customer's point-in-time features and ``lapsed`` label for the next horizon."""
    as_of_date = F.add_months(F.lit(cutoff), -months_earlier)
    age = F.date_diff(as_of_date, "day")
    past_age = F.when(age > 0, age)
    is_in_horizon = (age <= 0) & (
        F.col("day") < F.add_months(as_of_date, HORIZON_MONTHS)
    )
    features = visit_days.groupBy("customer_id").agg(
        F.min(past_age).alias("recency_days"),
        F.max(past_age).alias("tenure_days"),
        F.count(past_age).alias("visits"),
        F.count_if(past_age <= 90).alias("visits_in_90_days"),
        F.count_if(past_age <= 365).alias("visits_in_365_days"),
        (~F.bool_or(is_in_horizon)).alias("lapsed"),
    )
    return features.where("visits > 0")


@dataclass(frozen=True)
class LapseModel:
    """A logistic regression with one weight for each of ``FEATURES``."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, visit_days: DataFrame, cutoff: date) -> LapseModel:
        """Train on the last full horizon before ``cutoff`` to avoid leakage from later sales."""
        past_visits = visit_days.where(F.col("day") < F.lit(cutoff))
        examples = materialize(
            build_features_at_cutoff(past_visits, cutoff, months_earlier=HORIZON_MONTHS)
        )
        total, num_lapsed = examples.agg(F.count("*"), F.count_if("lapsed")).first()
        if num_lapsed in (0, total):
            return cls(
                math.log((num_lapsed + 1) / (total - num_lapsed + 1)),
                [0.0] * len(FEATURES),
            )
        training_data = examples.select(
            array_to_vector(F.array(*map(F.expr, FEATURES))).alias("features"),
            F.col("lapsed").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
            training_data
        )
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``lapse_probability`` to the output of :func:`build_features_at_cutoff`."""
        terms = (
            F.expr(feature) * weight for feature, weight in zip(FEATURES, self.weights)
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return features.withColumn("lapse_probability", 1 / (1 + F.exp(-log_odds)))


def predict_customer_lapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save a lapse model, and return predictions with actual outcomes for Q4 2023."""
    visit_days = materialize(
        get_visit_days(SourceFolder(spark, source_dir).table(SALES))
    )
    model_table = Warehouse.fresh(spark).models.table("customer_lapse")
    save_model(model_table, LapseModel.fit(visit_days, CUTOFF))
    scored = load_model(model_table, LapseModel).score(
        build_features_at_cutoff(visit_days, CUTOFF)
    )
    return scored.select("customer_id", "recency_days", "lapsed", "lapse_probability")
