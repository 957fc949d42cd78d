"""Customer segmentation by purchase frequency, total spend and mean quantity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.learning.storage import load_model, save_model
from tillhouse.model.retail import SALES
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse

MEASURES = ("purchase_days", "total_amount", "mean_quantity")

# A log feature with a standard deviation below this is constant up to rounding error.
_MIN_DEVIATION = 1e-12


def compute_customer_features(sales: DataFrame) -> DataFrame:
    """Compute each customer's purchase days, total spend and mean quantity, excluding returns."""
    return (
        sales.where("customer_id IS NOT NULL AND transaction_time IS NOT NULL")
        .where("quantity > 0 AND amount > 0")
        .groupBy("customer_id")
        .agg(
            F.count_distinct(F.to_date("transaction_time")).alias("purchase_days"),
            money_sum("amount").alias("total_amount"),
            F.avg("quantity").alias("mean_quantity"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means centres over standardised log features, with the scaling parameters."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, num_segments: int = 6, seed: int = 1
    ) -> SegmentModel:
        log_features = [F.log(name) for name in MEASURES]
        means, stddevs = features.agg(
            F.array(*map(F.avg, log_features)),
            F.array(*map(F.stddev_pop, log_features)),
        ).first()
        means = [mean or 0.0 for mean in means]
        scales = [
            1 / stddev if (stddev or 0) > _MIN_DEVIATION else 0.0 for stddev in stddevs
        ]
        if not any(scales):
            return cls(means, scales, [[0.0] * len(MEASURES)])
        vectors = features.select(
            array_to_vector(F.array(*_standardise_features(means, scales))).alias(
                "features"
            )
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(vectors)
        return cls(
            means, scales, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest centre. Higher segments buy more often."""
        scaled_cols = [f"_axis_{index}" for index in range(len(MEASURES))]
        distances = [
            " + ".join(
                f"pow({column} - ({value!r}D), 2)"
                for column, value in zip(scaled_cols, centre)
            )
            for centre in self.centres
        ]
        nearest = F.expr("int(array_position(_distances, array_min(_distances))) - 1")
        return (
            features.withColumns(
                dict(zip(scaled_cols, _standardise_features(self.means, self.scales)))
            )
            .withColumn("_distances", F.array(*map(F.expr, distances)))
            .select(*features.columns, nearest.alias("segment"))
        )


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.log(name) - mean) * scale
        for name, mean, scale in zip(MEASURES, means, scales)
    ]


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit six customer segments, save the model for later scoring, and assign every buyer."""
    features = materialize(
        compute_customer_features(SourceFolder(spark, source_dir).table(SALES))
    )
    model_table = Warehouse.fresh(spark).models.table("customer_segments")
    save_model(model_table, SegmentModel.fit(features))
    return load_model(model_table, SegmentModel).assign(features)
