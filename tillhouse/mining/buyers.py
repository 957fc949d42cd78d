"""Product similarity based on shared buyers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.model.retail import SALES
from tillhouse.operators.overlap import LARGE_GROUP, OverlapSearch
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder

# Two products rarely share this many of their less active buyers by chance.
MIN_COOCCURRENCES = 4


def find_similar_products(
    sales: DataFrame,
    min_similarity: Fraction = Fraction(1, 5),
    min_buyers: int = 10,
    very_active: int = LARGE_GROUP,
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    The search is exact. Candidate pairs come from each product's least active buyers. Other buyers,
    especially those with more than ``very_active`` products, are only used to verify candidates.
    """
    purchases = (
        sales.selectExpr("product_id AS member", "customer_id AS group")
        .dropna()
        .distinct()
    )
    numer = min_similarity.numerator
    denom = min_similarity.numerator + min_similarity.denominator

    def min_overlap(size_a: Column, size_b: Column) -> Column:
        # shared / (size_a + size_b - shared) >= t is equivalent to shared >= sizes * t / (1 + t).
        return (size_a + size_b) * numer / denom

    purchases = materialize(purchases)
    search = OverlapSearch.prepare(
        purchases, min_overlap, min_buyers, MIN_COOCCURRENCES, very_active
    )
    return search.pairs().selectExpr(
        "least(a, b) AS product_a",
        "greatest(a, b) AS product_b",
        "shared AS shared_buyers",
        "shared / (size_a + size_b - shared) AS similarity",
    )


def similar_products_by_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs with at least ten buyers each and Jaccard similarity of 0.2 or more."""
    return find_similar_products(SourceFolder(spark, source_dir).table(SALES))
