"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges
converges in about log n steps. Each step is an aggregation and a join, so a node's neighbours are
never collected in one place. Intermediate results are materialized to the shared scratch directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join
from tillhouse.runtime.scratch import materialize, materialize_if_large


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, its component's smallest node.

    Roots and nodes that have only self-loops are omitted.
    """
    edge_list = edge_list.toDF("one", "other").where("one != other")
    edges = materialize(
        edge_list.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize_if_large(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_down) AND count(*) > 1 AS more")
    )
    return node_flags.where("more").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = skew_join(edges, min_neighbours, ["low"])
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
