"""PageRank on the product co-purchase graph, with edges weighted by shared basket count."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.mining.baskets import build_basket_items
from tillhouse.model.retail import SALES
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.overlap import LARGE_GROUP
from tillhouse.operators.skew import expanding_join, lookup_join, skew_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.sizing import (
    estimate_fan_out_task_count,
    fits_lookup_budget,
    is_cheap_to_shuffle,
    estimate_task_count,
)
from tillhouse.sources.folder import SourceFolder

DAMPING = 0.85
ITERATIONS = 20

# Salt each product's links into shards of about this size so best sellers do not become hot keys.
LINKS_PER_SHARD = 50_000

_ITERATIONS_PER_CHECKPOINT = 5

# Used for task sizing: tasks stream the links and keep only their destinations in memory.
_LINKS_PER_HELD_ROW = 4


def compute_copurchase_pagerank(
    items: DataFrame, iterations: int = ITERATIONS, large_basket: int = LARGE_GROUP
) -> DataFrame:
    """Compute ``neighbour_count`` and PageRank ``score`` for each co-purchased product.

    Baskets are expanded into weighted links. A basket with more than ``large_basket`` products
    would produce too many, so it is modelled as a hub: each product receives the sum of all the
    basket's contributions minus its own. Both representations give the same scores.
    """
    basket_weights = items.groupBy("group").agg((F.count("*") - 1).alias("weight"))
    oversized = materialize(basket_weights.where(basket_weights.weight >= large_basket))
    hubs = (
        None
        if oversized.isEmpty()
        else materialize(skew_join(items, oversized, ["group"], "inner"))
    )
    links = _build_links(skew_join(items, oversized, ["group"], "left_anti"))

    products = materialize(_compute_product_stats(links, hubs))
    uniform_score = 1 / max(products.count(), 1)
    # Broadcast scores if they fit in memory and links are costly to shuffle; else shuffle join.
    use_broadcast = not is_cheap_to_shuffle(links) and fits_lookup_budget(
        products.select("member", "total_weight")
    )
    partitioned = (
        _partition_by_destination(links, products)
        if use_broadcast
        else _build_transitions(links, products)
    )
    transitions = partitioned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Populate the cache so Spark knows its partitioning and never reshuffles the links.
        transitions.count()
        scores = products.select(
            "member", "shards", F.lit(uniform_score).alias("score")
        )
        for iteration in range(1, iterations + 1):
            if use_broadcast:
                contribs = _gather_over_links(scores, products, transitions)
            else:
                contribs = _propagate_over_links(scores, transitions)
            if hubs is not None:
                contribs = contribs.unionByName(
                    _propagate_through_hubs(scores, products, hubs)
                )
            scores = contribs.groupBy("member", "shards").agg(
                ((1 - DAMPING) * uniform_score + DAMPING * F.sum("flow")).alias("score")
            )
            checkpoint_due = (
                iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations
            )
            if use_broadcast or hubs is not None or checkpoint_due:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    return products.join(scores, "member").selectExpr(
        "member AS product_id", "neighbour_count", "score"
    )


def _build_links(items: DataFrame) -> DataFrame:
    """Build ``member``-``neighbour`` links in both directions, weighted by shared basket count."""
    pairs = expanding_join(
        items, items.withColumnRenamed("member", "neighbour"), ["group"]
    )
    grouped_pairs = pairs.where("member < neighbour").groupBy("member", "neighbour")
    forward_links = materialize(grouped_pairs.agg(F.count("*").alias("weight")))
    return forward_links.union(forward_links.select("neighbour", "member", "weight"))


def _compute_product_stats(links: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Compute each linked product's ``total_weight``, ``neighbour_count`` and ``shards`` count."""
    partials = links.selectExpr("member", "weight", "1L AS links", "1L AS neighbours")
    if hubs is not None:
        partials = partials.unionByName(
            hubs.select("member", "weight"), allowMissingColumns=True
        )
        partials = partials.unionByName(
            _count_hub_neighbours(links, hubs), allowMissingColumns=True
        )
    return partials.groupBy("member").agg(
        F.sum("weight").alias("total_weight"),
        F.sum("neighbours").alias("neighbour_count"),
        (F.count("links") / LINKS_PER_SHARD + 1).cast("int").alias("shards"),
    )


def _count_hub_neighbours(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return signed partial counts that sum to each product's number of hub-only ``neighbours``.

    The count starts from the size of the product's largest hub. Extra neighbours from its other
    hubs come from the union of their bitmaps, computed once per signature (``kind``), a 128-bit
    hash of the product's set of hubs. Neighbours already counted by a link are then subtracted.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2))
    signatures = materialize(
        hubs.groupBy("member")
        .agg(
            F.struct(*hashes).alias("kind"),
            F.max(F.struct("weight", "group")).alias("hub"),
        )
        .selectExpr(
            "member", "kind", "hub.group AS largest", "hub.weight AS neighbours"
        )
    )
    # Assign adjacent bits to products in the same hub so its bitmap spans few words.
    bit_positions = materialize(
        number_rows(signatures, "place", ["largest", "member"], start=0).selectExpr(
            "member", "place DIV 64 AS word", "shiftleft(1L, int(place % 64)) AS bit"
        )
    )
    bitmaps = materialize(
        skew_join(hubs, bit_positions, ["member"], "inner")
        .groupBy("group", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    representatives = signatures.groupBy("kind", "largest").agg(
        F.min("member").alias("member")
    )
    other_hubs = skew_join(hubs, representatives, ["member"], "inner").where(
        "group != largest"
    )
    other_bitmaps = (
        skew_join(
            bitmaps, other_hubs.select("group", "kind", "largest"), ["group"], "inner"
        )
        .groupBy("kind", "largest", "word")
        .agg(F.bit_or("bits").alias("elsewhere"))
    )

    def join_largest_hub(
        words: DataFrame, keys_like: DataFrame | None = None
    ) -> DataFrame:
        return skew_join(
            words, largest_bitmaps, ["largest", "word"], keys_like=keys_like
        ).fillna(0)

    largest_bitmaps = bitmaps.toDF("largest", "word", "in_largest")
    extra_counts = (
        join_largest_hub(
            other_bitmaps, keys_like=signatures.join(bit_positions, "member")
        )
        .groupBy("kind")
        .agg(F.expr("sum(bit_count(elsewhere & ~in_largest)) AS added"))
    )
    linked = skew_join(links, signatures, ["member"], "inner")
    neighbour_positions = bit_positions.withColumnRenamed("member", "neighbour")
    linked = materialize(
        skew_join(linked, neighbour_positions, ["neighbour"], "inner", keys_like=links)
        .groupBy("member", "kind", "largest", "word")
        .agg(F.bit_or("bit").alias("linked"))
    )
    overlap = join_largest_hub(
        skew_join(linked, other_bitmaps, ["kind", "largest", "word"]), linked
    )
    return (
        skew_join(signatures, extra_counts, ["kind"])
        .selectExpr("member", "neighbours + coalesce(added, 0) AS neighbours")
        .union(
            overlap.selectExpr(
                "member", "-bit_count(linked & (in_largest | elsewhere))"
            )
        )
    )


def _build_transitions(links: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each link's transition probability (``share``), partitioned by the join keys."""
    destinations = products.selectExpr(
        "member AS neighbour", "shards AS neighbour_shards"
    )
    outgoing_links = skew_join(links, products, ["member"], "inner")
    return (
        skew_join(outgoing_links, destinations, ["neighbour"], "inner", keys_like=links)
        .selectExpr(
            "member",
            "pmod(hash(neighbour), shards) AS shard",
            "neighbour",
            "neighbour_shards",
            "weight / total_weight AS share",
        )
        .repartition(estimate_fan_out_task_count(links), "member", "shard")
    )


def _propagate_over_links(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    replicated = scores.selectExpr(
        "member", "explode(sequence(0, shards - 1)) AS shard", "score"
    )
    return transitions.join(
        replicated.hint("shuffle_hash"), ["member", "shard"]
    ).selectExpr(
        "neighbour AS member", "neighbour_shards AS shards", "score * share AS flow"
    )


def _partition_by_destination(links: DataFrame, products: DataFrame) -> DataFrame:
    """Repartition links by ``member`` and shard so each task can sum contributions locally."""
    sharded = lookup_join(
        links, products.select("member", "shards"), ["member"], "inner"
    )
    num_partitions = estimate_task_count(
        links.sparkSession, links.count() // _LINKS_PER_HELD_ROW
    )
    return sharded.repartition(
        num_partitions, "member", F.expr("pmod(hash(neighbour), shards)")
    )


def _gather_over_links(
    scores: DataFrame, products: DataFrame, links: DataFrame
) -> DataFrame:
    unit_scores = _score_per_unit_weight(scores, products).selectExpr(
        "member AS neighbour", "sent"
    )
    scored_links = links.join(F.broadcast(unit_scores), "neighbour")
    return scored_links.selectExpr("member", "shards", "sent * weight AS flow")


def _score_per_unit_weight(scores: DataFrame, products: DataFrame) -> DataFrame:
    return scores.join(products.drop("shards"), "member").selectExpr(
        "member", "shards", "score / total_weight AS sent"
    )


def _propagate_through_hubs(
    scores: DataFrame, products: DataFrame, hubs: DataFrame
) -> DataFrame:
    contribs = skew_join(
        hubs, _score_per_unit_weight(scores, products), ["member"], "inner"
    )
    hub_totals = contribs.groupBy("group").agg(F.sum("sent").alias("collected"))
    return skew_join(
        contribs, hub_totals, ["group"], "inner", keys_like=hubs
    ).selectExpr("member", "shards", "collected - sent AS flow")


def rank_products_by_copurchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score products by co-purchase centrality to identify the assortment's anchor products."""
    return compute_copurchase_pagerank(
        build_basket_items(SourceFolder(spark, source_dir).table(SALES))
    )
