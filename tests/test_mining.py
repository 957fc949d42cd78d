"""Compare pair, itemset and cluster mining with brute force, including large-group code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from tests.samples import make_sale
from tests.support import assert_rows_equal, frame, collect_sorted
from tillhouse.mining.baskets import compute_product_affinities, find_frequent_itemsets
from tillhouse.mining.buyers import find_similar_products
from tillhouse.mining.centrality import compute_copurchase_pagerank
from tillhouse.mining.identities import match_duplicate_customers
from tillhouse.model.retail import CUSTOMER, SALES
from tillhouse.operators.components import connected_components
from tillhouse.operators.overlap import OverlapSearch
from tillhouse.operators.similar_text import find_similar_pairs
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.members import read_valid_rows

LARGE = 6


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    sizes = [rng.choice([1, 2, 3, 5, LARGE, LARGE + 1]) for _ in range(60)]
    small_baskets = [sorted(rng.sample(range(-2, 14), size)) for size in sizes]
    return (
        small_baskets
        + [sorted(rng.sample(range(30), size)) for size in (12, 15, 20, 25, 30)]
        + [[99]]
    )


@pytest.fixture(scope="module")
def items(spark, baskets):
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    return materialize(frame(spark, rows, "`group` bigint, member bigint"))


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


def test_product_affinities_match_brute_force(baskets, items):
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (
            a,
            b,
            n,
            n / item_counts[a,],
            n / item_counts[b,],
            n * len(baskets) / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= 3
    ]
    assert_rows_equal(
        compute_product_affinities(items, min_baskets=3, large_basket=LARGE), expected
    )


def test_frequent_itemsets_match_brute_force(baskets, items):
    expected = [
        (",".join(map(str, products)), size, n)
        for size in (2, 3, 4)
        for products, n in count_itemsets(baskets, size).items()
        if n >= 4
    ]
    assert_rows_equal(
        find_frequent_itemsets(items, min_baskets=4, large_basket=LARGE), expected
    )


def test_product_affinities_avoid_pair_explosion_on_huge_basket(spark):
    huge_basket_df = spark.range(100_000).selectExpr("0L AS `group`", "id AS member")
    small_baskets_df = frame(
        spark,
        [(n, product) for n in range(1, 5) for product in (1, 2)],
        huge_basket_df.schema,
    )
    pairs_df = compute_product_affinities(
        materialize(huge_basket_df.union(small_baskets_df))
    )
    assert_rows_equal(
        pairs_df.select("product_a", "product_b", "basket_count"), [(1, 2, 5)]
    )


def test_similar_products_match_brute_force(spark, baskets):
    item_counts = count_itemsets(baskets, 1)
    expected = [
        (a, b, n, n / (item_counts[a,] + item_counts[b,] - n))
        for (a, b), n in count_itemsets(baskets, 2).items()
        if min(item_counts[a,], item_counts[b,]) >= 3
        and 6 * n >= item_counts[a,] + item_counts[b,]
    ]
    rows = [
        make_sale(1, product=id, customer=n)
        for n, basket in enumerate(baskets)
        for id in basket
    ]
    result_df = find_similar_products(
        frame(spark, rows * 2, SALES.schema), min_buyers=3, very_active=LARGE
    )
    assert_rows_equal(result_df, expected)


def test_pagerank_via_hubs_matches_pagerank_over_pairwise_edges(baskets, items):
    weights = defaultdict(Counter)
    for basket in baskets:
        for src, dst in permutations(basket, 2):
            weights[src][dst] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(3):
        scores = {
            product: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[neighbour] * weight / weights[neighbour].total()
                for neighbour, weight in edges.items()
            )
            for product, edges in weights.items()
        }
    expected = [
        (product, len(weights[product]), score) for product, score in scores.items()
    ]
    assert_rows_equal(
        compute_copurchase_pagerank(items, iterations=3, large_basket=LARGE), expected
    )


def test_pagerank_does_not_expand_huge_basket_per_product(spark):
    huge_basket_df = spark.range(50_000).selectExpr("-1L AS `group`", "id AS member")
    large_baskets_df = spark.range(50_000).selectExpr(
        "id DIV 10 AS `group`", "id AS member"
    )
    ranks_df = compute_copurchase_pagerank(
        materialize(huge_basket_df.union(large_baskets_df)),
        iterations=1,
        large_basket=LARGE,
    )
    distinct_scores_df = ranks_df.selectExpr(
        "neighbour_count", "bigint(score * 1e9 + 0.5)"
    ).distinct()
    assert_rows_equal(distinct_scores_df, [(49_999, 20_000)])


def test_pagerank_does_not_materialize_pairs_for_overlapping_large_baskets(
    spark, monkeypatch
):
    rng = random.Random(3)
    materialized_row_counts = []
    baskets = [set(rng.sample(range(1500), 400)) for _ in range(30)]

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(
        "tillhouse.mining.centrality.materialize", materialize_and_count
    )
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    ranks_df = compute_copurchase_pagerank(
        frame(spark, rows, "`group` bigint, member bigint"), iterations=1
    )
    expected = [
        (
            product,
            len(set().union(*(basket for basket in baskets if product in basket))) - 1,
        )
        for product in set().union(*baskets)
    ]
    assert_rows_equal(ranks_df.drop("score"), expected)
    assert max(materialized_row_counts) <= len(rows)


def test_overlap_search_prunes_most_product_cooccurrences(spark, data_dir):
    sales_df = SourceFolder(spark, str(data_dir / "sf0.01")).table(SALES)
    purchases_df = (
        sales_df.selectExpr("product_id AS member", "customer_id AS group")
        .dropna()
        .distinct()
    )
    search = OverlapSearch.prepare(
        purchases_df, lambda a, b: (a + b) / 6, 10, min_meetings=4
    )
    total_cooccurrences = (
        purchases_df.groupBy("group")
        .count()
        .selectExpr("sum(count * (count - 1) / 2)")
        .first()
    )
    assert search.meetings().count() < total_cooccurrences[0] / 4


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (900, 900), (801, 800), (800, 801), (802, 801)]
    expected = [(node, 0) for node in range(1, 300)] + [(801, 800), (802, 800)]
    assert_rows_equal(
        connected_components(frame(spark, edges, "a bigint, b bigint")), expected
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("crowded_block", [1, 1000], ids=["by_signature", "directly"])
def test_similar_text_pairs_match_brute_force(spark, crowded_block):
    rng, alphabet = random.Random(6), "abé🛒 "

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 4, 7, 8, 9, 15, 16, 30)
    ]
    texts = sorted({add_typos(word) for word in words for _ in range(25)})
    distances = {pair: edit_distance(*pair) for pair in combinations(texts, 2)}
    texts_df = frame(
        spark, [(1, text) for text in texts] + [(2, texts[5])], "block int, text string"
    )
    expected = [
        (1, *pair, distance) for pair, distance in distances.items() if distance <= 2
    ]
    assert_rows_equal(find_similar_pairs(texts_df, crowded_block), expected)


def test_duplicate_customers_match_brute_force(spark, any_source, any_size):
    customers = []
    for id, *fields in collect_sorted(read_valid_rows(any_source, CUSTOMER)):
        first_name, _, last_name, address = (
            " ".join((field or "").lower().split()) for field in fields
        )
        if first_name and last_name and address:
            customers.append((id, f"{first_name} {last_name}", address))
    expected = [
        (left[0], right[0], edit_distance(left[1], right[1]))
        for left, right in combinations(customers, 2)
        if left[2] == right[2] and edit_distance(left[1], right[1]) <= 2
    ]
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert_rows_equal(match_duplicate_customers(spark, any_source.path), expected)
