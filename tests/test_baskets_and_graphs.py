"""Test frequent itemset mining and graph algorithms against brute-force references."""

from collections import Counter
from datetime import date
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import cluster_customer_identities
from tallyhouse.operators.baskets import frequent_itemsets, frequent_pairs
from tallyhouse.operators.graphs import connected_components, page_rank
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.tables import literal_table
from tests.support import assert_same_rows

BASKETS = [
    sorted(Random(seed).sample(range(14), size))
    for seed, size in enumerate([14, 9, 7, 7, *[1, 2, 3, 4] * 8])
]


@pytest.fixture
def members(spark):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(BASKETS) for item in basket
    ]
    return literal_table(spark, rows, "basket int, item int")


def find_frequent_itemsets(sizes: range, min_baskets: int) -> list[tuple[tuple, int]]:
    counts = Counter(
        itemset
        for basket in BASKETS
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return [
        (itemset, count) for itemset, count in counts.items() if count >= min_baskets
    ]


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 100), (3, 5), (4, 2), (2, 3), (1, 3)]
)
def test_pair_counts_are_exact_for_any_block_size(members, min_baskets, block_size):
    expected = [
        (*pair, count)
        for pair, count in find_frequent_itemsets(range(2, 3), min_baskets)
    ]
    assert_same_rows(frequent_pairs(members, min_baskets, block_size), expected)


@pytest.mark.parametrize("block_size", [100, 4])
def test_finds_frequent_itemsets_of_every_size(members, block_size):
    expected = [
        (list(itemset), count)
        for itemset, count in find_frequent_itemsets(range(2, 15), 3)
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    assert_same_rows(frequent_itemsets(members, 3, block_size), expected)


def test_full_catalog_basket_is_counted_without_pair_explosion(spark):
    # Enumerating all pairs in this basket would produce 20 billion rows.
    full_basket_df = spark.range(200_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_baskets_df = literal_table(
        spark, [(1, 5), (1, 6), (1, 7), (2, 5), (2, 6)], "basket int, item bigint"
    )
    assert_same_rows(
        frequent_pairs(full_basket_df.union(small_baskets_df), 3), [(5, 6, 3)]
    )


@pytest.mark.parametrize("baskets", [4, 50])
def test_large_baskets_of_frequent_items_avoid_pair_explosion(spark, baskets):
    # Each item also shares two small baskets with an adjacent item. Enumerating all pairs would produce billions of rows.
    basket_expr = (
        "explode(array(-1 - id div 50000, id div 2 * 2, id div 2 * 2 + 1)) AS basket"
    )
    pairs_df = frequent_pairs(
        spark.range(baskets * 50_000).selectExpr(basket_expr, "id AS item"), 3
    )
    summary_df = pairs_df.groupBy(
        F.col("first") % 2, F.col("second") - F.col("first"), "baskets"
    ).count()
    assert_same_rows(summary_df, [(0, 1, 3, baskets * 25_000)])


def test_connected_components_cleans_up_intermediate_tables(spark):
    scratch_dir = Folder(spark, scratch_path(spark, "unused").rpartition("/")[0])
    initial_table_count = len(scratch_dir.names("table-*"))
    components_df = connected_components(
        spark.range(40).selectExpr("id", "id + 1 AS next")
    )
    assert components_df.count() == 40
    assert len(scratch_dir.names("table-*")) == initial_table_count + 1


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = Random(3).sample(range(300), 300)
    star_edges = [(1999, leaf) for leaf in range(1000, 1400)]
    cycle_edges = [(-1, -2), (-2, -3), (-3, -1), (-1, -3), (-1, -1)]
    edges_df = literal_table(
        spark,
        [*pairwise(path_nodes), *star_edges, *cycle_edges, (5000, 5000)],
        "a bigint, b bigint",
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1400), 1999)
    ]
    assert_same_rows(connected_components(edges_df), [*expected, (-1, -3), (-2, -3)])


def test_page_rank_with_high_degree_node_split_across_slices(spark):
    edges = [(0, neighbor, neighbor) for neighbor in range(1, 12)] + [
        (1, 2, 5),
        (20, 21, 1),
    ]
    directed_edges = edges + [(dst, src, weight) for src, dst, weight in edges]
    degrees = Counter(src for src, _, _ in directed_edges)
    out_weights = {
        node: sum(weight for src, _, weight in directed_edges if src == node)
        for node in degrees
    }
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(7):
        contributions = {
            node: sum(
                scores[src] * weight / out_weights[src]
                for src, dst, weight in directed_edges
                if dst == node
            )
            for node in degrees
        }
        scores = {
            node: 0.15 / len(degrees) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    ranks_df = page_rank(
        literal_table(spark, edges, "a int, b int, weight int"),
        7,
        0.85,
        edges_per_slice=3,
    )
    assert_same_rows(
        ranks_df, [(node, degrees[node], score) for node, score in scores.items()]
    )


def test_identities_cluster_transitively_by_customer_number_and_name(spark):
    birthdate = date(1990, 5, 5)
    # Synthetic customer records.
    customers = [
        (4, "K1", "Ann", "Lee", birthdate),
        (3, " K1", "Zoë", "Roy", birthdate),
        (2, "K2", "ZOË", "roy", birthdate),
        (2, "K2", "ZOË", "roy", None),
        (5, "k1", "Ann", "Lee", None),
        (6, "", "", "Lee", birthdate),
        (7, " ", "", "Lee", birthdate),
    ]
    schema = "customer_id bigint, customer_number string, first_name string, last_name string, birthdate date"
    clusters_df = cluster_customer_identities(literal_table(spark, customers, schema))
    assert_same_rows(
        clusters_df, [(2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1)]
    )
