"""Market basket analysis. A basket is the set of distinct product numbers that share an order number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import frequent_itemsets, frequent_pairs
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.spread import distinct_by_key
from tallyhouse.sources.scratch import materialize


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Materialize the distinct (basket, item) pairs from raw or cleaned order lines."""
    order_lines = sales.select(
        F.col("sls_ord_num").alias("basket"), F.col("sls_prd_key").alias("item")
    )
    return materialize(distinct_by_key(order_lines.dropna(), "basket"))


def _basket_count(basket_items: DataFrame) -> Column:
    return basket_items.agg(F.count_distinct("basket")).scalar()


def product_pair_affinity(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` baskets, with ``lift`` (observed / expected co-occurrence)."""
    basket_items = get_basket_items(sales)
    order_counts = materialize(basket_items.groupBy("item").count())
    pairs = frequent_pairs(basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = pairs.join(
            order_counts.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}"
        )
    lift = (
        F.col("pair_orders")
        / F.col("orders_a")
        * _basket_count(basket_items)
        / F.col("orders_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def frequent_product_bundles(sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Return all itemsets of two or more products that appear in at least ``min_orders`` baskets."""
    basket_items = get_basket_items(sales)
    return frequent_itemsets(basket_items, min_orders).select(
        F.col("items").alias("products"),
        F.size("items").alias("bundle_size"),
        F.col("baskets").alias("total_orders"),
        (F.col("baskets") / _basket_count(basket_items)).alias("support"),
    )


def product_copurchase_rank(
    sales: DataFrame, min_orders: int = 3, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighting edges by shared basket count."""
    edges = frequent_pairs(get_basket_items(sales), min_orders).withColumnRenamed(
        "baskets", "weight"
    )
    return page_rank(edges, iterations, damping).withColumnRenamed(
        "node", "product_number"
    )
