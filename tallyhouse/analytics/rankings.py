"""Top-N and bottom-N rankings of products and customers.

Undated sales are included, except in yearly rankings. Sales with a null key form one group that is ranked
like any other. Products and customers with no sales are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.trends import yearly_sales
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import (
    bottom_n,
    rank_by,
    top_n,
    top_n_per_group,
    top_n_with_ties,
)


def _revenue_by(fact: DataFrame, key: str) -> DataFrame:
    return fact.groupBy(key).agg(F.sum("sales_amount").alias("total_revenue"))


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue by exact product name, merging products that share a name."""
    product_revenue = lookup(
        _revenue_by(fact, "product_key"), products, "product_key", ["product_name"]
    )
    return product_revenue.groupBy("product_name").agg(
        F.sum("total_revenue").alias("total_revenue")
    )


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` product names with the highest revenue."""
    return top_n(
        revenue_by_product_name(fact, products), "total_revenue", n, ["product_name"]
    )


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return the product names in the top ``n`` revenue ranks. Ties can produce more than ``n`` rows."""
    return top_n_with_ties(
        revenue_by_product_name(fact, products), "total_revenue", n, "rank_products"
    )


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` product names with the lowest revenue, excluding unsold products."""
    return bottom_n(
        revenue_by_product_name(fact, products), "total_revenue", n, ["product_name"]
    )


def top_products_per_category(
    fact: DataFrame, products: DataFrame, n: int = 5
) -> DataFrame:
    """Return the products in the top ``n`` revenue ranks per category and year."""
    yearly_revenue = yearly_sales(fact, "product_key", "total_revenue")
    enriched_revenue = lookup(
        yearly_revenue, products, "product_key", ["category", "product_name"]
    )
    candidates = enriched_revenue.select(
        "order_year", "category", "product_key", "product_name", "total_revenue"
    )
    return top_n_per_group(
        candidates, ["order_year", "category"], "total_revenue", n, "category_rank"
    )


def _with_customer_names(
    metrics: DataFrame, customers: DataFrame, measure_col: str
) -> DataFrame:
    name_cols = ["first_name", "last_name"]
    return lookup(metrics, customers, "customer_key", name_cols).select(
        "customer_key", *name_cols, measure_col
    )


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` customers with the highest revenue."""
    revenue = _with_customer_names(
        _revenue_by(fact, "customer_key"), customers, "total_revenue"
    )
    return top_n(revenue, "total_revenue", n, ["customer_key"])


def fewest_order_customers(
    fact: DataFrame, customers: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` customers with the fewest distinct orders, excluding those with no sales."""
    order_counts = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders")
    )
    return bottom_n(
        _with_customer_names(order_counts, customers, "total_orders"),
        "total_orders",
        n,
        ["customer_key"],
    )


def customer_revenue_ranks(fact: DataFrame) -> DataFrame:
    """Return the rank, dense rank and row number by revenue for each customer with sales."""
    ranked = rank_by(
        _revenue_by(fact, "customer_key"), "total_revenue", ["customer_key"]
    )
    return ranked.withColumnsRenamed(
        {
            "rank": "revenue_rank",
            "dense_rank": "dense_revenue_rank",
            "position": "revenue_position",
        }
    )
