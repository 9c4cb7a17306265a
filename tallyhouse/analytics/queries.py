"""Entry points that run the analyses against a warehouse root or a directory of raw Parquet tables.

With raw tables, each call first derives the warehouse tables it needs. To run many queries, load a
warehouse once and pass its root so that they read the persisted star schema.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    affinity,
    customers,
    estimates,
    products,
    rankings,
    segmentation,
    shipping,
    trends,
)
from tallyhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tallyhouse.plans.reports import FACT_INPUT_COLUMNS, report_customers
from tallyhouse.plans.snapshot import SNAPSHOT_DATE, open_tables
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import PRODUCTS, SALES


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, active customers and units sold."""
    return trends.sales_by_month(open_tables(spark, data_dir).arm(DIM_CUSTOMERS).fact)


def sales_by_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales trend with formatted month labels."""
    return trends.sales_by_month_label(
        open_tables(spark, data_dir).arm(DIM_CUSTOMERS).fact
    )


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its average and with the previous year."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return trends.product_yearly_performance(fact, dim_products)


def customer_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's year-over-year growth in spend."""
    return trends.customer_yearly_change(
        open_tables(spark, data_dir).arm(DIM_CUSTOMERS).fact
    )


def monthly_sales_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month and year-over-year sales change per product and country."""
    star = open_tables(spark, data_dir).star()
    return trends.monthly_sales_change(
        star.fact_sales, star.dim_products, star.dim_customers
    )


def daily_sales_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per country, with running totals and a moving average."""
    return trends.daily_sales_running(
        open_tables(spark, data_dir).fact_with(DIM_CUSTOMERS, "country")
    )


def sales_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly sales change into volume, price, and new or lost product effects."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return trends.sales_growth_drivers(fact, dim_products)


def daily_order_backlog(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the count, value and overdue count of unshipped order lines per category and day."""
    return shipping.daily_order_backlog(
        open_tables(spark, data_dir, as_of).fact_with(DIM_PRODUCTS, "category"), as_of
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product names with the highest revenue."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return rankings.top_products(fact, dim_products)


def ranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names in the top five revenue ranks, including ties."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return rankings.ranked_products(fact, dim_products)


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product names with the lowest revenue, excluding unsold products."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return rankings.bottom_products(fact, dim_products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per category and year, including ties."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return rankings.top_products_per_category(fact, dim_products)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest revenue."""
    fact, dim_customers = open_tables(spark, data_dir).arm(DIM_CUSTOMERS)
    return rankings.top_customers(fact, dim_customers)


def fewest_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three customers with the fewest orders, excluding those with no sales."""
    fact, dim_customers = open_tables(spark, data_dir).arm(DIM_CUSTOMERS)
    return rankings.fewest_order_customers(fact, dim_customers)


def customer_revenue_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, dense rank and row number by revenue for each customer with sales."""
    return rankings.customer_revenue_ranks(
        open_tables(spark, data_dir).arm(DIM_CUSTOMERS).fact
    )


def product_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products in each cost range."""
    return segmentation.product_cost_segments(
        open_tables(spark, data_dir).members(DIM_PRODUCTS)
    )


def customer_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count VIP, Regular and New customers, including undated sales in their spend."""
    return segmentation.customer_spend_segments(
        open_tables(spark, data_dir).arm(DIM_CUSTOMERS).fact
    )


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and sales for each segment of the customer report."""
    star = open_tables(spark, data_dir).stored_star(FACT_INPUT_COLUMNS)
    return segmentation.customer_segment_summary(
        report_customers(star.fact_sales, star.dim_customers, SNAPSHOT_DATE)
    )


def segments_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and sales per country and segment."""
    star = open_tables(spark, data_dir).stored_star(FACT_INPUT_COLUMNS)
    report = report_customers(star.fact_sales, star.dim_customers, SNAPSHOT_DATE)
    return segmentation.segments_by_country(report, star.dim_customers)


def customer_segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize customer segment transitions over the year ending at ``as_of``."""
    return segmentation.customer_segment_migration(
        open_tables(spark, data_dir, as_of).arm(DIM_CUSTOMERS).fact, as_of
    )


def customer_calendar_spans(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each buyer's age, lifespan and recency."""
    fact, dim_customers = open_tables(spark, data_dir, as_of).arm(DIM_CUSTOMERS)
    return customers.calendar_spans(fact, dim_customers, as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(open_tables(spark, data_dir).silver(SALES))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(open_tables(spark, data_dir).silver(SALES), as_of)


def customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between orders for each repeat buyer."""
    return customers.reorder_gaps(open_tables(spark, data_dir).silver(SALES))


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster customer ids that resolve to the same person."""
    return customers.cluster_customer_identities(
        open_tables(spark, data_dir, as_of).members(DIM_CUSTOMERS)
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and subcategory, with subtotals, a grand total and sales shares."""
    fact, dim_products = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return products.category_sales_rollup(fact, dim_products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return products.abc_classes(open_tables(spark, data_dir).arm(DIM_PRODUCTS).fact)


def unsold_products(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return current products that have not sold for a year or have never sold."""
    fact, dim_products = open_tables(spark, data_dir, as_of).arm(DIM_PRODUCTS)
    return products.unsold_products(fact, dim_products, as_of)


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly product margins using the cost in effect on each order date."""
    read_silver = open_tables(spark, data_dir).silver
    return products.margin_at_order_date(read_silver(SALES), read_silver(PRODUCTS))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to ship and late shipments by country and month."""
    return shipping.shipping_performance(
        open_tables(spark, data_dir).fact_with(DIM_CUSTOMERS, "country")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return affinity.product_pair_affinity(open_tables(spark, data_dir).raw(SALES))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two or more products that appear in at least twenty orders."""
    return affinity.frequent_product_bundles(open_tables(spark, data_dir).raw(SALES))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return affinity.product_copurchase_rank(open_tables(spark, data_dir).raw(SALES))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly buyer sketches, and estimate each category's buyers by month, by year and overall."""
    star = open_tables(spark, data_dir).star()
    summary_layer = Warehouse.temporary(spark).area("summaries")
    estimates.store_buyer_sketches(summary_layer, star.fact_sales, star.dim_products)
    return estimates.active_customers(summary_layer.read(estimates.BUYER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month."""
    return estimates.order_value_quantiles(open_tables(spark, data_dir).silver(SALES))
