"""Entry points that run the models on a warehouse root or a folder of raw Parquet tables.

Predictive models are trained on data from before the last full calendar year, which is held out
for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import rfm_measures
from tallyhouse.models import (
    anomalies,
    clusters,
    elasticity,
    forecast,
    lapse,
    product_lines,
    recommendations,
)
from tallyhouse.plans.gold import DIM_PRODUCTS
from tallyhouse.plans.snapshot import SNAPSHOT_DATE, open_tables
from tallyhouse.schemas import PRODUCTS, SALES


def _start_of_last_full_year(as_of: date) -> date:
    return date(as_of.year - 1, 1, 1)


def customer_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return clusters.behaviour_clusters(
        rfm_measures(open_tables(spark, data_dir).silver(SALES), as_of)
    )


def customer_lapse_scores(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each existing customer's predicted lapse probability and actual outcome for the last full year."""
    return lapse.lapse_scores(
        open_tables(spark, data_dir).silver(SALES), _start_of_last_full_year(as_of)
    )


def category_sales_forecast(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return forecast and actual units per category for each month of the last full year."""
    fact, dimension = open_tables(spark, data_dir, as_of).arm(DIM_PRODUCTS)
    return forecast.category_forecast(
        fact, dimension, _start_of_last_full_year(as_of).year
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Recommend five unpurchased products per customer, using sales from before the last full year."""
    sales = open_tables(spark, data_dir).silver(SALES)
    return recommendations.recommend_products(sales, _start_of_last_full_year(as_of))


def product_line_imputation(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Predict lines for unlabelled product versions and those held out from the start of the last full year."""
    products = open_tables(spark, data_dir).silver(PRODUCTS)
    return product_lines.impute_product_lines(products, _start_of_last_full_year(as_of))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    fact, dimension = open_tables(spark, data_dir).arm(DIM_PRODUCTS)
    return elasticity.price_elasticity(fact, dimension)


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score relative to other orders for the same products and customer."""
    return anomalies.unusual_order_scores(
        open_tables(spark, data_dir).star().fact_sales
    )
