"""Customer and product segmentation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.dates import lifespan_months, year_before
from tallyhouse.functions.segments import cost_range, customer_segment
from tallyhouse.operators.joins import lookup


def product_cost_segments(products: DataFrame) -> DataFrame:
    """Count current products per cost range, including unsold products, in descending order of count."""
    by_cost_range = products.groupBy(cost_range(F.col("cost")).alias("cost_range"))
    return by_cost_range.agg(F.count("*").alias("total_products")).orderBy(
        F.desc("total_products")
    )


def customer_spend_segments(fact: DataFrame) -> DataFrame:
    """Count VIP, Regular and New customers, in descending order of count.

    Undated sales count toward spending here but not in the customer report, so the two can differ.
    """
    segment = customer_segment(
        lifespan_months(F.col("order_date")), F.sum("sales_amount")
    )
    customers = fact.groupBy("customer_key").agg(segment.alias("customer_segment"))
    segment_counts = customers.groupBy("customer_segment").agg(
        F.count("customer_key").alias("total_customers")
    )
    return segment_counts.orderBy(F.desc("total_customers"))


def customer_segment_summary(report: DataFrame) -> DataFrame:
    """Aggregate the customer report by segment. Rows with a null customer number count toward sales only."""
    return report.groupBy("customer_segment").agg(
        F.count("customer_number").alias("total_customers"),
        F.sum("total_sales").alias("total_sales"),
    )


def segments_by_country(report: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the customer report by country and segment, with each segment's share of the country's customers."""
    with_country = lookup(report, customers, "customer_key", ["country"])
    totals = with_country.groupBy("country", "customer_segment").agg(
        F.count("customer_key").alias("total_customers"),
        F.sum("total_sales").alias("total_sales"),
    )
    country_total = F.sum("total_customers").over(Window.partitionBy("country"))
    return totals.withColumn(
        "customer_share", F.try_divide("total_customers", country_total)
    )


def customer_segment_migration(fact: DataFrame, as_of: date) -> DataFrame:
    """Return the customer count and sales for each segment transition in the year ending at ``as_of``.

    Customers with no purchases before that year have a ``from_segment`` of 'None'.
    """
    order_date = F.col("order_date")
    amount = F.col("sales_amount")
    is_prior = order_date <= year_before(as_of)
    prior_segment = customer_segment(
        lifespan_months(F.when(is_prior, order_date)), F.sum(F.when(is_prior, amount))
    )
    purchases = fact.filter(F.isnotnull("customer_key") & (order_date <= as_of))
    transitions = purchases.groupBy("customer_key").agg(
        F.when(F.bool_or(is_prior), prior_segment)
        .otherwise("None")
        .alias("from_segment"),
        customer_segment(lifespan_months(order_date), F.sum(amount)).alias(
            "to_segment"
        ),
        sum_or_zero(F.when(~is_prior, amount)).alias("sales"),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        F.count("*").alias("total_customers"), F.sum("sales").alias("sales_in_between")
    )
