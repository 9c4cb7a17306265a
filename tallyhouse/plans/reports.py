"""Gold customer and product reports, with one row per customer or product that has dated sales.

Sales with a null key are grouped into one row, so both reports reconcile to total dated sales. The fact table
is aggregated before the dimension join, so hot keys cannot skew the join. It is scanned more than once, so
pass a materialized DataFrame.
"""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import dates, measures, segments
from tallyhouse.functions.text import full_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.spread import estimate_key_distribution
from tallyhouse.plans.gold import filter_dated_sales

# Fact table columns required by the reports.
FACT_INPUT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "sales_amount",
    "quantity",
)


def _count_distinct(column: str) -> Column:
    return F.size(F.collect_set(column)).cast("bigint")


def _aggregate_activity(
    fact: DataFrame, key: str, distinct_cols: Mapping[str, str], **extra_aggs: Column
) -> DataFrame:
    """Aggregate totals per key, including distinct counts of orders and of each column in ``distinct_cols``.

    With two distinct aggregations, Spark expands each row into three and hashes them all. To limit that cost,
    only hot keys use ``count_distinct``; other keys have few enough values to use ``collect_set``.
    """

    def aggregate_totals(
        count_distinct: Callable[[str], Column], sales_df: DataFrame
    ) -> DataFrame:
        return sales_df.groupBy(key).agg(
            count_distinct("order_number").alias("total_orders"),
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_cols.items()
            ),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.max("order_date").alias("last_date"),
            dates.lifespan_months(F.col("order_date")).alias("lifespan"),
            *(measure.alias(name) for name, measure in extra_aggs.items()),
        )

    return estimate_key_distribution(fact, key).per_key(
        filter_dated_sales(fact),
        partial(aggregate_totals, _count_distinct),
        partial(aggregate_totals, F.count_distinct),
    )


def report_customers(
    fact: DataFrame,
    customers: DataFrame,
    as_of: date,
    recency_unit: dates.RecencyUnit = "day_part",
    unknown_age_group: str | None = None,
) -> DataFrame:
    """Return totals, age group, segment, recency, lifespan and averages for each customer with sales.

    Two defaults preserve existing report figures but may be unexpected. ``recency`` counts only the days left
    after whole months; ``recency_unit="months"`` is more informative. Unknown ages are grouped as '50 and above'
    unless ``unknown_age_group`` provides a label.
    """
    activity_df = _aggregate_activity(
        fact, "customer_key", {"total_products": "product_key"}
    )
    joined_df = lookup(
        activity_df,
        customers,
        "customer_key",
        ["customer_number", "first_name", "last_name", "birthdate"],
    )
    sales = F.col("total_sales")
    orders = F.col("total_orders")
    lifespan = F.col("lifespan")
    age = dates.age_years(F.col("birthdate"), as_of)
    return joined_df.select(
        "customer_key",
        "customer_number",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        age.alias("age"),
        segments.age_group(age, unknown_age_group).alias("age_group"),
        segments.customer_segment(lifespan, sales).alias("customer_segment"),
        F.col("last_date").alias("last_order_date"),
        dates.recency(F.col("last_date"), as_of, recency_unit).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "lifespan",
        measures.avg_per_order(sales, orders, zero_when=sales == 0).alias(
            "avg_order_value"
        ),
        measures.per_month(sales, lifespan).alias("avg_monthly_spend"),
    )


def report_products(fact: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Return totals, revenue tier, recency, lifespan and averages for each product with sales."""
    activity_df = _aggregate_activity(
        fact,
        "product_key",
        {"total_customers": "customer_key"},
        avg_selling_price=measures.avg_unit_price(
            F.col("sales_amount"), F.col("quantity")
        ),
    )
    joined_df = lookup(
        activity_df,
        products,
        "product_key",
        ["product_name", "category", "subcategory", "cost"],
    )
    sales = F.col("total_sales")
    orders = F.col("total_orders")
    lifespan = F.col("lifespan")
    return joined_df.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        F.col("last_date").alias("last_sale_date"),
        dates.recency(F.col("last_date"), as_of).alias("recency_in_months"),
        segments.product_segment(sales).alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        "avg_selling_price",
        measures.avg_per_order(sales, orders, zero_when=orders == 0).alias(
            "avg_order_revenue"
        ),
        measures.per_month(sales, lifespan).alias("avg_monthly_revenue"),
    )


# Maps each report table to its builder function and dimension table.
REPORTS = {
    "report_customers": (report_customers, "dim_customers"),
    "report_products": (report_products, "dim_products"),
}
