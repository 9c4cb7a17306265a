"""Approximate metrics from fixed-size sketches, for when an exact result is not worth the shuffle cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.joins import lookup, union_labelled
from tallyhouse.plans.gold import filter_dated_sales
from tallyhouse.sources.layer import Layer

BUYER_SKETCHES = "buyer_sketches"

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def store_buyer_sketches(layer: Layer, fact: DataFrame, products: DataFrame) -> None:
    """Write an HLL sketch of non-null customer keys per category and month to ``BUYER_SKETCHES``."""
    sales = lookup(
        filter_dated_sales(fact).filter(F.isnotnull("customer_key")),
        products,
        "product_key",
        ["category"],
    )
    by_category_month = sales.groupBy(
        "category", month_start("order_date").alias("order_month")
    )
    with layer.publishing() as draft:
        draft.replace(
            BUYER_SKETCHES,
            by_category_month.agg(distinct_sketch("customer_key").alias("buyers")),
        )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall by merging the monthly sketches."""
    starts = {
        "month": F.col("order_month"),
        "year": F.trunc("order_month", "year"),
        "all": F.lit(None).cast("date"),
    }
    sketches_by_grain = {
        grain: sketches.withColumn("period_start", start)
        for grain, start in starts.items()
    }
    by_period = union_labelled(sketches_by_grain, "grain").groupBy(
        "category", "grain", "period_start"
    )
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers")
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the order count and the approximate median, p90 and p99 order value per month.

    Each order is assigned to the month of its earliest cleaned line that has both a date and an amount.
    """
    valid_sales = sales.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
    orders = valid_sales.groupBy("sls_ord_num").agg(
        month_start(F.min("sls_order_dt")).alias("order_month"),
        F.sum("sls_sales").alias("value"),
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return orders.groupBy("order_month").agg(
        F.count("*").alias("total_orders"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
