"""Detect anomalous orders that pass all validation rules, such as a price entered with an extra zero."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.spread import SLICE, estimate_key_distribution
from tallyhouse.sources.scratch import materialize

# Prior log-scale standard deviation of each measure, which dominates when a product or customer has little data,
# and the weight of that prior in pseudo-observations.
_PRIOR_STDDEV = {"price": 0.2, "quantity": 0.5, "order_value": 1.5}
_PRIOR_OBSERVATIONS = 5


def _with_z_scores(
    df: DataFrame, hot_rows: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_score``, the absolute leave-one-out z-score of each measure's log within its key.

    Excluding the current row stops an outlier from masking itself by inflating the variance. Values with no other
    observations for their key score 0, as do null and non-positive values, which validation rules already report.

    ``df`` is partitioned by key and salt (``SLICE``), so a window aggregates most keys without another shuffle. Hot
    keys span several salt buckets and are aggregated from ``hot_rows`` instead.
    """
    hot_moments = []
    window_moments = {}
    scores = {}
    window = Window.partitionBy(key, SLICE)
    for name in measures:
        log_value = F.log(name)
        aggs = {
            "count": F.count(log_value),
            "sum": F.sum(log_value),
            "squares": F.sum(log_value**2),
        }
        hot_moments.append(
            F.struct(*(agg.alias(field) for field, agg in aggs.items())).alias(
                f"{name}_hot"
            )
        )
        window_moments[f"{name}_in_slice"] = F.struct(
            *(agg.over(window).alias(field) for field, agg in aggs.items())
        )

        key_moments = F.when(
            F.isnotnull(key), F.coalesce(f"{name}_hot", f"{name}_in_slice")
        )
        n_others = key_moments["count"] - 1
        mean = F.try_divide(key_moments["sum"] - log_value, n_others)
        sum_sq_dev = F.greatest(
            key_moments["squares"] - log_value**2 - n_others * mean**2, F.lit(0)
        )
        variance = (sum_sq_dev + _PRIOR_OBSERVATIONS * _PRIOR_STDDEV[name] ** 2) / (
            n_others + _PRIOR_OBSERVATIONS
        )
        scores[f"{name}_score"] = F.coalesce(
            F.abs(log_value - mean) / F.sqrt(variance), F.lit(0)
        )
    hot_key_stats = materialize(hot_rows.groupBy(key).agg(*hot_moments))
    with_moments = df.withColumns(window_moments).join(
        F.broadcast(hot_key_stats), key, "left"
    )
    return with_moments.withColumns(scores).select(*df.columns, *scores)


def unusual_order_scores(fact: DataFrame) -> DataFrame:
    """Compute an anomaly score per order number and customer key, skipping null order numbers.

    ``price_score`` and ``quantity_score`` compare an order's lines with other lines for the same product, and
    ``order_value_score`` compares it with the customer's other orders. ``score`` is the maximum of the three
    and ``reason`` names that measure. Scores above about 5 are worth reviewing.
    """
    columns = (
        "order_number",
        "product_key",
        "customer_key",
        "order_date",
        "sales_amount",
        "quantity",
        "price",
    )
    sales = materialize(fact.filter(F.isnotnull("order_number")).select(*columns))
    product_dist, customer_dist = (
        estimate_key_distribution(sales, key) for key in ("product_key", "customer_key")
    )
    by_product = product_dist.dealt(sales, "order_number")
    lines = _with_z_scores(
        by_product, product_dist.hot_rows(sales), "product_key", ["price", "quantity"]
    ).drop(SLICE)

    order_keys = ["order_number", "customer_key"]
    order_value = F.sum("sales_amount").alias("order_value")
    by_customer = customer_dist.dealt(lines, "order_number")
    orders = by_customer.groupBy(*order_keys, SLICE).agg(
        F.min("order_date").alias("order_date"),
        F.count("*").alias("line_count"),
        order_value,
        F.max("price_score").alias("price_score"),
        F.max("quantity_score").alias("quantity_score"),
    )
    hot_orders = customer_dist.hot_rows(sales).groupBy(*order_keys).agg(order_value)
    scored = _with_z_scores(orders, hot_orders, "customer_key", ["order_value"]).drop(
        SLICE
    )
    scores = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("reason"))
        for name in _PRIOR_STDDEV
    ]
    highest = F.array_max(F.array(*scores))
    return scored.withColumns(
        {
            "score": highest["score"],
            "reason": F.when(highest["score"] > 0, highest["reason"]),
        }
    )
