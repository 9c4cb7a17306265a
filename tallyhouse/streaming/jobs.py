"""Streaming jobs for incoming CRM rows.

Each job takes a stream of raw rows and a dedicated layer, and returns the started query; for ``interval``, see
:func:`~tallyhouse.streaming.sinks.publish_batches`. Orders can arrive more than a year late, so there are
no watermarks, and results never depend on arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.customers import get_valid_purchases
from tallyhouse.functions.dates import lifespan_months
from tallyhouse.functions.segments import customer_segment
from tallyhouse.operators.joins import is_broadcast
from tallyhouse.operators.spread import estimate_key_distribution
from tallyhouse.plans.gold import fact_sales
from tallyhouse.plans.silver import clean_customers, clean_sales
from tallyhouse.sources.layer import Draft, Layer
from tallyhouse.sources.scratch import materialize_with_metric, scratch_scope
from tallyhouse.streaming.arrivals import deduplicate_stream
from tallyhouse.streaming.sinks import KeyedTable, append_batch, publish_batches

FACT = "fact_sales"
SALES_BY_MONTH = "sales_by_month"
LATEST_CUSTOMERS = KeyedTable("customers", key="cst_id")
CUSTOMER_SEGMENTS = KeyedTable("customer_segments", key="customer_id")
ORDER_TOTALS = KeyedTable("order_totals", key="order_number")
ORDER_LINES = "order_lines"


def append_facts(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    layer: Layer,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean order lines, look up their product and customer dimension keys, and append them to ``FACT``."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with scratch_scope():
            append_batch(draft, FACT, fact_sales(batch_df, products, customers))

    return publish_batches(clean_sales(lines), layer, write_batch, "append", interval)


def track_sales_by_month(
    lines: DataFrame, layer: Layer, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly sales, exact distinct customer counts and quantities in ``SALES_BY_MONTH``.

    Streaming does not support distinct aggregations, so deduplicated (month, customer) rows are added and counted.
    """
    month_cols = {
        "order_year": F.year("sls_order_dt"),
        "order_month": F.month("sls_order_dt"),
    }
    sales = (
        clean_sales(lines).filter(F.isnotnull("sls_order_dt")).withColumns(month_cols)
    )
    customers = deduplicate_stream(sales.select(*month_cols, "sls_cust_id"))
    events = sales.select(*month_cols, "sls_sales", "sls_quantity").unionByName(
        customers, allowMissingColumns=True
    )
    totals = events.groupBy(*month_cols).agg(
        F.sum("sls_sales").alias("total_sales"),
        F.count("sls_cust_id").alias("total_customers"),
        F.sum("sls_quantity").alias("total_quantity"),
    )

    def write_batch(draft: Draft, monthly_totals: DataFrame) -> None:
        draft.replace(SALES_BY_MONTH, monthly_totals)

    return publish_batches(totals, layer, write_batch, "complete", interval)


def track_latest_customers(
    records: DataFrame, layer: Layer, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest cleaned record for each customer into ``LATEST_CUSTOMERS``, regardless of arrival order."""
    return publish_batches(
        clean_customers(records), layer, LATEST_CUSTOMERS.upsert, "update", interval
    )


def track_customer_segments(
    lines: DataFrame, layer: Layer, interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's first and last order date, lifespan, sales and segment in ``CUSTOMER_SEGMENTS``."""
    lifespan = lifespan_months(F.col("sls_order_dt"))
    total_sales = F.sum("sls_sales")
    by_customer = get_valid_purchases(clean_sales(lines)).groupBy("customer_id")
    segments = by_customer.agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        lifespan.alias("lifespan"),
        total_sales.alias("total_sales"),
        customer_segment(lifespan, total_sales).alias("customer_segment"),
    )
    return publish_batches(
        segments, layer, CUSTOMER_SEGMENTS.upsert, "update", interval
    )


def _prefilter_stored_lines(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter stored lines to a superset of those belonging to the batch's orders, without a shuffle."""
    order_num = F.col("sls_ord_num")
    orders, bounds = materialize_with_metric(
        batch_df.select(order_num), F.array(F.min(order_num), F.max(order_num))
    )
    # Order numbers tend to increase over time, so Parquet predicate pushdown can skip most old batches.
    in_range_df = stored_df.filter(order_num.between(*bounds))
    return (
        in_range_df.join(orders, "sls_ord_num", "left_semi")
        if is_broadcast(orders)
        else in_range_df
    )


def _changed_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate deduplicated raw lines for orders with an unseen line, i.e. one whose copies are all ``is_new``."""
    deduplicated_df = lines.groupBy(*lines.drop("is_new").columns).agg(
        F.min("is_new").alias("is_new")
    )
    by_order = clean_sales(deduplicated_df).groupBy(
        F.col("sls_ord_num").alias("order_number")
    )
    totals = by_order.agg(
        F.count("*").alias("line_count"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
        F.sum("sls_sales").alias("order_value"),
        F.max("is_new").alias("has_changed"),
    )
    return totals.filter("has_changed").drop("has_changed")


def track_order_totals(
    lines: DataFrame, layer: Layer, interval: str | None = None
) -> StreamingQuery:
    """Maintain per-order totals in ``ORDER_TOTALS``, deduplicating lines on all raw columns.

    Every line must be retained indefinitely, and a state store would need one lookup per line. Lines are instead
    stored in ``ORDER_LINES``, in the same release as the totals, and each batch re-aggregates its orders from there.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        if draft.tables and ORDER_LINES not in draft.tables:
            raise RuntimeError(
                f"{layer.path} holds totals without their lines; start the stream in an empty layer"
            )
        with scratch_scope():
            order_lines = batch_df.withColumn("is_new", F.lit(True))
            if ORDER_LINES in draft.tables:
                stored_df = _prefilter_stored_lines(draft.read(ORDER_LINES), batch_df)
                order_lines = order_lines.unionByName(
                    stored_df.withColumn("is_new", F.lit(False))
                )
            ORDER_TOTALS.upsert(
                draft,
                estimate_key_distribution(order_lines, "sls_ord_num").per_key(
                    order_lines, _changed_order_totals
                ),
            )
            append_batch(draft, ORDER_LINES, batch_df)

    return publish_batches(
        lines.filter(F.isnotnull("sls_ord_num")), layer, write_batch, "append", interval
    )
