"""Product analytics: category rollups, ABC classification, unsold products and margins at historical cost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.dates import year_before
from tallyhouse.operators.history import join_as_of
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordering import with_running_total
from tallyhouse.sources.scratch import materialize


def category_sales_rollup(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales, units, distinct orders and sales share by subcategory, by category and overall.

    ``grain`` distinguishes subtotal rows from groups whose category or subcategory is actually null.
    """
    enriched_sales = lookup(fact, products, "product_key", ["category", "subcategory"])
    totals = enriched_sales.rollup("category", "subcategory").agg(
        F.get(
            F.lit(["subcategory", "category", "total"]), F.bit_count(F.grouping_id())
        ).alias("grain"),
        sum_or_zero("sales_amount").alias("total_sales"),
        sum_or_zero("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    )
    totals = materialize(totals)
    grand_total = (
        totals.filter(F.col("grain") == "total").select("total_sales").scalar()
    )
    return totals.select(
        "grain",
        "category",
        "subcategory",
        "total_sales",
        "total_quantity",
        "total_orders",
        F.try_divide("total_sales", grand_total).alias("sales_share"),
    )


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign ABC classes to products with positive sales, in descending order of sales.

    The class depends on the cumulative sales share of the preceding products: 'A' below ``a_percent``, 'B' below
    ``b_percent``, otherwise 'C'.
    """
    product_sales = fact.groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales")
    )
    positive_sales = product_sales.filter(
        F.isnotnull("product_key") & (F.col("total_sales") > 0)
    )
    cumulative_sales = with_running_total(
        positive_sales, [F.desc("total_sales"), F.asc("product_key")], "total_sales"
    )
    # Cast to decimal to keep the comparison exact and avoid bigint overflow.
    prior_scaled = (F.col("running_total") - F.col("total_sales")).cast(
        "decimal(19,0)"
    ) * 100
    total = F.col("grand_total").cast("decimal(19,0)")
    abc_class = (
        F.when(prior_scaled < total * a_percent, "A")
        .when(prior_scaled < total * b_percent, "B")
        .otherwise("C")
    )
    return cumulative_sales.select(
        "product_key",
        "total_sales",
        (F.col("running_total") / F.col("grand_total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def unsold_products(fact: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Return current products with no sales since one year before ``as_of``, which sales rankings cannot show."""
    stats = fact.groupBy("product_key").agg(
        F.max("order_date").alias("last_sale_date"), F.count("*").alias("lines")
    )
    catalogue = lookup(products, stats, "product_key", ["last_sale_date", "lines"])
    inactive_products = catalogue.filter(
        F.isnull("last_sale_date") | (F.col("last_sale_date") <= year_before(as_of))
    )
    return inactive_products.select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "start_date",
        "last_sale_date",
        F.isnull("lines").alias("never_sold"),
    )


def margin_at_order_date(sales: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Compute yearly margin per product number from silver tables, using the cost in effect on each order date.

    Lines with no effective product version or a null cost count toward sales but are excluded from cost and margin.
    """
    valid_sales = sales.dropna(
        subset=["sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"]
    )
    daily = valid_sales.groupBy(
        F.col("sls_prd_key").alias("product_number"), F.col("sls_order_dt").alias("day")
    ).agg(
        F.count("*").alias("lines"),
        F.sum("sls_sales").alias("sales"),
        F.sum("sls_quantity").alias("units"),
    )
    cost_history = product_versions.withColumnsRenamed(
        {"prd_key": "product_number", "prd_start_dt": "day"}
    )
    with_cost = join_as_of(
        daily,
        cost_history,
        "product_number",
        "day",
        "prd_cost",
        precedence=["prd_id", "prd_cost"],
    )
    cost = F.col("units") * F.col("prd_cost")
    return with_cost.groupBy("product_number", F.year("day").alias("order_year")).agg(
        F.sum("lines").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        sum_or_zero(F.when(cost.isNotNull(), F.col("lines"))).alias("costed_lines"),
        F.sum(cost).alias("total_cost"),
        F.sum(F.col("sales") - cost).alias("margin"),
    )
