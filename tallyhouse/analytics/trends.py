"""Sales trends over time. Sales without an order date are excluded, and periods without sales are not gap-filled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.dates import month_index, month_start
from tallyhouse.operators.joins import lookup, union_labelled
from tallyhouse.operators.periods import lag_by_period
from tallyhouse.plans.gold import filter_dated_sales
from tallyhouse.sources.scratch import materialize_with_metric

_AVERAGE_DAYS = 28


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate sales, distinct customers and quantity by calendar month, in chronological order."""
    by_month = filter_dated_sales(fact).groupBy(
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    )
    totals = by_month.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    )
    return totals.orderBy("order_year", "order_month")


def sales_by_month_label(fact: DataFrame) -> DataFrame:
    """Return the monthly totals with a label such as '2023-Jan', sorted lexicographically rather than by date."""
    label = F.date_format(
        F.make_date("order_year", "order_month", F.lit(15)), "yyyy-MMM"
    ).alias("order_date")
    return (
        sales_by_month(fact)
        .select(label, "total_sales", "total_customers", "total_quantity")
        .orderBy("order_date")
    )


def yearly_sales(fact: DataFrame, key: str, output_col: str) -> DataFrame:
    """Sum non-null sales into ``output_col`` for each non-null ``key`` and ``order_year``."""
    valid_sales = fact.filter(F.isnotnull(key) & F.isnotnull("sales_amount"))
    return (
        filter_dated_sales(valid_sales)
        .groupBy(key, F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias(output_col))
    )


def _with_previous_year(
    yearly_totals: DataFrame, key: str, sales_col: str
) -> DataFrame:
    with_previous = yearly_totals.withColumn(
        "previous_sales", lag_by_period(sales_col, [key], F.col("order_year"))
    )
    return with_previous.withColumn(
        "sales_change", F.col(sales_col) - F.col("previous_sales")
    )


def _label_by_sign(
    difference: Column, positive: str, negative: str, zero: str
) -> Column:
    return (
        F.when(difference > 0, positive)
        .when(difference < 0, negative)
        .when(difference == 0, zero)
    )


def product_yearly_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's yearly sales with its yearly average and with the previous year."""
    yearly_totals = _with_previous_year(
        yearly_sales(fact, "product_key", "current_sales"),
        "product_key",
        "current_sales",
    )
    product_window = Window.partitionBy("product_key")
    total = F.sum("current_sales").over(product_window)
    year_count = F.count("*").over(product_window)
    # Compare against the total rather than the mean so that the 'equal' case is exact.
    scaled_deviation = F.col("current_sales").cast("decimal(19,0)") * year_count - total
    with_average = yearly_totals.withColumns(
        {
            "avg_sales": total / year_count,
            "versus_average": _label_by_sign(
                scaled_deviation, "above", "below", "equal"
            ),
        }
    )
    return lookup(with_average, products, "product_key", ["product_name"]).select(
        "product_key",
        "product_name",
        "order_year",
        "current_sales",
        "avg_sales",
        "versus_average",
        "previous_sales",
        "sales_change",
        _label_by_sign(
            F.col("sales_change"), "increase", "decrease", "no change"
        ).alias("trend"),
    )


def customer_yearly_change(fact: DataFrame) -> DataFrame:
    """Compute each customer's year-over-year sales change. Growth rate is null unless previous sales are positive."""
    yearly_totals = _with_previous_year(
        yearly_sales(fact, "customer_key", "total_sales"), "customer_key", "total_sales"
    )
    previous_sales = F.col("previous_sales")
    return yearly_totals.withColumn(
        "growth_rate",
        F.when(previous_sales > 0, F.col("sales_change") / previous_sales),
    )


def sales_growth_drivers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's sales change between consecutive years with sales into four additive components.

    For a product sold in both years, ``volume_effect`` is the change in units at the prior year's average price,
    truncated, and ``price_effect`` is the remainder. Other products count as ``new_sales`` or ``lost_sales``. Only
    order lines with a product, an amount and a positive quantity are included.
    """
    valid_sales = filter_dated_sales(fact).filter(
        F.isnotnull("product_key")
        & F.isnotnull("sales_amount")
        & (F.col("quantity") > 0)
    )
    totals = valid_sales.groupBy(
        "product_key", F.year("order_date").alias("order_year")
    ).agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
    yearly_totals, years_with_sales = materialize_with_metric(
        totals, F.collect_set("order_year")
    )
    previous_totals = yearly_totals.select(
        "product_key", F.col("order_year") + 1, "sales", "units"
    )
    joined = yearly_totals.join(
        previous_totals.toDF("product_key", "order_year", "base", "base_units"),
        yearly_totals.columns[:2],
        "full",
    )
    comparable_totals = joined.filter(
        F.col("order_year").isin(
            [year for year in years_with_sales if year - 1 in years_with_sales]
        )
    )

    current_sales = F.col("sales")
    previous_sales = F.col("base")
    units_change = (F.col("units") - F.col("base_units")).cast("decimal(18,0)")
    volume_effect = F.call_function(
        "div", units_change * previous_sales.cast("decimal(19,0)"), F.col("base_units")
    )
    return (
        lookup(comparable_totals, products, "product_key", ["category"])
        .groupBy("category", "order_year")
        .agg(
            sum_or_zero(previous_sales).alias("previous_sales"),
            sum_or_zero(current_sales).alias("current_sales"),
            sum_or_zero(volume_effect).alias("volume_effect"),
            sum_or_zero(current_sales - previous_sales - volume_effect).alias(
                "price_effect"
            ),
            sum_or_zero(F.when(previous_sales.isNull(), current_sales)).alias(
                "new_sales"
            ),
            sum_or_zero(F.when(current_sales.isNull(), previous_sales)).alias(
                "lost_sales"
            ),
        )
    )


def sales_by_entity(
    fact: DataFrame, dimension: DataFrame, join_key: str, attribute: str, period: str
) -> DataFrame:
    """Sum sales by ``period`` and ``entity``, which is the dimension's ``attribute`` value, or null if unmatched."""
    sales_by_key = fact.groupBy(join_key, period).agg(
        F.sum("sales_amount").alias("sales")
    )
    enriched = lookup(sales_by_key, dimension, join_key, [attribute])
    return enriched.groupBy(F.col(attribute).alias("entity"), period).agg(
        F.sum("sales").alias("total_sales")
    )


def monthly_sales_change(
    fact: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly sales per product number and per country, with month-over-month and year-over-year changes."""
    valid_sales = (
        filter_dated_sales(fact)
        .filter(F.isnotnull("sales_amount"))
        .withColumn("order_month", month_start("order_date"))
    )
    sales_by_entity_type = {
        "product": sales_by_entity(
            valid_sales, products, "product_key", "product_number", "order_month"
        ),
        "country": sales_by_entity(
            valid_sales, customers, "customer_key", "country", "order_month"
        ),
    }

    def compute_change(lag_months: int) -> Column:
        previous_sales = lag_by_period(
            "total_sales",
            ["entity_type", "entity"],
            month_index("order_month"),
            lag_months,
        )
        return F.col("total_sales") - previous_sales

    changes = {"mom_change": compute_change(1), "yoy_change": compute_change(12)}
    return union_labelled(sales_by_entity_type, "entity_type").withColumns(changes)


def daily_sales_running(fact: DataFrame) -> DataFrame:
    """Sum daily sales by the fact's ``country``, with running and year-to-date totals and a 28-day moving average."""
    daily_totals = (
        filter_dated_sales(fact)
        .groupBy("country", "order_date")
        .agg(sum_or_zero("sales_amount").alias("total_sales"))
    )
    epoch_day = F.unix_date("order_date")
    country_window = Window.partitionBy("country").orderBy(epoch_day)
    country_year_window = Window.partitionBy("country", F.year("order_date")).orderBy(
        epoch_day
    )
    sales_sum = F.sum("total_sales")
    return daily_totals.withColumns(
        {
            "running_sales": sales_sum.over(country_window),
            "year_to_date_sales": sales_sum.over(country_year_window),
            "avg_28_days": sales_sum.over(
                country_window.rangeBetween(1 - _AVERAGE_DAYS, 0)
            )
            / _AVERAGE_DAYS,
        }
    )
