"""Forecast monthly units per category one year ahead.

Each category's forecast is last year's units times the overall growth factor, allocated to months using the
category's seasonality across all prior years. Only the overall monthly totals are collected to the driver.
"""

from collections.abc import Mapping
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.gold import filter_dated_sales
from tallyhouse.sources.scratch import materialize

_MONTHS = range(1, 13)

# Total units across all categories, keyed by (years before the forecast year, month). Positive totals only.
MonthlyUnits = Mapping[tuple[int, int], int]


def _yearly_growth(totals: MonthlyUnits) -> float:
    """Return the median year-over-year ratio of monthly units, which is robust to an outlier month."""
    ratios = [
        units / totals[age + 1, month]
        for (age, month), units in totals.items()
        if (age + 1, month) in totals
    ]
    return median(ratios) if ratios else 1.0


def _exposure(totals: MonthlyUnits, growth: float, month: int) -> float:
    """Return the growth-weighted number of years with sales in a calendar month, where last year has weight 1."""
    return float(
        sum(
            max(growth, 1) ** (1 - age)
            for age, sales_month in totals
            if sales_month == month
        )
    )


def _monthly_units(fact: DataFrame, products: DataFrame, year: int) -> DataFrame:
    period = (year - F.year("order_date")).alias("age"), F.month("order_date").alias(
        "month"
    )
    per_product = (
        filter_dated_sales(fact)
        .groupBy("product_key", *period)
        .agg(sum_or_zero("quantity").alias("units"))
    )
    categorised = lookup(per_product, products, "product_key", ["category"])
    return categorised.groupBy("category", "age", "month").agg(
        F.sum("units").alias("units")
    )


def category_forecast(fact: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` for every category with sales history, using only data from prior years.

    The result includes actual and prior-year units for comparison.
    """
    series = materialize(_monthly_units(fact, products, year))
    age, units = F.col("age"), F.col("units")
    in_history = age >= 1
    monthly_rows = (
        series.filter(in_history).groupBy("age", "month").sum("units").collect()
    )
    totals = {
        (years_ago, month): units_sold
        for years_ago, month, units_sold in monthly_rows
        if units_sold > 0
    }
    growth = _yearly_growth(totals)
    # If overall sales are declining, downweight older years so that they do not dominate recent ones.
    weighted_units = F.when(in_history, units * F.pow(F.lit(min(growth, 1.0)), age - 1))

    calendar = (
        series.filter(in_history)
        .select("category", F.explode(F.lit(list(_MONTHS))).alias("month"))
        .distinct()
    )
    by_month = series.unionByName(calendar, allowMissingColumns=True).groupBy(
        "category", "month"
    )
    exposure = F.element_at(
        F.lit([_exposure(totals, growth, month) for month in _MONTHS]), F.col("month")
    )
    monthly_stats = by_month.agg(
        F.bool_or(age.isNull()).alias("on_calendar"),
        sum_or_zero(F.when(age == 0, units)).alias("actual_quantity"),
        sum_or_zero(F.when(age == 1, units)).alias("last_year_quantity"),
        F.greatest(F.try_divide(F.sum(weighted_units), exposure), F.lit(0)).alias(
            "typical"
        ),
    )
    category_window = Window.partitionBy("category")
    seasonal_share = F.try_divide("typical", F.sum("typical").over(category_window))
    forecast = (
        F.sum("last_year_quantity").over(category_window) * growth * seasonal_share
    )
    return monthly_stats.filter("on_calendar").select(
        "category",
        F.make_date(F.lit(year), "month", F.lit(1)).alias("order_month"),
        "actual_quantity",
        "last_year_quantity",
        F.greatest(forecast, F.lit(0)).alias("forecast_quantity"),
    )
