"""Shipping lead times, late shipments and order backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start


def _percentile_days(percentile: int) -> Column:
    return F.min(
        F.when(
            F.col("lines_so_far") * 100 >= F.col("all_lines") * percentile,
            F.col("days"),
        )
    )


def shipping_performance(fact: DataFrame) -> DataFrame:
    """Summarize days to ship and late order lines per ``country`` and order month.

    Lines shipped before their order date are excluded. The median and 95th percentile are exact. They are computed
    from a histogram of days to ship, so each window partition has only a few rows, even for the largest country.
    """
    ship_date = F.col("shipping_date")
    shipped_lines = fact.filter(ship_date >= F.col("order_date"))
    group_cols = month_start("order_date").alias("order_month"), F.datediff(
        ship_date, "order_date"
    ).alias("days")
    histogram = shipped_lines.groupBy("country", *group_cols).agg(
        F.count("*").alias("lines"),
        F.count_if(ship_date > F.col("due_date")).alias("late"),
    )
    window = Window.partitionBy("country", "order_month")
    cumulative_histogram = histogram.withColumns(
        {
            "lines_so_far": F.sum("lines").over(window.orderBy("days")),
            "all_lines": F.sum("lines").over(window),
        }
    )
    return cumulative_histogram.groupBy("country", "order_month").agg(
        F.sum("lines").alias("shipped_lines"),
        F.sum("late").alias("late_lines"),
        (F.sum(F.col("days") * F.col("lines")) / F.sum("lines")).alias("avg_days"),
        _percentile_days(50).alias("median_days"),
        _percentile_days(95).alias("p95_days"),
    )


def daily_order_backlog(fact: DataFrame, as_of: date) -> DataFrame:
    """Summarize unshipped order lines per ``category`` and day up to ``as_of``, omitting days with no backlog.

    A line with no shipping date stays open, and an open line is overdue from the day after its due date. Each line
    emits deltas only on the dates its state changes; running totals are then forward-filled between those dates.
    """
    order_date = F.col("order_date")
    end_exclusive = F.date_add(F.lit(as_of), 1)
    closed_on = F.least("shipping_date", end_exclusive)
    overdue_from = F.greatest(order_date, F.date_add("due_date", 1))
    becomes_overdue = (F.isnotnull("due_date") & (overdue_from < closed_on)).cast("int")
    amount = F.coalesce("sales_amount", F.lit(0)).cast("bigint")
    is_unshipped = F.isnull("shipping_date").cast("int")
    measures = "open_lines", "open_sales", "overdue_lines", "no_ship_date_lines"

    def event(day: Column, open_delta: int, overdue_delta: int) -> Column:
        deltas = (
            F.lit(open_delta),
            open_delta * amount,
            overdue_delta * becomes_overdue,
            open_delta * is_unshipped,
        )
        return F.struct(
            day.alias("day"),
            *(delta.alias(name) for delta, name in zip(deltas, measures, strict=True)),
        )

    backlog_lines = fact.filter(order_date < closed_on)
    events = F.array(
        event(order_date, 1, 0),
        event(F.least(overdue_from, closed_on), 0, 1),
        event(closed_on, -1, -1),
    )
    daily_deltas = (
        backlog_lines.select("category", F.inline(events))
        .groupBy("category", "day")
        .sum(*measures)
    )

    window = Window.partitionBy("category").orderBy("day")
    running_totals = (
        F.sum(f"sum({name})").over(window).alias(name) for name in measures
    )
    intervals = daily_deltas.select(
        "category", "day", F.lead("day").over(window).alias("until"), *running_totals
    )
    day_offset = F.explode(F.sequence(F.lit(0), F.datediff("until", "day") - 1))
    backlog = intervals.filter(F.col("open_lines") > 0).withColumn("offset", day_offset)
    return backlog.select(
        "category", F.date_add("day", "offset").alias("backlog_date"), *measures
    )
