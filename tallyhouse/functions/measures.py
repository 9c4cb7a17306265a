"""Cleansing and averaging of sales measures. Monetary amounts are in whole currency units."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import integer_divide


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price. If either is null, fall back to ``amount`` when it is positive."""
    return F.coalesce(
        quantity * F.abs(price.cast("bigint")), F.when(amount > 0, amount)
    )


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if it is positive; otherwise derive it as amount per unit, truncated."""
    return F.when(price > 0, price).otherwise(integer_divide(amount, quantity))


def avg_per_order(total: Column, order_count: Column, zero_when: Column) -> Column:
    """Return the truncated average per order: 0 if ``zero_when`` is true, otherwise null if there are no orders."""
    return F.when(zero_when, 0).otherwise(integer_divide(total, order_count))


def per_month(total: Column, lifespan: Column) -> Column:
    """Return the unrounded monthly average over a lifespan. A lifespan under one month counts as one."""
    return total / F.when(lifespan == 0, 1).otherwise(lifespan)


def avg_unit_price(amount: Column, quantity: Column) -> Column:
    """Aggregate function: return the unweighted mean unit price, rounded half away from zero to one decimal.

    Floating-point error can round a tie the wrong way, and decimal division on every row is slow. Integer parts
    are therefore summed exactly, the rare fractional parts separately, and decimals are used only once per group.
    """
    nonzero_quantity = F.when(quantity != 0, quantity)
    integer_part = integer_divide(amount, quantity)
    fractional_sum = F.sum(amount % nonzero_quantity / nonzero_quantity).cast(
        "decimal(24,9)"
    )
    return F.round(
        (F.sum(integer_part) + fractional_sum) / F.count(integer_part), 1
    ).cast("double")
