"""Division and summation with explicit zero and null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero. The result is a bigint, or null for a zero divisor."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.when(divisor != 0, divisor)
    )


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: sum a column, treating nulls as 0."""
    return F.coalesce(F.sum(column), F.lit(0))
