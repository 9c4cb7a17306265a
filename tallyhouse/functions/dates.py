"""Calendar arithmetic in completed units, independent of the session's time zone.

Spark's ``months_between`` treats 31 January to 28 February as a whole month. Here a month is only complete
once the same day of the month is reached, which is how age and customer tenure are counted.
"""

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

RecencyUnit = Literal["months", "day_part"]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def completed_months(start: Column, end: Column) -> Column:
    """Count whole months from ``start`` to ``end``. The result is negative if ``end`` is earlier."""
    # Dividing by 32 keeps the day difference below one month, so truncation drops the incomplete month.
    day_diff = F.dayofmonth(end) - F.dayofmonth(start)
    return (month_index(end) - month_index(start) + day_diff / 32).cast("int")


def day_part(start: Column, end: Column) -> Column:
    """Count the days remaining after :func:`completed_months`, using the length of the earlier date's month."""
    earlier = F.least(start, end)
    later = F.greatest(start, end)
    day_diff = F.dayofmonth(later) - F.dayofmonth(earlier)
    remaining_days = F.when(
        day_diff < 0, day_diff + F.dayofmonth(F.last_day(earlier))
    ).otherwise(day_diff)
    return F.when(start <= end, remaining_days).when(start > end, -remaining_days)


def age_years(birthdate: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``."""
    return (completed_months(birthdate, F.lit(as_of)) / 12).cast("int")


def recency(last_date: Column, as_of: date, unit: RecencyUnit = "months") -> Column:
    """Return the time from ``last_date`` to ``as_of`` as completed months, or as only the remaining days."""
    diff_func = {"months": completed_months, "day_part": day_part}[unit]
    return diff_func(last_date, F.lit(as_of))


def lifespan_months(date_col: Column) -> Column:
    """Aggregate function: count completed months between a group's earliest and latest dates."""
    return completed_months(F.min(date_col), F.max(date_col))


def year_before(reference_date: date) -> date:
    """Return the same date one year earlier, mapping 29 February to the 28th."""
    if (reference_date.month, reference_date.day) == (2, 29):
        reference_date -= timedelta(days=1)
    return reference_date.replace(year=reference_date.year - 1)
