"""Conversions of raw values to integers and dates. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

# Spark's casts also accept tabs, partial dates and trailing times, so the input must match these patterns as well.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def try_cast_string(text: Column, data_type: DataType) -> Column:
    """Cast a string to an integer type or a date, ignoring surrounding spaces.

    Integers must be ASCII digits with an optional sign and fit the type. Dates must be valid and in YYYY-MM-DD format.
    """
    parsed = text.try_cast(data_type)
    if data_type == DateType():
        return F.when(text.rlike(_DATE_PATTERN), parsed)
    # Nearly all integers round-trip to the same string, which is cheaper to check than the regex.
    return F.when(
        (parsed.cast("string") == text) | text.rlike(_INTEGER_PATTERN), parsed
    )


def date_from_integer(number: Column) -> Column:
    """Convert an eight-digit YYYYMMDD integer to a date.

    This runs three times on every order line, so it uses arithmetic instead of a date formatter.
    """
    year = (number / 10_000).cast("int")
    month = (number / 100).cast("int") % 100
    day = number % 100
    # make_date has no try_ variant for invalid dates, so build a TIMESTAMP_NTZ at midnight and cast it.
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(number.between(10_000_000, 99_999_999), midnight.cast("date"))


def is_impossible_date(number: Column) -> Column:
    """Check whether an integer has eight characters (including any sign) but is not a valid YYYYMMDD date."""
    return (F.length(number.cast("string")) == 8) & date_from_integer(number).isNull()


def conversion_error(column_name: str, raw_value: Column) -> Column:
    """Build an expression that fails the job, reporting the column and the value that could not be converted."""
    return F.raise_error(
        F.concat(F.lit(f"Cannot convert {column_name}: "), raw_value.cast("string"))
    )


def cast_string_or_fail(column_name: str, data_type: DataType) -> Column:
    """Cast like :func:`try_cast_string`, but fail the job if a non-null value cannot be converted."""
    text = F.col(column_name)
    return F.when(
        text.isNotNull(),
        F.coalesce(
            try_cast_string(text, data_type), conversion_error(column_name, text)
        ),
    )
