"""Operators for versioned records: deduplication, validity intervals and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import ascending, descending

# Number of salt buckets for rows with the same key and start date.
_SLICES = 256


def _nulls_last(columns: Sequence[str]) -> list[Column]:
    """Build struct fields that sort like ``ascending(columns)``, since structs sort nulls first by default."""
    return [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]


def latest_per_key(df: DataFrame, keys: Sequence[str], dated_by: str) -> DataFrame:
    """Return the latest record for each key, treating a null date as the latest.

    Ties are broken by the smallest values in the other columns, so the result is independent of input order.
    Using an aggregation reduces hot keys before the shuffle and also supports streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*keys, dated_by)]
    sort_key = F.struct(
        (-F.unix_date(dated_by)).alias("_age"), *_nulls_last(other_cols), dated_by
    )
    latest = df.groupBy(*keys).agg(F.min(sort_key).alias("_winner"))
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def close_validity_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreak: Sequence[str],
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or to null if there is no next start date.

    Versions are ordered by ``start``, then ``tiebreak``. A single window per key would send a hot key to
    one task, so the rows are salted first. A row that is not the last for its date and salt bucket is
    superseded on the same day and can be closed within that bucket. Only the remaining rows, at most one per
    date and bucket, go through the per-key window.
    """
    salt_bucket = F.pmod(F.xxhash64(*tiebreak, F.spark_partition_id()), F.lit(_SLICES))
    day_window = Window.partitionBy(*keys, start, "_slice").orderBy(
        *descending(tiebreak)
    )
    salted = versions.withColumn("_slice", salt_bucket)
    flagged = salted.withColumn(
        "_stays_in", F.when(F.row_number().over(day_window) > 1, F.col("_slice"))
    )

    history_window = Window.partitionBy(*keys, "_stays_in").orderBy(
        *ascending([start, *tiebreak])
    )
    next_start = F.when(
        F.isnull("_stays_in"), F.lead(start).over(history_window)
    ).otherwise(F.col(start))
    return flagged.withColumn(end, F.date_sub(next_start, 1)).drop(
        "_slice", "_stays_in"
    )


def current_rows(versions: DataFrame, end: str) -> DataFrame:
    """Return the current versions, whose ``end`` date is null."""
    return versions.filter(F.isnull(end))


def join_as_of(
    daily_df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    precedence: Sequence[str],
) -> DataFrame:
    """Add ``value_col`` to each row of ``daily_df`` from its key's latest version starting on or before that date.

    Both inputs must have the ``key`` and ``date_col`` columns. Versions with a null date are ignored, and
    same-day ties are broken by the highest ``precedence``. The inputs are unioned into one timeline instead of
    being joined. Aggregate ``daily_df`` to one row per key and date first, so that window partitions are
    bounded by the number of dates, even for hot keys.
    """
    latest_version = F.max_by(F.struct(value_col), F.struct(*_nulls_last(precedence)))
    changes = (
        versions.dropna(subset=[key, date_col])
        .groupBy(key, date_col)
        .agg(latest_version.alias("_version"))
    )
    timeline = daily_df.unionByName(changes, allowMissingColumns=True)
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_version = F.last("_version", ignorenulls=True).over(window)
    return (
        timeline.withColumn(value_col, effective_version[value_col])
        .filter(F.isnull("_version"))
        .drop("_version")
    )
