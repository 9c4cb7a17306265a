"""Data quality checks. Each check returns its violations as rows, so an empty result means it passed.

Comparisons with null are not violations unless the check explicitly tests for nulls.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.functions.logic import all_of, any_of
from tallyhouse.functions.text import has_surrounding_spaces
from tallyhouse.operators.joins import lookup, union_labelled
from tallyhouse.operators.ordering import ascending
from tallyhouse.sources.scratch import materialize_with_metric


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``columns``, including nulls, with their ``row_count``."""
    return rows.groupBy(*columns).agg(F.count("*").alias("row_count"))


def value_domain(rows: DataFrame, column: str) -> DataFrame:
    """Return a categorical column's sorted values and their counts. This is a profile, not a list of violations."""
    return value_counts(rows, [column]).orderBy(*ascending([column]))


def key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    return value_counts(rows, keys).filter(
        (F.col("row_count") > 1) | any_of(map(F.isnull, keys))
    )


def duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``. A null key that occurs once is allowed."""
    return (
        value_counts(rows, keys)
        .filter(F.col("row_count") > 1)
        .withColumnRenamed("row_count", "duplicate_count")
    )


def untrimmed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with leading or trailing spaces in any of ``columns``."""
    return rows.filter(
        any_of(has_surrounding_spaces(F.col(column)) for column in columns)
    )


def negative_or_null(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is negative or null. Zero is allowed."""
    return rows.filter(F.isnull(column) | (F.col(column) < 0))


def out_of_order(
    rows: DataFrame, first_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return rows where ``first_col`` is greater than any of ``later_cols``."""
    return rows.filter(F.col(first_col) > F.least(first_col, *later_cols))


def out_of_range(
    rows: DataFrame, column: str, lower_bound: object, upper_bound: object
) -> DataFrame:
    """Return rows where ``column`` is outside the inclusive bounds."""
    return rows.filter(~F.col(column).between(lower_bound, upper_bound))


def inconsistent_measures(
    rows: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Return sorted, distinct measure combinations with a null or non-positive value, or amount != quantity * price."""
    measures = [amount, quantity, price]
    is_valid = all_of(F.col(name) > 0 for name in measures) & (
        F.col(amount) == F.try_multiply(quantity, price)
    )
    return (
        rows.filter(~is_valid.eqNullSafe(True))
        .select(*measures)
        .distinct()
        .orderBy(*ascending(measures))
    )


def _missing_integers(fact_keys: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Return distinct (key, value) pairs missing from ``dim_keys``, using 64-bit bitmaps to reduce the shuffle."""
    word_index = F.shiftright("value", 6).alias("word")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("value").bitwiseAND(63).cast("int")
    )
    bits = fact_keys.select("key", word_index, mask, F.lit(0)).union(
        dim_keys.select("key", word_index, F.lit(0), mask)
    )
    missing = (
        F.bit_or("used").bitwiseAND(F.bitwise_not(F.bit_or("known"))).alias("missing")
    )
    bitmaps = (
        bits.toDF("key", "word", "used", "known")
        .groupBy("key", "word")
        .agg(missing)
        .filter(F.col("missing") != 0)
    )
    bit_positions = bitmaps.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    value = F.shiftleft("word", 6) + F.col("place")
    return bit_positions.filter(F.getbit("missing", "place") == 1).select(
        "key", value.alias("value")
    )


def _find_orphan_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the fact table's distinct non-null (key, value) pairs that are missing from their dimension."""
    fact_keys = fact.unpivot([], list(dimensions), "key", "value").dropna()
    dim_keys = union_labelled(
        {key: df.select(F.col(key).alias("value")) for key, df in dimensions.items()},
        "key",
    )
    if all(
        isinstance(df.schema["value"].dataType, IntegralType)
        for df in (fact_keys, dim_keys)
    ):
        return _missing_integers(fact_keys, dim_keys.dropna())
    return fact_keys.distinct().join(dim_keys, ["key", "value"], "left_anti")


def find_orphan_rows(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return fact rows with any null or unmatched foreign key, with the dimension attributes appended.

    ``dimensions`` maps each key column to its dimension. Orphan keys are identified first, using only the
    distinct keys. There are usually few or none, so the fact table can be filtered without a shuffle,
    and only the orphan rows are joined to the dimensions.
    """
    orphan_keys, affected_keys = materialize_with_metric(
        _find_orphan_keys(fact, dimensions), F.collect_set("key")
    )
    flagged = fact
    orphan_conditions = [F.isnull(key) for key in dimensions]
    for key in affected_keys:
        flag = f"_{key}_dangles"
        orphan_values = orphan_keys.filter(F.col("key") == key).withColumnRenamed(
            "key", flag
        )
        flagged = lookup(flagged, orphan_values, key, [flag], right_on="value")
        orphan_conditions.append(F.isnotnull(flag))
    orphans = flagged.filter(any_of(orphan_conditions)).select(*fact.columns)
    for key, dimension in dimensions.items():
        attributes = [column for column in dimension.columns if column != key]
        orphans = lookup(orphans, dimension, key, attributes).select(
            *orphans.columns, *attributes
        )
    return orphans


def lookup_coverage(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return a one-row summary of a lookup's unmatched left rows, fan-out and unused right rows.

    Both sides are counted per key in a single aggregation, without running the join.
    """
    keys = left.select(left_key, F.lit(1), F.lit(0)).union(
        right.select(right_key, F.lit(0), F.lit(1))
    )
    counts = (
        keys.toDF("key", "lefts", "rights")
        .groupBy("key")
        .sum("lefts", "rights")
        .toDF("key", "lefts", "rights")
    )
    left_count = F.col("lefts")
    right_count = F.col("rights")
    is_matched = F.isnotnull("key") & (left_count > 0) & (right_count > 0)
    return counts.agg(
        sum_or_zero(left_count).alias("left_rows"),
        sum_or_zero(F.when(~is_matched, left_count)).alias("unmatched_rows"),
        sum_or_zero(F.when(is_matched & (right_count > 1), left_count)).alias(
            "multiplied_rows"
        ),
        sum_or_zero(F.when(is_matched, left_count * (right_count - 1))).alias(
            "extra_rows"
        ),
        sum_or_zero(F.when(~is_matched, right_count)).alias("unused_rows"),
    )
