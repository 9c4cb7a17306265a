"""Lookup joins, semi-joins, anti-joins and unions.

Spark broadcasts a side that is below the broadcast threshold. Otherwise it shuffles both sides, and adaptive
query execution (AQE) splits left partitions skewed by hot or null keys. Some joins here salt keys explicitly
to handle skew that AQE misses.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import all_of
from tallyhouse.operators.spread import ROWS_PER_TASK, SLICE, estimate_key_distribution
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Salt buckets are sized at a fraction of the average partition, since several may hash to the same task.
_SLICES_PER_TASK = 4
_MIN_SLICE_ROWS = 100


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: str,
    columns: Sequence[str],
    right_on: str | None = None,
) -> DataFrame:
    """Left join ``columns`` from ``right`` using the join key ``on``. Pass ``right_on`` if the key names differ.

    Unmatched rows are kept with nulls. Null keys never match, and multiple matches produce one row each.
    """
    return left.join(
        right.select(F.col(right_on or on).alias(on), *columns), on, "left"
    )


def is_broadcast(rows: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return keys needing multiple salt buckets (``_slices``) and their count (under ``_SLICES_PER_TASK`` per task)."""
    bucket_size = (
        rows.count() // (shuffle_tasks(rows.sparkSession) * _SLICES_PER_TASK) + 1
    )
    bucket_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / max(bucket_size, _MIN_SLICE_ROWS)).alias("_slices")
    )
    return materialize_with_metric(
        bucket_counts.filter(F.col("_slices") > 1), F.count("*")
    )


def _lookup_skew_aware(
    left: DataFrame,
    lookup_df: DataFrame,
    on: str,
    origin: DataFrame,
    salt: Sequence[str],
) -> DataFrame:
    distribution = estimate_key_distribution(origin, on)
    if distribution.rows > shuffle_tasks(left.sparkSession) * ROWS_PER_TASK:
        return distribution.joined(left, lookup_df, *salt, how="left")
    if distribution.hot is None:
        return left.join(lookup_df, on, "left")
    return (
        distribution.sliced(left, *salt)
        .join(distribution.in_every_slice(lookup_df), [on, SLICE], "left")
        .drop(SLICE)
    )


def lookup_all(
    left: DataFrame,
    right: DataFrame,
    on: str,
    columns: Sequence[str],
    right_on: str,
    origin: DataFrame | None = None,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Run a :func:`lookup` against a materialized table, or a projection of one, whose keys may be heavily skewed.

    Spark never splits the right side of a left join, so hot keys are salted on the right and only their left
    rows are replicated to each salt bucket. With no hot keys, or with a broadcast join, this is a plain lookup.

    Spark splits a left partition only once it reaches hundreds of megabytes compressed. To handle left-side skew
    earlier, pass ``origin``, a source table from which the left keys are cheap to read. Its hot keys are then
    salted using the left's ``salt`` columns, and the partition count scales with the row count.
    """
    lookup_df = right.select(F.col(right_on).alias(on), *columns).filter(
        F.isnotnull(on)
    )
    if is_broadcast(lookup_df):
        return lookup(left, lookup_df, on, columns)
    hot_keys, hot_key_count = _hot_keys(lookup_df, on)
    if not hot_key_count:
        return (
            lookup(left, lookup_df, on, columns)
            if origin is None
            else _lookup_skew_aware(left, lookup_df, on, origin, salt)
        )
    num_buckets = F.coalesce("_slices", F.lit(1))
    salt_bucket = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), num_buckets
    ).alias("_slice")
    salted = lookup_df.join(F.broadcast(hot_keys), on, "left").select(
        on, salt_bucket, *columns, F.lit(True).alias("_matched")
    )
    replicated = left.join(F.broadcast(hot_keys), on, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    joined = replicated.join(salted, [on, "_slice"], "left").filter(
        F.col("_matched") | F.isnull("_slices")
    )
    return joined.drop("_slice", "_slices", "_matched")


def join_skew_aware(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt: str
) -> DataFrame:
    """Join two materialized tables by broadcast or a salted shuffle. ``lookup_df`` must be unique by ``key``."""
    return (
        rows.join(lookup_df, key)
        if is_broadcast(lookup_df)
        else estimate_key_distribution(rows, key).joined(rows, lookup_df, salt)
    )


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt: Column
) -> DataFrame:
    """Run a null-safe inner join, salted by a hash of ``salt``. ``lookup_df`` must be unique by ``key``.

    Spark detects skew by size in bytes, so it misses hot keys whose narrow rows compress well.
    Each lookup row is replicated only to the salt buckets its key uses, avoiding needless copies for rare keys.
    """
    num_buckets = shuffle_tasks(rows.sparkSession) * _SLICES_PER_TASK
    salted = rows.withColumn("_slice", F.pmod(F.xxhash64(salt), F.lit(num_buckets)))
    buckets = salted.select(key, "_slice").distinct().toDF("_used_key", "_used_slice")
    same_key = F.col(key).eqNullSafe(F.col("_used_key"))
    replicated = materialize(buckets.join(lookup_df, same_key).drop(key))
    return salted.join(
        replicated, same_key & (F.col("_slice") == F.col("_used_slice"))
    ).drop("_slice", *buckets.columns)


def forget_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Return the same rows, but hide their partitioning by ``key`` from the query planner.

    Consecutive joins on the same key share a shuffle, which disables skew handling for both. Call this
    between them to force separate shuffles. It adds no cost to broadcast joins.
    """
    return rows.withColumn(key, F.when(F.isnotnull(key), F.col(key)))


def _filter_by_membership(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        right_keys,
        all_of(F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys),
        how,
    )


def semi_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` occur in ``right``, using null-safe equality."""
    return _filter_by_membership(rows, right, keys, "left_semi")


def anti_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` do not occur in ``right``, using null-safe equality."""
    return _filter_by_membership(rows, right, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Like :func:`union_all`, with each DataFrame's name in a leading column called ``label``."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()
    )
