"""Skew-aware shuffles that keep partition sizes stable regardless of table size and hot keys.

Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort or hash narrow rows.
This module sizes them by row count. Hot keys are detected by sampling, which affects partitioning but never results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_with_metric

ROWS_PER_TASK = 1_000_000

# Approximate row count at which a key is considered hot.
ROWS_PER_SLICE = 100_000
_SAMPLED_PER_SLICE = 100

SLICE = "_slice"

Transform = Callable[[DataFrame], DataFrame]


def estimate_task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count that uses every core and limits each task to roughly ``ROWS_PER_TASK`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


@dataclass(frozen=True)
class KeyDistribution:
    """A table's estimated row count (``rows``) and the ``hot`` values of its ``key``, which may include null."""

    key: str
    rows: float
    hot: DataFrame | None

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            F.broadcast(self.hot), F.col(self.key).eqNullSafe(F.col("_hot")), "left"
        ).drop("_hot")

    def _shuffled(self, salted: DataFrame) -> DataFrame:
        keys = [self.key] if self.hot is None else [self.key, SLICE]
        return salted.repartition(
            estimate_task_count(salted.sparkSession, self.rows), *keys
        )

    def sliced(self, rows: DataFrame, *salt: Column | str) -> DataFrame:
        """Add the salt bucket column ``SLICE``, derived from a hash of ``salt`` for hot keys and 0 otherwise."""
        if self.hot is None:
            return rows.withColumn(SLICE, F.lit(0))
        salt_bucket = F.pmod(F.xxhash64(*salt), F.coalesce("_slices", F.lit(1)))
        return self._with_slices(rows).withColumn(SLICE, salt_bucket).drop("_slices")

    def in_every_slice(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (``SLICE``) of its key, for joining to :meth:`sliced` rows."""
        if self.hot is None:
            return rows.withColumn(SLICE, F.lit(0))
        salt_buckets = F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1)
        return (
            self._with_slices(rows)
            .withColumn(SLICE, F.explode(salt_buckets))
            .drop("_slices")
        )

    def dealt(self, rows: DataFrame, *salt: Column | str) -> DataFrame:
        """Salt and repartition rows so that grouping by key and ``SLICE`` needs no further shuffle."""
        return self._shuffled(self.sliced(rows, *salt))

    def joined(
        self, rows: DataFrame, right: DataFrame, *salt: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join against ``right``, which should have few rows per key."""
        replicated = self._shuffled(self.in_every_slice(right))
        return (
            self.dealt(rows, *salt).join(replicated, [self.key, SLICE], how).drop(SLICE)
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        if self.hot is None:
            return rows.filter(F.lit(False))
        return self._with_slices(rows).filter(F.isnotnull("_slices")).drop("_slices")

    def per_key(
        self,
        rows: DataFrame,
        transform: Transform,
        hot_transform: Transform | None = None,
    ) -> DataFrame:
        """Repartition by key once, then apply a ``transform`` that processes each key independently.

        Hot keys skip the repartition so Spark can partially aggregate them, using ``hot_transform`` if provided.
        """
        num_partitions = estimate_task_count(rows.sparkSession, self.rows)
        if self.hot is None:
            return transform(rows.repartition(num_partitions, self.key))
        non_hot = self._with_slices(rows).filter(F.isnull("_slices")).drop("_slices")
        return transform(non_hot.repartition(num_partitions, self.key)).unionByName(
            (hot_transform or transform)(self.hot_rows(rows))
        )


def estimate_key_distribution(rows: DataFrame, key: str) -> KeyDistribution:
    """Estimate key skew by sampling the column in one scan. ``rows`` should be materialized or cheap to compute."""
    fraction = _SAMPLED_PER_SLICE / ROWS_PER_SLICE
    sampled = (
        rows.select(F.col(key).alias("_hot"))
        .sample(fraction, seed=0)
        .groupBy("_hot")
        .count()
    )
    num_buckets = F.ceil(F.col("count") / _SAMPLED_PER_SLICE)
    counts, (total, hot_key_count) = materialize_with_metric(
        sampled, F.array(F.sum("count"), F.count_if(num_buckets > 1))
    )
    hot_keys = (
        counts.filter(num_buckets > 1).select("_hot", num_buckets.alias("_slices"))
        if hot_key_count
        else None
    )
    return KeyDistribution(key, (total or 0) / fraction, hot_keys)


def distinct_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows from a mostly unique table, repartitioning by ``key`` to avoid map-side hash aggregation."""
    return estimate_key_distribution(rows, key).per_key(rows, DataFrame.distinct)
