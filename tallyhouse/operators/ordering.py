"""Global row numbers and running totals without moving all rows to a single partition.

A window without a partition key runs in a single task. Instead, rows are range-partitioned, sorted and
materialized to fix the partition boundaries. Each partition is then offset by the total of the preceding ones.
Only one value per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

_ROW_ID = "_row_id"

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last, following the warehouse convention."""
    return [F.asc_nulls_last(column) for column in columns]


def descending(columns: Sequence[str]) -> list[Column]:
    """Return descending sort expressions with nulls first, the reverse of :func:`ascending`."""
    return [F.desc_nulls_first(column) for column in columns]


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    # Including the source partition ID lets a large group of identical rows span several range partitions.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    ordered = partitioned.drop("_origin").sortWithinPartitions(*order_by)
    return materialize(ordered.withColumn(_ROW_ID, F.monotonically_increasing_id()))


def _partition_id() -> Column:
    return F.shiftright(_ROW_ID, _POSITION_BITS).cast("int")


def _compute_partition_offsets(
    materialized: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return a column with the sum of ``weight`` over all preceding partitions, and the grand total."""
    totals = dict(materialized.groupBy(_partition_id()).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return F.get(offset_array, _partition_id()), offsets[-1]


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a bigint column of consecutive row numbers from ``start``, e.g. for a surrogate key."""
    materialized = _materialize_range_partitions(df, order_by)
    offset, _ = _compute_partition_offsets(materialized, F.lit(1))
    position = F.col(_ROW_ID).bitwiseAND((1 << _POSITION_BITS) - 1)
    return materialized.select(
        (offset + position + start).alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add the cumulative sum (``running_total``) and overall sum (``grand_total``) of a non-null integer column."""
    materialized = _materialize_range_partitions(df, order_by)
    offset, grand_total = _compute_partition_offsets(materialized, F.col(value_col))
    window = (
        Window.partitionBy(_partition_id())
        .orderBy(_ROW_ID)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialized.select(
        *df.columns,
        (offset + F.sum(value_col).over(window)).alias("running_total"),
        F.lit(grand_total).cast("bigint").alias("grand_total"),
    )
