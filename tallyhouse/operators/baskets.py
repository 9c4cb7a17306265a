"""Frequent itemset mining. The input is ``members``: a materialized DataFrame of distinct (basket, item) rows.

Pair generation is quadratic in basket size, and a single outlier basket can contain most of the catalogue.
Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids that cost while keeping counts exact: a pair
that occurs in ``n`` baskets is still found in the smallest of them when each item is excluded from its ``n - 1``
largest. A large basket therefore generates pairs only for items that occur in ``n - 1`` even larger baskets, and
is otherwise used only to verify candidate pairs. Items in fewer than ``n`` baskets are pruned first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import sum_or_zero
from tallyhouse.operators.joins import forget_partitioning, join_skew_aware, union_all
from tallyhouse.operators.spread import estimate_key_distribution, estimate_task_count
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.scratch import materialize, materialize_with_metric

# Maximum number of pairs per item and basket in a single task. Affects partitioning only; no pairs are dropped.
BLOCK_SIZE = 256

_BASKET_ITEM_COLUMNS = ["basket", "item"]


def _generate_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    # The output is much larger than the input, so force a sort-merge join even if one side could be broadcast.
    right_items = right.withColumnRenamed("item", "second").hint("merge")
    pairs = left.withColumnRenamed("item", "first").join(right_items, on)
    return pairs.filter(F.col("first") < F.col("second")).select(
        "basket", "first", "second"
    )


def _generate_pairs_by_block(members: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs, splitting each basket into blocks that run in parallel. Requires a ``size`` column."""
    num_blocks = F.ceil(F.col("size") / block_size)
    blocked = members.select(
        *_BASKET_ITEM_COLUMNS, F.pmod(F.xxhash64("item"), num_blocks).alias("block")
    )
    replicated = members.select(
        *_BASKET_ITEM_COLUMNS,
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    )
    # An explicit partition count prevents adaptive execution from coalescing the small input partitions.
    num_partitions = shuffle_tasks(members.sparkSession)
    on = ["basket", "block"]
    return _generate_pairs(
        blocked.repartition(num_partitions, *on),
        replicated.repartition(num_partitions, *on),
        on,
    )


def _with_prefix_filtered_pairs(
    pairs: DataFrame, large_members: DataFrame, suffix_len: int, block_size: int
) -> DataFrame:
    """Extend small-basket ``pairs`` to large baskets, using each item's ``suffix_len`` largest only for verification."""
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    suffix = materialize(
        large_members.withColumn("place", size_rank)
        .filter(F.col("place") <= suffix_len)
        .select(*_BASKET_ITEM_COLUMNS)
    )
    prefix = large_members.join(suffix, _BASKET_ITEM_COLUMNS, "left_anti")
    prefix_pairs = materialize(
        pairs.union(_generate_pairs_by_block(prefix, block_size))
    )
    candidates = materialize(prefix_pairs.select("first", "second").distinct())

    def verify_pairs(
        suffix_col: str, other_col: str, other_members: DataFrame
    ) -> DataFrame:
        unverified = candidates.join(
            suffix.withColumnRenamed("item", suffix_col), suffix_col
        )
        return unverified.join(
            other_members.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )

    # A basket in the suffix of both items is counted only once, under the first item.
    return union_all(
        [
            prefix_pairs,
            verify_pairs("first", "second", large_members),
            verify_pairs("second", "first", prefix),
        ]
    )


def _basket_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("basket").agg(F.count("*").alias("size"))


def _candidate_occurrences(
    members: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    """Return all (basket, first, second) rows for a superset of the pairs that meet ``min_support``.

    The partition count is based on the number of pairs, which Spark cannot infer from the input size.
    """
    size = F.col("size")
    baskets = estimate_key_distribution(members, "basket").per_key(
        members, _basket_sizes
    )
    # Aggregate small baskets into a count per size; keep basket IDs only for large ones.
    sizes = baskets.groupBy(
        F.when(size > block_size, F.col("basket")).alias("basket"), "size"
    ).count()
    pair_estimate = sum_or_zero(
        F.col("count") * size * F.least(size, F.lit(block_size))
    )
    sizes, (large_count, pair_count) = materialize_with_metric(
        sizes, F.array(F.count_if(size > block_size), pair_estimate)
    )
    num_partitions = estimate_task_count(members.sparkSession, pair_count)
    if not large_count:
        repartitioned = members.repartition(num_partitions, "basket")
        return _generate_pairs(repartitioned, repartitioned, ["basket"])
    large = sizes.filter(size > block_size).drop("count")
    small_members = forget_partitioning(
        members.join(large, "basket", "left_anti"), "basket"
    ).repartition(num_partitions, "basket")
    large_members = materialize(members.join(large, "basket"))
    return _with_prefix_filtered_pairs(
        _generate_pairs(small_members, small_members, ["basket"]),
        large_members,
        min_support - 1,
        block_size,
    )


def _drop_infrequent_items(members: DataFrame, min_support: int) -> DataFrame:
    frequent = materialize(
        _filter_by_min_support(members, ["item"], min_support).select("item")
    )
    return materialize(
        join_skew_aware(members, frequent, "item", salt="basket").select(
            *_BASKET_ITEM_COLUMNS
        )
    )


def frequent_pairs(
    members: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs (``first`` < ``second``) in at least ``min_support`` baskets, with the count in ``baskets``."""
    occurrences = _candidate_occurrences(
        _drop_infrequent_items(members, min_support), min_support, block_size
    )
    return _filter_by_min_support(occurrences, ["first", "second"], min_support)


def _filter_by_min_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    return (
        occurrences.groupBy(*keys)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def frequent_itemsets(
    members: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return frequent sets of two or more ``items`` as sorted arrays, with their support count in ``baskets``.

    Itemsets grow one item at a time, as in Eclat (Zaki, TKDE 2000): if two frequent itemsets differ only in their
    last item and share a basket, their union also occurs in it. Each level thus reduces to pair generation
    over itemsets, so a basket is never collected into a single row.
    """
    pairs = _candidate_occurrences(
        _drop_infrequent_items(members, min_support), min_support, block_size
    )
    occurrences = pairs.select("basket", F.array("first", "second").alias("items"))
    levels = []
    while True:
        frequent, count = materialize_with_metric(
            _filter_by_min_support(occurrences, ["items"], min_support), F.count("*")
        )
        levels.append(frequent)
        size = len(levels) + 1
        if count <= size:
            # A frequent itemset at the next level requires size + 1 frequent subsets at this level.
            return union_all(levels)
        prefix_members = occurrences.join(frequent, "items", "left_semi").select(
            F.struct("basket", F.slice("items", 1, size - 1).alias("prefix")).alias(
                "basket"
            ),
            F.col("items").alias("item"),
        )
        pairs = _candidate_occurrences(
            materialize(prefix_members), min_support, block_size
        )
        occurrences = pairs.select(
            "basket.basket", F.array_union("first", "second").alias("items")
        )
