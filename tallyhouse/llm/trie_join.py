"""Link 64-bit fingerprints within a given Hamming distance using a self-join on their binary trie.

Pairs of nodes at the same depth are traversed together, accumulating the Hamming distance between their paths.
A pair and its descendants are pruned once that distance exceeds the budget. Spark traverses the top of the trie
with joins and keeps splitting oversized nodes; a task then traverses each remaining pair of small subtries.

Fingerprints within distance k differ by at most k // 2 bits in at least one of their halves. The join therefore
uses two tries, each starting with a different half and applying the smaller budget to it. This loses no matches
and leaves far fewer candidate pairs in the wide upper levels.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import slice_by_size
from tallyhouse.llm.workers import ship_package
from tallyhouse.operators.joins import union_all
from tallyhouse.session import shuffle_tasks
from tallyhouse.sources.scratch import materialize, materialize_with_metric
from tallyhouse.sources.tables import literal_table

_BITS = 64
_HALF = _BITS // 2

# Number of trie levels traversed per round of joins.
_STRIDE = 4

# Batch sizes that limit per-task memory use.
_PATHS_PER_WALK = 1 << 16
_PAIRS_PER_STEP = 1 << 15


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF else max_distance


def _find_close_leaf_pairs(
    paths: np.ndarray, root_pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse pairs of subtries to their leaves and yield the indices of path pairs within ``max_distance``.

    A node is a range of sorted ``paths``. Each column of ``root_pairs`` holds two ranges and their prefix distance.
    """

    @cache
    def cumulative_zero_counts(depth: int) -> np.ndarray:
        return np.append(0, np.cumsum(paths >> (_BITS - 1 - depth) & 1 == 0)).astype(
            np.int32
        )

    stack = [(0, root_pairs)]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(paths[left] ^ paths[right]) <= max_distance
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        left, left_end, right, right_end, distance = pairs[:, ~is_leaf_pair]
        zeros = cumulative_zero_counts(depth)
        left_split = left + zeros[left_end] - zeros[left]
        right_split = right + zeros[right_end] - zeros[right]
        children = np.hstack(
            [
                (left, left_split, right, right_split, distance),
                (left, left_split, right_split, right_end, distance + 1),
                (left_split, left_end, right, right_split, distance + 1),
                (left_split, left_end, right_split, right_end, distance),
            ]
        )
        left, left_end, right, right_end, distance = children
        is_valid_pair = (left < left_end) & (right < right_end) & (left <= right)
        children = children[
            :, is_valid_pair & (distance <= _distance_budget(depth + 1, max_distance))
        ]
        for start in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_STEP]))


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. ``root`` maps each element to the smallest member of its set."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root[:] = root[root]


def _find_spanning_edges(pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    subtries = pa.concat_arrays([pairs["left_paths"], pairs["right_paths"]])
    paths = subtries.flatten().to_numpy().view(np.uint64)
    sizes = subtries.value_lengths().to_numpy()
    left, right = np.split(
        np.stack([np.cumsum(sizes) - sizes, np.cumsum(sizes)]), 2, axis=1
    )
    right = np.where(paths[left[0]] == paths[right[0]], left, right)
    root_pairs = np.vstack([left, right, np.zeros(len(pairs))]).astype(np.int32)

    is_swapped = np.repeat(np.tile(pairs["trie"].to_numpy(), 2), sizes) == 1
    fingerprints, vertex_ids = np.unique(
        np.where(is_swapped, paths << _HALF | paths >> _HALF, paths),
        return_inverse=True,
    )
    root = np.arange(len(fingerprints))
    for left_idx, right_idx in _find_close_leaf_pairs(paths, root_pairs, max_distance):
        _union_sets(root, vertex_ids[left_idx], vertex_ids[right_idx])
    is_non_root = root != np.arange(len(root))
    fingerprints = fingerprints.view(np.int64)
    return pa.record_batch(
        {
            "fingerprint": fingerprints[is_non_root],
            "other": fingerprints[root[is_non_root]],
        }
    )


def _walk_subtries(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            batch["left_paths"].value_lengths().to_numpy()
            + batch["right_paths"].value_lengths().to_numpy()
        )
        for row_slice in slice_by_size(sizes, _PATHS_PER_WALK):
            yield _find_spanning_edges(batch[row_slice], max_distance)


def _node_at(depth: int) -> Column:
    return F.shiftrightunsigned("path", _BITS - depth)


def _expand_child_pairs(parents: DataFrame, paths: DataFrame, budget: int) -> DataFrame:
    """Expand parent pairs into child pairs within the distance budget. ``size`` is the larger child's leaf count."""
    nodes = paths.groupBy("trie", "node").count()
    pairs = parents.select(
        "trie",
        F.col("left").alias("left_parent"),
        F.col("right").alias("right_parent"),
        "distance",
    )
    for side in ("left", "right"):
        children = nodes.select(
            "trie", F.shiftrightunsigned("node", _STRIDE), "node", "count"
        )
        pairs = pairs.join(
            children.toDF("trie", f"{side}_parent", side, f"{side}_size"),
            ["trie", f"{side}_parent"],
        )
    distance = F.col("distance") + F.bit_count(
        F.col("left").bitwiseXOR(F.col("right")).bitwiseAND(2**_STRIDE - 1)
    )
    is_symmetric_duplicate = (F.col("left_parent") == F.col("right_parent")) & (
        F.col("left") > F.col("right")
    )
    size = F.greatest("left_size", "right_size")
    return pairs.filter(~is_symmetric_duplicate & (distance <= budget)).select(
        "trie", "left", "right", distance.alias("distance"), size.alias("size")
    )


def _materialize_descendant_paths(paths: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialize the paths under the nodes in ``pairs``, so deeper levels do not recompute all earlier joins."""
    nodes = pairs.select("trie", F.explode(F.array("left", "right")).alias("node"))
    return materialize(paths.join(nodes, ["trie", "node"], "left_semi"))


def _with_subtries(pairs: DataFrame, paths: DataFrame) -> DataFrame:
    subtries = paths.groupBy("trie", "node").agg(F.sort_array(F.collect_list("path")))
    for side in ("left", "right"):
        pairs = pairs.join(subtries.toDF("trie", side, f"{side}_paths"), ["trie", side])
    return pairs


def find_connecting_edges(
    fingerprints: DataFrame, max_distance: int, subtrie_size: int = 4096
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. Tasks reduce their matching pairs to a
    spanning forest, so the edge count for a cluster of near-duplicates is linear in its size rather than
    quadratic. Each subtrie sent to a task has at most ``subtrie_size`` leaves.
    """
    if max_distance < 0 or subtrie_size < 1:
        raise ValueError(
            "max_distance must not be negative, and subtrie_size must be positive"
        )
    spark = fingerprints.sparkSession
    fingerprint = F.col("fingerprint")
    ship_package(spark)
    halves_swapped = F.shiftleft(fingerprint, _HALF).bitwiseOR(
        F.shiftrightunsigned(fingerprint, _HALF)
    )
    paths = fingerprints.select(
        F.posexplode(F.array(fingerprint, halves_swapped)).alias("trie", "path")
    )
    large_pairs = literal_table(
        spark,
        [(0, 0, 0, 0), (1, 0, 0, 0)],
        "trie int, left bigint, right bigint, distance int",
    )
    is_large = F.col("size") > subtrie_size
    small_pair_dfs = []
    for depth in range(_STRIDE, _BITS + 1, _STRIDE):
        paths = paths.withColumn("node", _node_at(depth))
        children = _expand_child_pairs(
            large_pairs, paths, _distance_budget(depth, max_distance)
        )
        pairs, is_large_flags = materialize_with_metric(
            children, F.collect_set(is_large)
        )
        small_pairs = pairs.filter(~is_large)
        large_pairs = pairs.filter(is_large)
        if not any(is_large_flags):
            small_pair_dfs.append(_with_subtries(small_pairs, paths))
            break
        if not all(is_large_flags):
            small_pair_dfs.append(
                _with_subtries(
                    small_pairs, _materialize_descendant_paths(paths, small_pairs)
                )
            )
            paths = _materialize_descendant_paths(paths, large_pairs)

    # Compute cost depends on the pairs' contents, not their size in bytes, so Spark must not coalesce these partitions.
    repartitioned = union_all(small_pair_dfs).repartition(
        shuffle_tasks(spark), "trie", "left", "right"
    )
    walk = partial(_walk_subtries, max_distance=max_distance)
    return repartitioned.select("trie", "left_paths", "right_paths").mapInArrow(
        walk, "fingerprint bigint, other bigint"
    )
