"""Iterative algorithms on undirected graphs, checkpointed to shared storage for cheap recovery from executor loss."""

from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize, materialize_with_metric, release

# Number of salt buckets for a node's edges when computing its minimum neighbour.
_SLICES = 256

# Maximum number of edges per node that a single PageRank task processes.
_EDGES_PER_SLICE = 100_000
_CHECKPOINT_INTERVAL = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into (node, neighbour) rows in both directions. The first two columns are the endpoints."""
    src, dst, *attributes = edges.columns
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in ((src, dst), (dst, src))
    ]
    return edges.select(F.inline(F.array(*directions)), *attributes)


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each node and its neighbours, salting to avoid skew on high-degree nodes."""
    salted = directed_edges.withColumn(
        "slice", F.pmod(F.xxhash64("neighbour"), F.lit(_SLICES))
    )
    bucket_minimums = salted.groupBy("node", "slice").agg(
        F.min(F.least("node", "neighbour")).alias("smallest")
    )
    node_minimums = bucket_minimums.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy("node"))
    )
    return salted.join(node_minimums, ["node", "slice"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return edges_to_larger.select(
        "neighbour", "smallest", F.col("smallest") != F.col("node")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    changed = F.col("neighbour") != F.col("smallest")
    return _with_min_neighbour(edges).select(
        F.when(changed, F.col("neighbour")).otherwise(F.col("node")),
        "smallest",
        changed,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the smallest reachable node.

    Component roots are omitted from the output. The large-star and small-star steps (Kiveris et al.,
    SoCC 2014) alternate until neither changes an edge. They shorten long paths quickly without adding edges.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "neighbour"
    )
    current = materialize(
        edges.select(*endpoints).filter(F.col("node") != F.col("neighbour")).distinct()
    )
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        previous = current
        relinked = step(previous.select("node", "neighbour")).toDF(
            "node", "neighbour", "moved"
        )
        deduplicated = relinked.groupBy("node", "neighbour").agg(
            F.bool_or("moved").alias("moved")
        )
        current, changed_count = materialize_with_metric(
            deduplicated, F.count_if("moved")
        )
        release(previous)
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
        if unchanged_steps == 2:
            return current.select("node", F.col("neighbour").alias("component"))


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_slice: int = _EDGES_PER_SLICE,
) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its degree (``neighbours``) and ``score``.

    ``edges`` has two endpoint columns followed by a positive ``weight``. Initial scores are uniform. To avoid
    skew, a high-degree node's edges are salted and its score is replicated to each salt bucket.
    """
    materialized_edges = materialize(edges)
    directed_edges = _symmetrize_edges(materialized_edges)
    degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("total_weight")
    )
    nodes, node_count = materialize_with_metric(degrees, F.count("*"))
    uniform_score = 1 / max(node_count, 1)
    num_buckets = F.ceil(F.col("neighbours") / edges_per_slice)

    outgoing = directed_edges.join(nodes, "node").select(
        F.col("node").alias("source"),
        F.pmod(F.xxhash64("neighbour"), num_buckets).alias("slice"),
        F.col("neighbour").alias("node"),
        (F.col("weight") / F.col("total_weight")).alias("share"),
    )
    # Store the target's degree on each link to avoid joining the node table in every iteration.
    links = materialize(outgoing.join(nodes.select("node", "neighbours"), "node"))
    release(materialized_edges)

    message_cols = (
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("slice"),
        "score",
    )
    new_score = (
        (1 - damping) * uniform_score + damping * F.sum(F.col("score") * F.col("share"))
    ).alias("score")
    scores = nodes.select("node", "neighbours", F.lit(uniform_score).alias("score"))
    checkpoint = nodes
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            release(checkpoint)
            checkpoint = scores
        scores = (
            links.join(scores.select(*message_cols), ["source", "slice"])
            .groupBy("node", "neighbours")
            .agg(new_score)
        )
    return scores
