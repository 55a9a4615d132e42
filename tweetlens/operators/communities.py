"""Detect communities in an undirected graph by maximising modularity.

This is the Louvain method (Blondel et al., 2008) with synchronous updates: nodes move to the neighbouring community
with the highest modularity gain, then each community is contracted to one node and the process repeats. Unlike plain
label propagation, it does not let a few heavily mentioned accounts collapse the whole graph into one community.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64

from tweetlens.functions.tallies import sum_columns
from tweetlens.operators.graph import Graph, symmetrize_edges, laid_out
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize, materialize_and_measure, release

# Synchronous updates can make two neighbours swap communities indefinitely. To prevent this, on even iterations a node
# may only join a community whose volume exceeds its strength (ties broken by ID). On odd ones, 1 in N nodes is skipped.
_SKIP_MODULUS = 4


def _candidate_communities(graph: Graph, assignments: DataFrame) -> DataFrame:
    """Return one row per node and current or neighbouring ``community``, with the edge weight to it as ``ties``.

    ``volume`` is the total strength of the community's nodes, and ``inner`` is the node's self-loop weight.
    ``shards`` is non-null only for the node's current community.
    """
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    with_volume = join_aggregate(
        assignments.select("node", "shards", "strength", "community"),
        volumes,
        ["community"],
    )
    is_self_loop = col("source") == col("target")
    messages = graph.send(with_volume, "community", "volume").select(
        col("target").alias("node"),
        col("target_strength").alias("strength"),
        "community",
        "volume",
        when(~is_self_loop, col("weight")).alias("ties"),
        when(is_self_loop, col("weight")).alias("inner"),
    )
    return (
        with_volume.unionByName(messages, allowMissingColumns=True)
        .groupBy("node", "strength", "community", "volume")
        .agg(F.max("shards").alias("shards"), *sum_columns("ties", "inner"))
        .fillna(0, ["ties", "inner"])
    )


def _move_nodes(
    graph: Graph, assignments: DataFrame, total_weight: int, iteration: int
) -> tuple[DataFrame, float]:
    """Run one iteration of local moves. Return the new assignments and the modularity of the input assignments."""
    is_current = col("shards").isNotNull()
    strength_share = col("strength") / total_weight
    gain = col("ties") - strength_share * (
        col("volume") - when(is_current, col("strength")).otherwise(0)
    )
    is_active = pmod(xxhash64("node", lit(f"sweep {iteration}")), _SKIP_MODULUS) > 0
    exceeds_strength = struct("volume", "community") > struct("strength", "node")
    candidates = _candidate_communities(graph, assignments).filter(
        is_current | (is_active if iteration % 2 else exceeds_strength)
    )
    next_assignments = candidates.groupBy("node", "strength").agg(
        F.max("shards").alias("shards"),
        F.max(struct(gain, is_current, "community"))["community"].alias("community"),
        F.max(
            when(
                is_current, col("ties") + col("inner") - strength_share * col("volume")
            )
        ).alias("surplus"),
    )
    return materialize_and_measure(next_assignments, F.sum("surplus") / total_weight)


def _optimize_modularity(
    edges: DataFrame, total_weight: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Iterate from singleton communities until convergence. Return the best assignments and their modularity gain."""
    strengths = edges.groupBy("target").agg(F.sum("weight").alias("target_strength"))
    with laid_out(join_aggregate(edges, strengths, ["target"])) as graph:
        best_assignments = materialize(graph.nodes.withColumn("community", col("node")))
        assignments, initial_modularity = _move_nodes(
            graph, best_assignments, total_weight, 0
        )
        best_modularity = initial_modularity
        for iteration in count(1):
            next_assignments, modularity = _move_nodes(
                graph, assignments, total_weight, iteration
            )
            gain = modularity - best_modularity
            release(best_assignments if gain > 0 else assignments)
            if gain > 0:
                best_assignments, best_modularity = assignments, modularity
            if gain <= tolerance:
                release(next_assignments)
                return (
                    best_assignments.select("node", "community"),
                    best_modularity - initial_modularity,
                )
            assignments = next_assignments


def _map_to_communities(
    df: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their communities from ``assignments``."""
    mapping = assignments.select(
        col("node").alias(column), col("community").alias("_new")
    )
    return df.join(mapping, column).drop(column).withColumnRenamed("_new", column)


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def find_communities(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each ``node`` to a ``community``, identified by an arbitrary ID. Edge direction is ignored.

    Iteration stops when merging communities improves modularity by no more than ``tolerance``.
    """
    edges, total_weight = materialize_and_measure(
        _merge_parallel_edges(symmetrize_edges(edges)), F.sum("weight")
    )
    if not total_weight:
        return edges.select(
            col("source").alias("node"), col("source").alias("community")
        )
    membership, gain = assignments, _ = _optimize_modularity(
        edges, total_weight, tolerance
    )
    while gain > tolerance:
        edges = materialize(
            _merge_parallel_edges(
                _map_to_communities(
                    _map_to_communities(edges, "source", assignments),
                    "target",
                    assignments,
                )
            )
        )
        assignments, gain = _optimize_modularity(edges, total_weight, tolerance)
        membership = _map_to_communities(membership, "community", assignments)
    return membership
