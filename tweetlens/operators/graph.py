"""Iterative graph algorithms implemented as joins and aggregations.

Edges have the columns ``source``, ``target`` and ``weight``. No algorithm collects a node's full adjacency list, and
each checkpoints its state to shared storage, so losing an executor recomputes at most a few iterations.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize, materialize_and_measure, release

EDGES_PER_SHARD = 50_000
EDGES_PER_PARTITION = 2_000_000

# Checkpoint interval for iterations that need no driver-side result and can be chained in one query plan.
_ITERATIONS_PER_WRITE = 5


@dataclass(frozen=True)
class Graph:
    """A graph partitioned for iterative message passing.

    The edges are partitioned and sorted once, so that each iteration shuffles only node values and partial sums. To
    limit skew, the outgoing edges of a high-degree node are split into ``shards`` and its value is replicated to each.
    """

    nodes: DataFrame
    """``node``, its number of ``shards``, and its ``strength``, the total weight of its outgoing edges."""
    edges: DataFrame
    size: int

    def send(self, state: DataFrame, *columns: str) -> DataFrame:
        """Join each edge with the ``columns`` of its source node in ``state``."""
        shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        replicated = state.filter(col("shards") > 0).select(
            col("node").alias("source"), shard, *columns
        )
        # Force a sort-merge join, or Spark may broadcast the smaller side through the driver on every iteration.
        return self.edges.join(replicated.hint("merge"), ["source", "shard"])


@contextmanager
def laid_out(
    edges: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> Iterator[Graph]:
    """Partition and cache ``edges`` as a :class:`Graph`, and unpersist them on exit."""
    edges, edge_count = materialize_and_measure(edges, count("*"))
    endpoints = edges.select(col("source").alias("node"), "weight").union(
        edges.select("target", lit(None))
    )
    node_stats = endpoints.groupBy("node").agg(
        ceil(count("weight") / edges_per_shard).cast("int").alias("shards"),
        coalesce(F.sum("weight"), lit(0)).alias("strength"),
    )
    nodes, node_count = materialize_and_measure(node_stats, count("*"))

    hubs = nodes.filter(col("shards") > 1).select(col("node").alias("source"), "shards")
    shard = pmod(F.hash("target"), coalesce("shards", lit(1)))
    sharded = (
        edges.join(hubs, "source", "left").withColumn("shard", shard).drop("shards")
    )
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, edge_count // EDGES_PER_SHARD + 1),
        math.ceil(edge_count / EDGES_PER_PARTITION),
    )
    cached = (
        sharded.repartition(num_partitions, "source", "shard")
        .sortWithinPartitions("source", "shard")
        .persist()
    )
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        cached.count()
        yield Graph(nodes, cached, node_count)
    finally:
        cached.unpersist()
        release(edges)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse)), "weight")


def _aggregate_messages(nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``received``, the sum of each node's incoming ``weight * value``, using one shuffle and no join."""
    incoming = messages.select(
        col("target").alias("node"), (col("weight") * col("value")).alias("received")
    )
    node_attributes = [
        F.max(name).alias(name) for name in nodes.columns if name != "node"
    ]
    combined = nodes.withColumn("received", lit(0.0)).unionByName(
        incoming, allowMissingColumns=True
    )
    return combined.groupBy("node").agg(
        *node_attributes, F.sum("received").alias("received")
    )


def pagerank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute each node's weighted PageRank ``score``. The rank of dangling nodes is redistributed uniformly."""
    if graph.size == 0:
        return graph.nodes.select("node", lit(0.0).alias("score"))

    def compute_score(sent_mass: float) -> Column:
        # Scores sum to 1, so any rank mass not propagated along an edge is split evenly across all nodes.
        return (1 - damping * sent_mass) / graph.size + damping * col("received")

    state, sent_mass = graph.nodes.withColumn("received", lit(0.0)), 0.0
    for iteration in range(iterations):
        previous_state = state
        messages = graph.send(
            state.withColumn("value", try_divide(compute_score(sent_mass), "strength")),
            "value",
        )
        state, sent_mass = materialize_and_measure(
            _aggregate_messages(graph.nodes, messages), F.sum("received")
        )
        if iteration:
            release(previous_state)
    return state.select("node", compute_score(sent_mass).alias("score"))


def propagate_values(graph: Graph, anchors: DataFrame, iterations: int) -> DataFrame:
    """Iteratively set each node's ``value`` to the weighted mean of its neighbours in an undirected graph.

    Nodes listed in ``anchors`` (``node``, ``anchor``) are clamped to that value. All others start at 0.
    """
    nodes = materialize(graph.nodes.join(anchors, "node", "left"))
    state = nodes.withColumn("value", coalesce("anchor", lit(0.0)))
    checkpoints = []
    for iteration in range(1, iterations + 1):
        aggregated = _aggregate_messages(nodes, graph.send(state, "value"))
        state = aggregated.withColumn(
            "value", coalesce("anchor", col("received") / col("strength"))
        )
        if iteration % _ITERATIONS_PER_WRITE == 0 or iteration == iterations:
            state = materialize(state)
            release(*checkpoints)
            checkpoints = [state]
    return state.select("node", "anchor", "value")


def _large_star(links: DataFrame) -> DataFrame:
    """Run the large-star step: redirect each link from ``node`` to a smaller ``root`` to that root's smallest root."""
    next_roots = (
        links.groupBy("node")
        .agg(F.min("root").alias("onward"))
        .withColumnRenamed("node", "root")
    )
    return join_aggregate(links, next_roots, ["root"], "left").select(
        "node",
        coalesce("onward", "root").alias("root"),
        col("onward").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Run the small-star step: link each node and its other roots to its smallest root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
    needs_relink = col("root") != col("least")
    relinked = join_aggregate(links, min_roots, ["node"]).select(
        when(needs_relink, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        (needs_relink | col("moved")).alias("moved"),
    )
    return relinked.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` ID (the smallest member) and the component's ``size``.

    The number of iterations is logarithmic in the length of the longest chain (Kiveris et al., SoCC 2014).
    """
    endpoints = greatest("source", "target").alias("node"), least(
        "source", "target"
    ).alias("root")
    non_loop_edges = edges.filter(col("source") != col("target"))
    links, changed_count = materialize_and_measure(
        non_loop_edges.select(*endpoints), count("*")
    )
    while changed_count:
        previous_links = links
        large_star_links = materialize(_large_star(links))
        links, changed_count = materialize_and_measure(
            _small_star(large_star_links), count_if("moved")
        )
        release(previous_links, large_star_links)
    sizes = links.groupBy("root").agg((count("*") + 1).alias("size"))
    members = join_aggregate(links.select("node", "root"), sizes, ["root"])
    all_nodes = members.unionByName(sizes.withColumn("node", col("root")))
    return all_nodes.select("node", col("root").alias("component"), "size")
