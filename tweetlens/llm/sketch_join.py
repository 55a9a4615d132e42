"""Similarity join of distinct shingle sets on the blocks of their parity sketches, with no false negatives.

Two similar sets differ in at most ``reach`` blocks. By the pigeonhole principle they share one of the ``reach + 1``
rarest blocks of each, so only those are bucketed (prefix filtering). Passages common to many documents sort last and
therefore rarely form a bucket.

Buckets are never expanded into pairs. Each set is assigned to the cluster (``home``) of the leader of one of its
largest buckets. Clusters are split into cells of bounded size, and a task compares one tile (a pair of cells) at a
time if their clusters share a bucket: by Hamming distance first, then by exact Jaccard similarity. Two kinds of large
groups skip this comparison, so their cost stays linear: near-duplicates that match their leader, and sets that share
a passage but have too many unique shingles to match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tweetlens.functions.expressions import record
from tweetlens.llm import corpus
from tweetlens.llm.arrays import Batches, slice_batches
from tweetlens.llm.parity_sketch import (
    BAND_MASK,
    ShingleSimilarity,
    build_parity_sketches,
    hamming_distances,
    intersection_size,
)
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import release

CELL_SHINGLES = 100_000

_SPREAD = 6.0
_SET_OVERHEAD = 64
_TIERS, _SETTLED = 32, -1
_PULL_OF_A_LINK = 16
_LINK = pa.schema(
    [("source", pa.int64()), ("target", pa.int64()), ("jaccard", pa.float64())]
)


def _sketch_blocks(similarity: ShingleSimilarity, batches: Batches) -> Batches:
    """Yield one row per sketch block of each set, with the block count (``blocks``) and ``reach`` for its band."""
    for batch in slice_batches(batches, column="shingles"):
        signatures, metadata = [], []
        for node, packed in zip(
            batch["node"].to_pylist(), batch["shingles"].to_pylist()
        ):
            shingles = np.frombuffer(packed, np.uint64)
            for band, reach in similarity.bands(len(shingles)):
                blocks = similarity.signatures(shingles, band, _SPREAD)
                # With this few blocks, a match may share only empty ones. Use the band id as their signature.
                signatures.append(
                    np.append(blocks, band) if len(blocks) <= reach else blocks
                )
                metadata.append((node, len(signatures[-1]), reach))
        columns = np.repeat(
            np.array(metadata, np.int64).T,
            [len(blocks) for blocks in signatures],
            axis=1,
        )
        yield pa.record_batch(
            [np.concatenate(signatures), *columns],
            ["signature", "node", "blocks", "reach"],
        )


def _bucket_entries(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return the shared blocks among each set's ``reach + 1`` rarest. Unshared (``private``) blocks rank first."""
    schema = "signature long, node long, blocks long, reach long"
    blocks = sets.select("node", "shingles").mapInArrow(
        partial(_sketch_blocks, similarity), schema
    )
    shared = join_aggregate(
        blocks,
        blocks.groupBy("signature").count().filter(col("count") > 1),
        ["signature"],
    )
    rank_window = Window.partitionBy("node", "band").orderBy("count", "signature")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = shared.withColumn(
        "band", col("signature").bitwiseAND(BAND_MASK)
    ).withColumns(
        {
            "rank": row_number().over(rank_window),
            "private": col("blocks") - count("*").over(full_window),
        }
    )
    return ranked.filter(col("private") + col("rank") <= col("reach") + 1).select(
        "signature", "node"
    )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, column="shingles"):
        shingles = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.int64)
        yield pa.record_batch(
            [shingles, np.repeat(batch["node"], batch["n_shingles"])],
            ["shingle", "node"],
        )


def _compute_set_stats(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compute each set's mean shingle frequency (``typical``), and ``excess`` and ``tier`` from its unique shingles.

    The excess is how far the unique shingles exceed the set's share of the allowed difference, so two sets can match
    only if their excesses sum to 0 or less. Sets in the same tier have a similar fraction of unique shingles.
    """
    exploded = sets.mapInArrow(_explode_shingles, "shingle long, node long")
    with_counts = join_aggregate(
        exploded, exploded.groupBy("shingle").count(), ["shingle"]
    )
    n_unique, size, (numerator, denominator) = (
        count_if(col("count") == 1),
        count("*"),
        similarity.threshold.as_integer_ratio(),
    )
    return with_counts.groupBy("node").agg(
        size.alias("n_shingles"),
        avg("count").alias("typical"),
        (n_unique * (denominator + numerator) - size * (denominator - numerator)).alias(
            "excess"
        ),
        floor(_TIERS * n_unique / size).alias("tier"),
    )


def _select_bucket_leaders(entries: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Return the shared ``signatures`` and the largest bucket's ``leader`` (highest ``typical``) per set and band."""
    leader = max_by("node", struct("typical", "node")).alias("leader")
    buckets = (
        entries.join(set_stats, "node")
        .groupBy("signature")
        .agg(count("*").alias("members"), leader)
    )
    joined = join_aggregate(entries, buckets.filter(col("members") > 1), ["signature"])
    bands = joined.groupBy("node", col("signature").bitwiseAND(BAND_MASK)).agg(
        F.max(struct("members", "leader")).alias("largest"),
        collect_list("signature").alias("signatures"),
    )
    return bands.select("node", "largest.*", "signatures")


def _assign_clusters(
    leaders: DataFrame, edges: DataFrame, set_stats: DataFrame
) -> DataFrame:
    """Return each set's stats, ``signatures`` and cluster (``home``), preferring a leader it matches in ``edges``.

    Only a much larger bucket in another band takes priority, as its members would otherwise span many clusters.
    """
    matches_leader = (col("node") == col("leader")) | col("jaccard").isNotNull()
    candidates = leaders.join(
        edges.toDF("node", "leader", "jaccard"), ["node", "leader"], "left"
    )
    score = (col("members") * when(matches_leader, _PULL_OF_A_LINK).otherwise(1)).alias(
        "pull"
    )
    assignments = candidates.groupBy("node").agg(
        F.max(struct(score, matches_leader.alias("settled"), "leader")).alias("choice"),
        flatten(collect_list("signatures")).alias("signatures"),
    )
    tier = when(col("choice.settled"), _SETTLED).otherwise(col("tier"))
    return (
        assignments.join(set_stats, "node")
        .withColumns({"home": col("choice.leader"), "tier": tier})
        .drop("choice")
    )


def _candidate_cluster_pairs(assignments: DataFrame) -> DataFrame:
    """Return the cluster pairs (``source`` <= ``target``) whose members share a bucket."""
    buckets = assignments.select(
        "home", explode("signatures").alias("signature")
    ).distinct()
    pairs = buckets.toDF("source", "signature").join(
        buckets.toDF("target", "signature"), "signature"
    )
    return (
        pairs.filter(col("source") <= col("target"))
        .select("source", "target")
        .distinct()
    )


def _find_tile_edges(
    similarity: ShingleSimilarity, spanning: bool, left: list[dict], right: list[dict]
) -> Iterator[dict]:
    """Yield the edges between two cells. If ``spanning``, skip pairs already connected within this tile."""
    members = left if left[0]["node"] == right[0]["node"] else left + right
    right_start = len(members) - len(right)
    sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = build_parity_sketches(sets, sizes.max())
    components = np.arange(len(members))
    for i in range(len(left)):
        start = max(i + 1, right_start)
        max_diff = similarity.max_difference(sizes[i] + sizes[start:])
        slack = max_diff - hamming_distances(sketches[i], sketches[start:])
        candidates = start + np.argsort(-slack)[: np.count_nonzero(slack >= 0)]
        while len(candidates := candidates[components[candidates] != components[i]]):
            j, candidates = candidates[0], candidates[1:]
            intersection = intersection_size(sets[i], sets[j])
            union = sizes[i] + sizes[j] - intersection
            if union - intersection <= max_diff[j - start]:
                yield {
                    "source": members[i]["node"],
                    "target": members[j]["node"],
                    "jaccard": intersection / union,
                }
                if spanning:
                    components[components == components[j]] = components[i]


def _compare_tiles(
    tiles: DataFrame, cells: DataFrame, similarity: ShingleSimilarity, spanning: bool
) -> DataFrame:
    """Find the edges in each (``source``, ``target``) cell pair. ``cells`` holds each cell's key and members."""

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            edges = []
            for left, right in zip(batch["left"], batch["right"]):
                edges += _find_tile_edges(
                    similarity, spanning, left.as_py(), right.as_py()
                )
                if len(edges) > CELL_SHINGLES:
                    yield pa.RecordBatch.from_pylist(edges, _LINK)
                    edges = []
            yield pa.RecordBatch.from_pylist(edges, _LINK)

    with_members = tiles.join(cells.toDF("source", "left"), "source").join(
        cells.toDF("target", "right"), "target"
    )
    return with_members.select("left", "right").mapInArrow(
        find_edges, "source long, target long, jaccard double"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return edges for the node ``pairs`` that meet the similarity threshold."""
    candidates = (
        pairs.toDF("source", "target").filter(col("source") != col("target")).distinct()
    )
    return _compare_tiles(
        candidates,
        sets.select("node", array(struct("node", "shingles"))),
        similarity,
        spanning=False,
    )


def _cell_key(cluster_tier: Column, part: Column) -> Column:
    return record(
        home=cluster_tier["home"], tier=cluster_tier["tier"], part=part.cast("long")
    )


def _tiles(neighbours: DataFrame, wards: DataFrame, known: DataFrame) -> DataFrame:
    """Return candidate cell pairs from neighbouring clusters, skipping those already connected by ``known`` edges.

    ``wards`` has one row per cluster and tier.
    """
    left, right = col("left"), col("right")
    by_cluster = wards.select("home", struct("*"))
    pairs = (
        neighbours.join(known, ["source", "target"], "left")
        .join(by_cluster.toDF("source", "left"), "source")
        .join(by_cluster.toDF("target", "right"), "target")
    )
    leaders_match = (col("source") == col("target")) | col("jaccard").isNotNull()
    connected = (left["tier"] == _SETTLED) & (right["tier"] == _SETTLED) & leaders_match
    candidates = pairs.filter(~connected & (left["excess"] + right["excess"] <= 0))

    def explode_cells(cluster_tier: Column) -> Column:
        return explode(
            transform(
                sequence(lit(0), cluster_tier["parts"] - 1),
                lambda part: _cell_key(cluster_tier, part),
            )
        )

    source_cells = candidates.select(
        explode_cells(left).alias("source"), right
    ).repartition("source")
    return source_cells.select("source", explode_cells(right).alias("target")).filter(
        col("source") <= col("target")
    )


def similarity_join(
    sets: DataFrame,
    similarity: ShingleSimilarity,
    spanning: bool,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return verified edges (``source``, ``target``, ``jaccard``) among ``sets`` (``node``, ``n_shingles``, ``shingles``).

    If ``spanning``, return enough edges to preserve the connected components. Otherwise return every edge once.
    """
    entries = corpus.store(_bucket_entries(sets, similarity))
    candidate_nodes = entries.select("node").distinct()
    candidate_sets = corpus.store(
        sets.select("node", "n_shingles", "shingles").join(candidate_nodes, "node")
    )

    def verify_if_spanning(pairs: DataFrame) -> DataFrame:
        return corpus.store(
            _verify_pairs(pairs.filter(lit(spanning)), candidate_sets, similarity)
        )

    set_stats = corpus.store(_compute_set_stats(candidate_sets, similarity))
    leaders = corpus.store(_select_bucket_leaders(entries, set_stats))
    member_edges = verify_if_spanning(leaders.select("node", "leader"))
    assignments = corpus.store(_assign_clusters(leaders, member_edges, set_stats))
    neighbours = corpus.store(_candidate_cluster_pairs(assignments))
    leader_edges = verify_if_spanning(neighbours)

    # Hash-partition each tier of each cluster into cells.
    n_cells = least(
        count("*"), ceil(F.sum(col("n_shingles") + _SET_OVERHEAD) / cell_shingles)
    )
    cluster_tiers = corpus.store(
        assignments.groupBy("home", "tier").agg(
            n_cells.alias("parts"), F.min("excess").alias("excess")
        )
    )
    cell = _cell_key(struct("home", "tier"), pmod(xxhash64("node"), "parts")).alias(
        "cell"
    )
    members = assignments.join(cluster_tiers, ["home", "tier"]).join(
        candidate_sets.select("node", "shingles"), "node"
    )
    cells = corpus.store(
        members.groupBy(cell).agg(
            collect_list(struct("node", "shingles")).alias("members")
        )
    )

    tile_edges = _compare_tiles(
        _tiles(neighbours, cluster_tiers, leader_edges), cells, similarity, spanning
    )
    edges = corpus.store(member_edges.union(leader_edges).union(tile_edges))
    release(
        entries,
        candidate_sets,
        set_stats,
        leaders,
        member_edges,
        assignments,
        neighbours,
        leader_edges,
        cluster_tiers,
        cells,
    )
    return edges
