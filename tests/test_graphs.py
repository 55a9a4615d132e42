"""Tests that graph algorithms match brute force on small synthetic graphs with hubs, chains and dangling nodes."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tests.builders import (
    lake_rows,
    listed,
    collect_with_metric,
    make_raw_tweets,
    serialize_hashtags,
)
from tweetlens.operators import graph
from tweetlens.operators.communities import find_communities
from tweetlens.operators.cooccurrence import TAGS_PER_BLOCK, hashtag_pairs
from tweetlens.operators.mentions import community_sentiment
from tweetlens.support.session import create_small_df


def make_edges_df(spark, edges):
    return create_small_df(spark, edges, "source int, target int, weight bigint")


def group_nodes_by_membership(membership):
    return sorted(
        sorted(node for node in membership if membership[node] == group)
        for group in set(membership.values())
    )


def test_pagerank_with_hub_split_across_shards(spark):
    edges = [(0, node, node) for node in range(1, 20)] + [
        (node, node // 2, 1) for node in range(1, 12)
    ]
    weights = np.zeros((20, 20))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(20, 1 / 20)
    for _ in range(6):
        expected = 0.15 / 20 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    with graph.laid_out(
        make_edges_df(spark, edges), edges_per_shard=4
    ) as sharded_graph:
        assert (
            sharded_graph.edges.filter("source = 0").select("shard").distinct().count()
            > 1
        )
        assert dict(
            listed(graph.pagerank(sharded_graph, iterations=6))
        ) == pytest.approx(dict(enumerate(expected)), rel=1e-12)


def test_pagerank_tolerates_loss_of_cached_blocks_and_shuffle_files(spark):
    jsc = spark.sparkContext._jsc
    original_materialize = graph.materialize_and_measure

    def evict_then_materialize(*args):
        block_manager = jsc.sc().env().blockManager()
        map_output_tracker = jsc.sc().env().mapOutputTracker()
        map_output_tracker.removeOutputsOnExecutor(
            block_manager.blockManagerId().executorId()
        )
        for rdd_id in jsc.getPersistentRDDs():
            block_manager.removeRdd(rdd_id)
        return original_materialize(*args)

    with graph.laid_out(
        make_edges_df(spark, [(node, node // 3, 1) for node in range(1, 30)])
    ) as sharded_graph:
        expected = dict(listed(graph.pagerank(sharded_graph, iterations=3)))
        with patch.object(graph, "materialize_and_measure", evict_then_materialize):
            assert dict(
                listed(graph.pagerank(sharded_graph, iterations=3))
            ) == pytest.approx(expected, rel=1e-12)


def test_pagerank_does_not_collect_scores_to_driver(spark):
    def measure_result_bytes(num_nodes):
        with graph.laid_out(
            make_edges_df(
                spark, [(node, (node + 1) % num_nodes, 1) for node in range(num_nodes)]
            )
        ) as ring_graph:
            scores, result_bytes = collect_with_metric(
                spark,
                "resultSize",
                lambda: graph.pagerank(ring_graph, 3).groupBy().sum("score"),
            )
        assert scores == [(pytest.approx(1),)]
        return result_bytes

    assert measure_result_bytes(40_000) < 2 * measure_result_bytes(400)


def test_values_propagate_one_hop_per_iteration(spark):
    chain = graph.symmetrize_edges(
        make_edges_df(spark, [(0, 1, 3), (1, 2, 1), (2, 3, 1)])
    )
    with graph.laid_out(chain) as sharded_graph:
        values = graph.propagate_values(
            sharded_graph,
            create_small_df(spark, [(0, 4.0)], "node int, anchor double"),
            iterations=2,
        )
    assert dict(listed(values, "node", "value")) == {0: 4.0, 1: 3.0, 2: 1.5, 3: 0.0}


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = (
        [(a, b, 1) for a, b in pairwise(chain)]
        + [(200, leaf, 1) for leaf in range(150, 200)]
        + [(300, 300, 1)]
    )
    expected = [(node, 0, 100) for node in range(100)] + [
        (node, 150, 51) for node in range(150, 201)
    ]
    assert (
        sorted(listed(graph.connected_components(make_edges_df(spark, edges))))
        == expected
    )


def test_detects_planted_communities_despite_fully_connected_hub(spark):
    rng, hub = random.Random(1), 99
    edges = [
        (a, b, 1)
        for a, b in combinations(range(80), 2)
        if rng.random() < (0.5 if a // 20 == b // 20 else 0.01)
    ]
    membership = dict(
        listed(
            find_communities(
                make_edges_df(spark, edges + [(node, hub, 1) for node in range(80)])
            )
        )
    )
    del membership[hub]
    assert group_nodes_by_membership(membership) == [
        list(range(start, start + 20)) for start in range(0, 80, 20)
    ]


def test_communities_are_named_after_their_most_mentioned_member(spark, lookups):
    posts = {
        "Ann": "love @bob",
        "cy": "great @BOB @ann",
        "dee": "war @fay",
        "eve": "bad @fay",
    }
    posts |= {"loner": "good", None: "@bob"}
    raw_df = make_raw_tweets(
        spark,
        [
            {"tweetid": 1, "username": username, "text": text}
            for username, text in posts.items()
        ],
    )
    assert sorted(
        listed(
            community_sentiment(raw_df, lookups),
            "community",
            "accounts",
            "mentions",
            "tweets",
            "net",
        )
    ) == [
        ("bob", 3, 3, 2, 1.0),
        ("fay", 3, 2, 2, -1.0),
    ]
    assert community_sentiment(raw_df.limit(0), lookups).isEmpty()


def test_hashtag_pairs_when_tag_count_exceeds_block_size(spark, lookups):
    rng = random.Random(1)
    sizes = [
        0,
        1,
        2,
        3,
        3,
        TAGS_PER_BLOCK,
        TAGS_PER_BLOCK + 1,
        3 * TAGS_PER_BLOCK,
        4 * TAGS_PER_BLOCK + 5,
    ]
    tweets = [sorted(f"t{i}" for i in rng.sample(range(400), size)) for size in sizes]
    tweets += [tweets[3], [f"once{i}" for i in range(2 * TAGS_PER_BLOCK)]]
    tag_counts = Counter(tag for tags in tweets for tag in tags)
    pair_counts = Counter(pair for tags in tweets for pair in combinations(tags, 2))
    expected = [
        (
            a,
            b,
            n,
            n / (tag_counts[a] + tag_counts[b] - n),
            n * (len(tweets) - 1) / (tag_counts[a] * tag_counts[b]),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n > 1
    ]
    lake_df = lake_rows(
        spark, [{"hashtags": serialize_hashtags(*tags)} for tags in tweets]
    )
    assert sorted(listed(hashtag_pairs(lake_df, lookups))) == expected
