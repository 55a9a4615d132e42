"""Test that the sketch join finds the same pairs and clusters as a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    sorted_rows,
    corpus,
    replace_random_words,
    generate_text,
)
from tweetlens.llm import near_dedup, sketch_join
from tweetlens.llm.parity_sketch import (
    ShingleSimilarity,
    build_parity_sketches,
    hamming_distances,
)
from tweetlens.support.session import create_small_df

SHINGLE_SETS_SCHEMA = "node long, n_shingles long, shingles binary"


def make_near_duplicates():
    """Generate text variants on both sides of the similarity threshold and the size band boundaries."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate([5, 7, 8, 12, 20, 36, 40, 68, 75, 132, 150, 300]):
        base_text = generate_text(seed, length)
        texts += [
            replace_random_words(
                base_text, 100 * seed + i, rng.randint(0, 1 + length // 25)
            )
            for i in range(10)
        ]
        texts += [
            " ".join(base_text.split()[: round(length * fraction)])
            for fraction in (0.55, 0.7, 0.76, 0.8, 0.9)
        ]
    texts += [
        f"{generate_text(50, 60)} {generate_text(60 + i, 1 + i)}" for i in range(40)
    ]
    texts += [
        " ".join(generate_text(99, 400).split()[i : i + 60]) for i in range(0, 200, 7)
    ]
    texts += ["One Two", "one\ttwo", "É", "é", "one two three"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def reference_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    )


def meets_jaccard_threshold(left, right, threshold=Fraction(3, 4)):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def reference_clusters(rows):
    shingle_sets, labels = [reference_shingles(row[1]) for row in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(set)
    for label, row in zip(labels, rows):
        ids_by_label[label].add(row[0])
    return [
        (row[0], len(shingles), min(ids_by_label[label] - {None}, default=None))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def test_clusters_match_brute_force(spark):
    rows = [
        *make_near_duplicates(),
        *EDGE_CASE_ROWS,
        (None, generate_text(11, 300)),
        (908, generate_text(10, 150)),
    ]
    result_df = near_dedup.find_duplicate_clusters(
        corpus(spark, rows), cell_shingles=400
    )
    assert sorted_rows(
        result_df.select("doc_id", "n_shingles", "component_id")
    ) == sorted_rows(reference_clusters(rows))


@pytest.mark.parametrize(
    "similarity", [ShingleSimilarity(), ShingleSimilarity(width=2, threshold=0.4)]
)
def test_finds_each_similar_pair_exactly_once(spark, similarity):
    rows = make_near_duplicates()
    min_id_by_shingles = {
        reference_shingles(text, similarity.width): doc_id
        for doc_id, text in reversed(rows)
    }
    expected = [
        (
            *sorted((min_id_by_shingles[left], min_id_by_shingles[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_id_by_shingles, 2)
        if meets_jaccard_threshold(left, right, similarity.threshold)
    ]
    pairs_df, members_df = near_dedup.find_similar_pairs(
        corpus(spark, rows), similarity, cell_shingles=600
    )
    assert sorted_rows(pairs_df) == sorted_rows(expected)
    assert sorted_rows(members_df) == sorted_rows(
        (doc_id, min_id_by_shingles[reference_shingles(text, similarity.width)])
        for doc_id, text in rows
    )


def compute_spanning_edges(spark, texts):
    """Return the spanning edges among ``texts`` and the number of tiles (cell pairs) compared."""
    shingle_sets = [ShingleSimilarity().shingles(text.encode()) for text in texts]
    rows = [
        (node, len(shingles), shingles.tobytes())
        for node, shingles in enumerate(shingle_sets)
    ]
    shingles_df = create_small_df(spark, rows, SHINGLE_SETS_SCHEMA)
    plan_tiles = sketch_join._tiles
    tile_counts = []

    def tiles_spy(*args):
        tile_counts.append(plan_tiles(*args).count())
        return plan_tiles(*args)

    with patch.object(sketch_join, "_tiles", tiles_spy):
        return sketch_join.similarity_join(
            shingles_df, ShingleSimilarity(), spanning=True, cell_shingles=5000
        ).collect(), sum(tile_counts)


def test_large_near_duplicate_cluster_needs_few_edges(spark):
    edges, num_tiles = compute_spanning_edges(
        spark,
        [replace_random_words(generate_text(1, 120), seed, 1) for seed in range(3000)],
    )
    assert {node for edge in edges for node in edge[:2]} == set(range(3000))
    assert len(edges) < 3300 and num_tiles < 100


def test_prunes_candidates_that_only_share_a_passage(spark):
    suffixes = [
        " ".join(f"own{doc_id}-{i}" for i in range(4 + doc_id % 25))
        for doc_id in range(3000)
    ]
    edges, num_tiles = compute_spanning_edges(
        spark, [f"{generate_text(1, 60)} {suffix}" for suffix in suffixes]
    )
    # With 56 shared shingles, a matching pair can have at most 18 unshared ones; the shortest suffix contributes 4.
    assert {node for edge in edges for node in edge[:2]} == {
        doc_id for doc_id in range(3000) if doc_id % 25 <= 10
    }
    assert num_tiles < 100


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = generate_text(1, 100)
    docs = corpus(
        spark,
        [
            (3, base_text),
            *[(2, replace_random_words(base_text, 1, 1))] * 2,
            (None, base_text),
            (4, ""),
            (5, ""),
        ],
    )
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == [(2,), (4,), (5,)]


@settings(database=None, deadline=None)
@given(*[st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=40)] * 3)
def test_hamming_distance_is_bounded_by_symmetric_difference(common, left, right):
    left_set = common | left
    right_set = common | right
    sketches = build_parity_sketches(
        [np.array(sorted(shingles), np.uint64) for shingles in (left_set, right_set)],
        largest=16,
    )
    assert hamming_distances(sketches[0], sketches)[1] <= len(left_set ^ right_set)


def test_empty_table(spark):
    assert near_dedup.find_duplicate_clusters(corpus(spark, [])).isEmpty()
