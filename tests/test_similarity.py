"""Tests that hashtag similarity exactly matches a brute-force, all-pairs comparison. All tweets are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.builders import lake_rows, listed, get_physical_plan, serialize_hashtags
from tweetlens.learning.similarity import similar_hashtags

WORDS = ["".join(letters) for letters in product("bcdfghkl", repeat=3)]


def make_skewed_posts():
    """Generate posts for 1,500 hashtags, a third of which share the same vocabulary."""
    rng = random.Random(1)
    topic_words = WORDS[:20]
    other_words = WORDS[20:]
    vocab_by_tag = {
        f"tag{i}": rng.sample(other_words, 16) if i % 3 else topic_words
        for i in range(1500)
    }
    return sorted(
        {
            (tag, " ".join(rng.sample(words, 5)))
            for tag, words in vocab_by_tag.items()
            for _ in range(10)
        }
    )


def make_lake_df(spark, posts):
    return lake_rows(
        spark,
        [{"hashtags": serialize_hashtags(tag), "text": text} for tag, text in posts],
    )


def reference_neighbours(posts, k):
    tag_word_pairs = [(tag, word) for tag, text in posts for word in text.split()]
    tag_counts, word_counts = (Counter(column) for column in zip(*tag_word_pairs))
    vectors = defaultdict(dict)
    for (tag, word), count in Counter(tag_word_pairs).items():
        lift = count / tag_counts[tag] * len(tag_word_pairs) / word_counts[word]
        if count > 1 and lift > 1:
            vectors[tag][word] = math.log(lift) * math.sqrt(count)
    norms = {tag: math.hypot(*vector.values()) for tag, vector in vectors.items()}
    rows = []
    for tag, vector in sorted(vectors.items()):
        candidates = []
        for other_tag, other_vector in vectors.items():
            if other_tag != tag and (
                shared_words := vector.keys() & other_vector.keys()
            ):
                cosine = (
                    sum(vector[word] * other_vector[word] for word in shared_words)
                    / norms[tag]
                    / norms[other_tag]
                )
                candidates.append(
                    (
                        other_tag,
                        round(cosine * len(shared_words) / (len(shared_words) + 5), 9),
                        len(shared_words),
                    )
                )
        candidates.sort(key=lambda row: (-row[1], row[0]))
        rows += [(tag, rank, *row) for rank, row in enumerate(candidates[:k], start=1)]
    return rows


@pytest.mark.parametrize(
    "options", [{}, {"block_words": 1000}], ids=["one block", "many blocks"]
)
def test_neighbours_have_full_recall_on_skewed_data(spark, lookups, options):
    posts = make_skewed_posts()
    actual = sorted(
        listed(similar_hashtags(make_lake_df(spark, posts), lookups, **options))
    )
    expected = reference_neighbours(posts, k=10)
    actual_pairs, expected_pairs = (
        {(tag, other_tag) for tag, _, other_tag, *_ in rows}
        for rows in (actual, expected)
    )
    recall = len(actual_pairs & expected_pairs) / len(expected_pairs)
    assert recall == 1
    assert actual == expected


def test_ties_break_by_name_across_blocks_including_untracked_tags(spark, lookups):
    vocab_by_tag = {f"tag{i}": WORDS[:3] if i % 2 else WORDS[3:6] for i in range(200)}
    posts = [
        (tag, " ".join(words[::step]))
        for tag, words in vocab_by_tag.items()
        for step in (1, -1)
    ]
    tracked_tags = [*list(vocab_by_tag)[::7], "unknown"]
    similar_df = similar_hashtags(
        make_lake_df(spark, posts), lookups, tracked_tags, k=3, block_words=400
    )
    assert sorted(listed(similar_df)) == [
        row for row in reference_neighbours(posts, k=3) if row[0] in tracked_tags
    ]
    assert "CartesianProduct" in get_physical_plan(
        similar_df
    ) and "Broadcast" not in get_physical_plan(similar_df)


def test_tags_without_feature_vectors_have_no_neighbours(spark, lookups):
    assert (
        listed(
            similar_hashtags(
                make_lake_df(spark, [("one", "said once"), ("two", "")]),
                lookups,
                ["one"],
            )
        )
        == []
    )
