"""Tests for attributing retweets truncated at varying lengths. All posts are synthetic."""

import random

from tests.builders import (
    NO_BROADCASTS,
    at,
    listed,
    collect_with_metric,
    make_raw_tweets,
)
from tweetlens.operators.attribution import retweet_originals
from tweetlens.support.session import settings


def make_user_tweets(spark, userid, username, posts):
    account = {"userid": userid, "username": username}
    rows = [
        {"tweetid": i, "text": text, "tweetcreatedts": at(minutes=minute)}
        for i, (minute, text) in enumerate(posts)
    ]
    return make_raw_tweets(spark, [account | row for row in rows])


def run_attribution(spark, posts, quotes):
    retweets = make_user_tweets(
        spark, 2, "bob", [(minute, f"RT @ann: {quote}") for minute, quote in quotes]
    )
    return retweet_originals(retweets, make_user_tweets(spark, 1, "ann", posts)).select(
        "tweetid", "original_id"
    )


def test_high_volume_author_posts_are_not_shuffled_per_truncation_length(spark):
    posts = [(0, f"{i:04} " * 30) for i in range(2000)]
    quotes = [(1, posts[i][1][: 20 + i] + "…") for i in range(100)]
    with settings(spark, NO_BROADCASTS):
        matches, shuffle_records = collect_with_metric(
            spark,
            "shuffleRecordsWritten",
            lambda: run_attribution(spark, posts, quotes),
        )
    assert sorted(matches) == [(i, i) for i in range(100)]
    assert len(posts) < shuffle_records < 10 * len(posts)


def test_all_truncation_lengths_match_brute_force(spark):
    rng = random.Random(1)
    template = "é🌀 …x" * 8
    texts = [
        template[:prefix_length] + suffix
        for prefix_length in range(36)
        for suffix in ("", "a", "…")
    ]
    posts = [(rng.randrange(300), text) for text in texts * 2]
    truncated_texts = sorted(
        {text[:length] + "…" for text in texts for length in range(len(text) + 1)}
    )
    quotes = [(rng.randrange(400), quote) for quote in (texts + truncated_texts) * 2]

    def find_original_id(minute, quote):
        def matches_quote(text):
            return (
                text.startswith(quote[:-1]) and len(text) >= len(quote)
                if quote.endswith("…")
                else text == quote
            )

        candidates = [
            (posted_at, i)
            for i, (posted_at, text) in enumerate(posts)
            if posted_at <= minute and matches_quote(text)
        ]
        return max(candidates)[1] if candidates else None

    assert sorted(listed(run_attribution(spark, posts, quotes))) == [
        (i, find_original_id(*quote)) for i, quote in enumerate(quotes)
    ]
