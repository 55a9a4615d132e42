"""Tests for hashtag diffusion among highly active accounts. All posts are synthetic."""

import random
from collections import Counter
from unittest.mock import patch

from tests.builders import (
    NO_BROADCASTS,
    at,
    count_rows,
    collect_with_metric,
    make_raw_tweets,
    serialize_hashtags,
)
from tweetlens.operators import diffusion
from tweetlens.support.session import settings


def run_diffusion(spark, lookups, posts):
    rows = [
        {"tweetid": 1, "username": account, "tweetcreatedts": at(minutes=minute)}
        | {
            "text": " ".join(f"@{contact}" for contact in contacts),
            "hashtags": serialize_hashtags(*tags),
        }
        for account, minute, contacts, tags in posts
    ]
    return diffusion.hashtag_diffusion(make_raw_tweets(spark, rows), lookups)


def reference_diffusion(posts):
    adopted_at, first_mentioned_at, rows = {}, {}, {}
    for account, minute, contacts, tags in sorted(posts, key=lambda post: post[1]):
        for tag in tags:
            adopted_at.setdefault((tag, account), minute)
        for contact in contacts:
            first_mentioned_at.setdefault(account, {}).setdefault(contact, minute)
    for (tag, account), minute in adopted_at.items():
        known_contacts = [
            contact
            for contact, since in first_mentioned_at.get(account, {}).items()
            if since <= minute
        ]
        prior_adopters = [
            (-adopted_at[tag, contact], contact)
            for contact in known_contacts
            if adopted_at.get((tag, contact), minute) < minute
        ]
        parent = min(prior_adopters)[1] if prior_adopters else None
        seed, depth = rows[tag, parent][-2:] if prior_adopters else (account, -1)
        rows[tag, account] = (
            tag,
            account,
            at(minutes=minute),
            len(prior_adopters),
            parent,
            seed,
            depth + 1,
        )
    return Counter(rows.values())


def test_tags_are_not_shuffled_once_per_contact(spark, lookups):
    accounts = [f"u{i}" for i in range(100)]
    tags = [f"t{i}" for i in range(60)]
    posts = [
        (account, minute, accounts, tags) for minute, account in enumerate(accounts)
    ]
    with settings(spark, NO_BROADCASTS):
        rows, shuffle_records = collect_with_metric(
            spark, "shuffleRecordsWritten", lambda: run_diffusion(spark, lookups, posts)
        )
    assert Counter(rows) == reference_diffusion(posts)
    assert len(rows) < shuffle_records < len(rows) * len(accounts) * 2 / 3


def test_matches_brute_force_with_multiple_blocks_ties_and_hub(spark, lookups):
    rng = random.Random(1)
    accounts = [f"u{i}" for i in range(80)]
    tags = [f"t{i}" for i in range(20)]
    posts = [("hub", 10, accounts, tags)] + [
        (
            rng.choice(accounts),
            rng.randrange(30),
            ["hub", "silent", *rng.sample(accounts, 3)],
            rng.sample(tags, num_tags),
        )
        for num_tags in [0, 1, 2, 5] * 80
    ]
    with patch.object(diffusion, "ADOPTIONS_PER_BLOCK", 100):
        assert count_rows(run_diffusion(spark, lookups, posts)) == reference_diffusion(
            posts
        )
