"""Tests for the deletion impact and survival reports, with hand-computed expected results."""

import pytest

from tests.builders import at, day, listed, make_raw_tweets
from tweetlens.operators.deletions import deletion_impact, deletion_survival
from tweetlens.sources.tables import SCHEMAS
from tweetlens.support.session import create_small_df


@pytest.fixture
def raw(spark):
    posts = [
        *[(1, 0, "good")] * 3,
        (2, 0, "good"),
        (3, 0, "good"),
        (4, 8, "good"),
        (5, 0, "bad"),
        (6, 11, "bad"),
    ]
    records = [
        {"tweetid": tweet_id, "tweetcreatedts": at(days=days), "text": text}
        for tweet_id, days, text in posts
    ]
    return make_raw_tweets(spark, [*records, {"tweetcreatedts": at()}, {"tweetid": 7}])


@pytest.fixture
def notices(spark):
    deletions = [
        (1, 2, at(days=1)),
        (1, 9, at(days=4)),
        (2, 5, None),
        (5, 3, at(days=-1)),
        (6, 6, None),
    ]
    deletions += [(None, 10, None), (99, 1, None)]
    rows = [
        (i, at(days=arrival_day), tweet_id, None, deleted_at)
        for i, (tweet_id, arrival_day, deleted_at) in enumerate(deletions)
    ]
    return create_small_df(spark, rows, SCHEMAS["deletion_notices"])


def test_impact_counts_each_post_once_before_and_after_deletion(raw, notices, lookups):
    assert sorted(listed(deletion_impact(raw, notices, lookups))) == [
        (day(0), 4, 3, 0.5, 1.0),
        (day(8), 1, 0, 1.0, 1.0),
        (day(11), 1, 1, -1.0, None),
    ]


def test_survival_right_censors_recent_posts(raw, notices, lookups):
    assert sorted(listed(deletion_survival(raw, notices, lookups))) == [
        ("NEGATIVE", 0, 1, 1, 0.0),
        ("POSITIVE", 1, 4, 1, 0.75),
        ("POSITIVE", 2, 3, 0, 0.75),
        ("POSITIVE", 5, 2, 1, 0.375),
        ("POSITIVE", 10, 1, 0, 0.375),
    ]
    assert deletion_survival(raw, notices.limit(0), lookups).isEmpty()
