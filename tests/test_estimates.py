"""Tests that approximate queries stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.builders import (
    at,
    day,
    lake_rows,
    listed,
    make_raw_tweets,
    serialize_hashtags,
)
from tweetlens.operators import sketches
from tweetlens.queries import estimates
from tweetlens.sources.tables import table_path, write_lookups

RNG = random.Random(1)

# (user id, day offset, tag, text). The data is skewed: one user and one tag each appear in about a third of the rows.
POSTS = [
    (
        RNG.choice([0, RNG.randrange(60_000), RNG.randrange(60_000)]),
        RNG.choices([0, 1, 40], [300, 1, 200])[0],
        RNG.choice(
            ["hot", f"t{int(RNG.paretovariate(0.5))}", f"rare{RNG.randrange(10**6)}"]
        ),
        RNG.choice(["good", "bad", "bad", None]),
    )
    for _ in range(45_000)
]
FOLLOWERS = [min(int(RNG.paretovariate(0.3)), 2**31 - 1) for _ in range(45_000)]


@pytest.fixture(scope="module")
def skewed_dir(spark, lookups, tmp_path_factory):
    base_dir = str(tmp_path_factory.mktemp("skewed"))
    records = [
        {
            "userid": user_id,
            "tweetcreatedts": at(days=days),
            "hashtags": serialize_hashtags(tag),
            "text": text,
            "language": "en",
        }
        for user_id, days, tag, text in POSTS
    ]
    make_raw_tweets(
        spark, [*records, {}, {"hashtags": serialize_hashtags("hot")}]
    ).write.parquet(table_path(base_dir, "tweets"))
    engagement_records = [
        {"followers": followers, "retweetcount": -1}
        for followers in [*FOLLOWERS, None, -1]
    ]
    lake_rows(spark, engagement_records).write.parquet(
        table_path(base_dir, "tweet_lake")
    )
    write_lookups(lookups, base_dir)
    return base_dir


def test_distinct_authors(spark, skewed_dir):
    users_by_period = defaultdict(list)
    for user_id, days, _, _ in POSTS:
        for period in (
            ("day", day(days)),
            ("month", day(days).replace(day=1)),
            ("all", None),
        ):
            users_by_period[period].append(user_id)
    rows = listed(estimates.approx_distinct_authors(spark, skewed_dir))
    assert {row[:2]: row[2:] for row in rows} == {
        period: (len(user_ids), pytest.approx(len(set(user_ids)), rel=0.03))
        for period, user_ids in users_by_period.items()
    }


def test_hashtag_reach(spark, skewed_dir):
    users_by_tag = defaultdict(list)
    for user_id, _, tag, _ in POSTS:
        users_by_tag[tag].append(user_id)
    assert {
        row[0]: row[1:]
        for row in listed(estimates.approx_hashtag_reach(spark, skewed_dir))
    } == {
        tag: (len(user_ids), pytest.approx(len(set(user_ids)), rel=0.03))
        for tag, user_ids in users_by_tag.items()
    }


def test_quantiles(spark, skewed_dir):
    sorted_followers = sorted(FOLLOWERS)
    rows = sorted(listed(estimates.approx_engagement_quantiles(spark, skewed_dir)))
    assert [row[:4] for row in rows] == [
        ("NEUTRAL", "followers", percentile, len(sorted_followers))
        for percentile in (50, 90, 99)
    ]
    for _, _, percentile, n, value in rows:
        assert (
            bisect_left(sorted_followers, value) - n / 1000
            <= n * percentile / 100
            <= bisect_right(sorted_followers, value) + n / 1000
        )


def test_heavy_hitters_when_tag_cardinality_exceeds_sketch_capacity(spark, skewed_dir):
    exact = Counter(tag for _, _, tag, _ in POSTS)
    total = len(POSTS)
    rows = listed(estimates.approx_heavy_hashtags(spark, skewed_dir))
    assert {tag for tag, _, _ in rows} >= {
        tag for tag in exact if exact[tag] >= 0.005 * total
    }
    for tag, estimate, reported_total in rows:
        assert (
            exact[tag] >= 0.004 * total
            and abs(estimate - exact[tag]) <= 0.001 * total
            and reported_total == total
        )


def test_sampled_shares(spark, skewed_dir):
    rows = sorted(listed(estimates.sampled_sentiment_shares(spark, skewed_dir)))
    assert [row[0] for row in rows] == [day(0), day(1), day(40)]
    for date, tweet_count, sample_size, *shares in rows:
        texts = [text for _, days, _, text in POSTS if day(days) == date]
        assert (tweet_count, sample_size) == (len(texts), min(len(texts), 1000))
        exact = [texts.count(text) / tweet_count for text in ("bad", None, "good")]
        assert shares == pytest.approx(
            exact, abs=1e-12 if sample_size == tweet_count else 0.08
        )


def test_sampling_is_not_biased_by_row_order(spark):
    df = spark.range(20_000).selectExpr("id", "timestamp_seconds(id) AS tweetcreatedts")
    sampled_ids = {
        row_id for (row_id,) in listed(sketches.sample_per_day(df, 1000), "id")
    }
    assert len(sampled_ids) == 1000
    assert sum(sampled_ids) / 1000 == pytest.approx(10_000, abs=800)
