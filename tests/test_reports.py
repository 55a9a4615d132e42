"""Tests for reports on small synthetic inputs with hand-calculated results."""

import math

import pytest

from tests.builders import (
    at,
    day,
    lake_rows,
    listed,
    make_raw_tweets,
    serialize_hashtags,
)
from tweetlens.operators import (
    attribution,
    audience,
    authors,
    cascades,
    evaluation,
    hashtag_stats,
    quality,
    trends,
)
from tweetlens.plans.audit import find_duplicate_exports
from tweetlens.support.session import create_small_df


def test_daily_shares_include_days_without_tweets(spark):
    lake_df = lake_rows(spark, [{"sentiment": "POSITIVE"}, {}, {"date": day(2)}])
    shares = listed(
        trends.daily_sentiment_shares(lake_df),
        "date",
        "tweets",
        "positive_share",
        "running_tweets",
    )
    assert sorted(shares) == [
        (day(0), 2, 0.5, 2),
        (day(1), 0, None, 2),
        (day(2), 1, 0.0, 3),
    ]


def test_empty_days_lower_spike_baseline(spark, lookups):
    history = [
        {"date": day(offset), "hashtags": serialize_hashtags("old")}
        for offset in (0, 2, 4, 6, 8, 10, 13)
    ] * 2
    spike = [
        {"date": day(14), "hashtags": serialize_hashtags(*tags)}
        for tags in (["old"], ["old", "new"], ["old", "new"])
    ]
    assert listed(trends.volume_spikes(lake_rows(spark, history + spike), lookups)) == [
        (day(14), 3, 1.0, "new", 2)
    ]


def make_daily_sentiment_rows(*counts):
    """Build lake rows for consecutive days from one ``(positive, negative)`` pair of tweet counts per day."""
    return [
        {"date": day(offset), "sentiment": label}
        for offset, (positive, negative) in enumerate(counts)
        for label in ["POSITIVE"] * positive + ["NEGATIVE"] * negative
    ]


def test_sentiment_shift_requires_minimum_tweets_and_history(spark):
    def get_last_day_row(*counts):
        return max(
            listed(
                trends.sentiment_shifts(
                    lake_rows(spark, make_daily_sentiment_rows(*counts))
                )
            )
        )

    assert get_last_day_row((50, 50)) == (day(0), 100, 0.0, None, None, False)
    assert get_last_day_row(*[(50, 50)] * 7, (0, 100)) == (
        day(7),
        100,
        -1.0,
        0.0,
        -10.0,
        True,
    )
    assert get_last_day_row(*[(50, 50)] * 6, (0, 100))[-2:] == (-10.0, False)
    assert get_last_day_row(*[(50, 50)] * 7, (29, 0))[-2:] == (
        pytest.approx(math.sqrt(29)),
        False,
    )


def test_duplicating_all_rows_does_not_add_sentiment_shifts(spark):
    records = make_daily_sentiment_rows(*[(22, 18), (18, 22), (20, 20)] * 5, (2, 38))
    for repeats in (1, 100):
        shifts_df = trends.sentiment_shifts(lake_rows(spark, records * repeats))
        assert listed(shifts_df.filter("shifted"), "date") == [(day(15),)]


def test_missing_day_ends_hashtag_streak(spark, lookups):
    lake_df = lake_rows(
        spark,
        [
            {"date": day(offset), "hashtags": serialize_hashtags("a")}
            for offset in (0, 1, 1, 3, 4, 5, 5)
        ],
    )
    assert listed(hashtag_stats.hashtag_lifetimes(lake_df, lookups)) == [
        ("a", day(0), day(5), 5, day(1), 2, 3)
    ]


def test_percentiles_are_exact_up_to_int32_max(spark):
    retweet_counts = [0, 0, 1, 65_535, 65_536, 65_537, 10**6, 10**7, 10**9, 2**31 - 1]
    lake_df = lake_rows(
        spark,
        [
            {"followers": 2**31 - 1, "retweetcount": count}
            for count in [*retweet_counts, -1, None]
        ],
    )
    expected = (
        10**9,
        "NEUTRAL",
        10,
        pytest.approx(sum(retweet_counts) / 10),
        65_536,
        10**9,
    )
    assert listed(audience.engagement_by_audience(lake_df)) == [expected]


def test_authors_are_weighted_equally_regardless_of_tweet_count(spark, lookups):
    posts = [(1, "good")] * 8 + [(2, "bad"), (3, "bad"), (None, "bad")]
    raw_df = make_raw_tweets(
        spark,
        [
            {"userid": user_id, "text": text, "tweetcreatedts": at()}
            for user_id, text in posts
        ],
    )
    assert listed(authors.author_balanced_sentiment(raw_df, lookups)) == [
        (day(0), 10, 3, 0.8, 0.6, -1 / 3)
    ]


def test_retweets_match_original_by_retweeted_author(spark, lookups):
    posts = [
        ("Ann", 1, "good", 0),
        ("bob", 2, "good", -9),
        ("cy", 3, "RT @gone: war", 0),
        ("cy", 3, "RT @ann good", 0),
    ]
    posts += [
        ("cy", 3, "RT @ann: good", 1),
        ("cy", 3, "RT @ann: good", 5),
        ("dee", 4, "RT @ANN: good", 2),
    ]
    records = [
        {
            "username": name,
            "userid": user_id,
            "text": text,
            "tweetcreatedts": at(hours=hour),
        }
        for name, user_id, text, hour in posts
    ]
    assert sorted(
        listed(cascades.retweet_cascades(make_raw_tweets(spark, records), lookups))
    ) == [
        ("ann", "good", at(), 3, 2, 1, at(hours=1), at(hours=5), "POSITIVE"),
        ("gone", "war", None, 1, 1, None, at(), at(), "NEGATIVE"),
    ]


def test_retweet_cannot_precede_its_original(spark, lookups):
    posts = [(1, "good", 0), (2, "RT @ann: good", -720), (3, "RT @ann: good", 1)]
    posts += [(1, "bad", 0), (2, "RT @ann: bad", -720)]
    records = [
        {
            "username": "ann",
            "userid": user_id,
            "text": text,
            "tweetcreatedts": at(hours=hour),
        }
        for user_id, text, hour in posts
    ]
    cascades_df = cascades.retweet_cascades(make_raw_tweets(spark, records), lookups)
    assert sorted(listed(cascades_df, "post", "posted_at", "in_first_hour")) == [
        ("bad", None, None),
        ("good", at(), 1),
    ]


def test_truncated_retweet_matches_latest_prior_post_across_handle_changes(spark):
    def make_tweets_df(*rows):
        columns = ("tweetid", "userid", "username", "text")
        return make_raw_tweets(
            spark,
            [
                dict(zip(columns, row)) | {"tweetcreatedts": at(hours=row[-1])}
                for row in rows
            ],
        )

    raw_df = make_tweets_df(
        (1, 1, "ann", "long story", 0),
        (2, 1, "Anna", "long stop", 5),
        (3, 2, "bob", "long story", 1),
    )
    quotes = [
        ("ANNA: long st…", 4),
        ("ann: long st…", 5),
        ("ann: long story", 900),
        ("ann: long st", 9),
    ]
    quotes += [("ann: long story", -1), ("cy: long story", 9)]
    retweets_df = make_tweets_df(
        *[
            (tweet_id, 9, "dee", f"RT @{quote}", hour)
            for tweet_id, (quote, hour) in enumerate(quotes)
        ]
        * 2
    )
    attributions = sorted(listed(attribution.retweet_originals(retweets_df, raw_df)))
    assert [row[2:] for row in attributions] == [
        (1, 4 * 3600),
        (2, 0),
        (1, 900 * 3600),
        *[(None, None)] * 3,
    ]


def test_calibration_recovers_daily_shares_under_label_shift(spark):
    # The rule misclassifies 30% of positive tweets as negative and classifies all others correctly.
    examples = (
        [("NEGATIVE", "POSITIVE")] * 30
        + [("POSITIVE", "POSITIVE")] * 69
        + [("NEGATIVE", "NEGATIVE")] * 500
    )
    counts = [
        (0, "NEGATIVE", 3),
        (0, "POSITIVE", 7),
        (1, "NEGATIVE", 9),
        (2, "POSITIVE", 4),
    ]
    counts += [(3, "NEGATIVE", 35), (3, "NEUTRAL", 30), (3, "POSITIVE", 35)]
    daily_df = create_small_df(
        spark, counts, "date int, sentiment string, count bigint"
    )
    shares_df = evaluation.calibrated_shares(
        daily_df, create_small_df(spark, examples, "sentiment string, label string")
    )
    expected = [0, 0, 1, 1, 0, 0, 0, 0, 1, 0.2, 0.3, 0.5]
    assert [row[-1] for row in sorted(listed(shares_df))] == pytest.approx(expected)


def test_crawl_delays_exclude_invalid_timestamps(spark):
    fetch_times = [
        at(hours=1),
        at(hours=2),
        at(days=2),
        at(days=8),
        at(seconds=-1),
        None,
    ]
    raw_df = make_raw_tweets(
        spark,
        [
            {"tweetcreatedts": at(), "extractedts": fetched_at}
            for fetched_at in fetch_times
        ],
    )
    assert listed(quality.crawl_delays(raw_df)) == [
        (day(0), 6, 2, 0.25, 0.5, 0.75, 192.0)
    ]


def test_duplicate_exports_reference_earliest_delivery(spark):
    deliveries = [
        (1, at(hours=2), "same"),
        (2, at(hours=1), "same"),
        (3, at(), "same\n"),
    ]
    archive_df = create_small_df(
        spark, deliveries, "file_id bigint, delivered_at timestamp, content string"
    )
    assert listed(find_duplicate_exports(archive_df)) == [(1, at(hours=2), 2)]
