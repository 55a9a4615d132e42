"""Tests for streaming jobs with out-of-order input and checkpoint restarts between batches."""

from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    count_rows,
    day,
    fail,
    get_parquet_mtimes,
    listed,
    make_raw_tweets,
    make_lookups,
    serialize_hashtags,
)
from tweetlens.sources.tables import SCHEMAS, stream_table
from tweetlens.streaming.agreement import LabelAgreement
from tweetlens.streaming.counts import (
    DailySentiment,
    HashtagWindows,
    HourlyCounts,
    TopHashtags,
)
from tweetlens.streaming.dedupe import PostDeduplicator
from tweetlens.streaming.feed import FeedIngest
from tweetlens.streaming.sessions import AuthorSessions
from tweetlens.support.filesystem import CommitLog
from tweetlens.support.session import create_small_df


@pytest.fixture(params=["in the plan", "joined"])
def any_lookups(request, spark, lookups):
    return (
        lookups
        if request.param == "in the plan"
        else make_lookups(spark, max_inline_rows=1)
    )


def run_batch(job, *input_dfs):
    """Append each DataFrame to its input stream, process all available data and return the job's result."""
    streams = []
    for i, df in enumerate(input_dfs):
        df.write.mode("append").parquet(f"{job.folder}/input-{i}")
        streams.append(stream_table(job.spark, f"{job.folder}/input-{i}", df.schema))
    job.start(*streams).awaitTermination()
    return job.result()


def feed(job, records):
    return run_batch(job, make_raw_tweets(job.spark, records))


def feed_with_batch_replay(job, records):
    """Fail the job after it writes a batch but before it commits, so the batch is replayed on restart."""
    with patch.object(CommitLog, "record", fail), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        feed(job, records)


def test_daily_counts_include_very_late_rows_and_recover_from_failure(
    spark, any_lookups, tmp_path
):
    job = DailySentiment(spark, str(tmp_path), any_lookups)
    feed_with_batch_replay(
        job, [{"text": "good", "tweetcreatedts": at(days=days)} for days in (0, 400)]
    )
    counts_df = feed(
        job, [{"text": "good", "tweetcreatedts": at()}, {"text": "undated"}]
    )
    assert sorted(listed(counts_df)) == [
        (day(0), "POSITIVE", 2),
        (day(400), "POSITIVE", 1),
    ]


def test_hashtag_reenters_top_k_with_full_count(spark, any_lookups, tmp_path):
    def make_tagged_posts(tags):
        return [
            {
                "hashtags": serialize_hashtags(tag),
                "language": "en",
                "tweetcreatedts": at(),
            }
            for tag in tags
        ]

    job = TopHashtags(spark, str(tmp_path), any_lookups, k=2)
    assert sorted(listed(feed(job, make_tagged_posts("aabbc")))) == [
        (1, "a", 2),
        (2, "b", 2),
    ]
    assert sorted(listed(feed(job, make_tagged_posts("cc")))) == [
        (1, "c", 3),
        (2, "a", 2),
    ]


def test_windows_are_start_inclusive_and_count_replayed_batch_once(
    spark, lookups, tmp_path
):
    job = HashtagWindows(spark, str(tmp_path), lookups)
    feed_with_batch_replay(
        job,
        [
            {
                "text": "good",
                "hashtags": serialize_hashtags("a", "A"),
                "tweetcreatedts": at(hours=6),
            }
        ],
    )
    windows_df = feed(
        job,
        [
            {
                "text": "bad",
                "hashtags": serialize_hashtags("a"),
                "tweetcreatedts": at(hours=6, microseconds=-1),
            }
        ],
    )
    shared_windows = [(at(hours=hours), "a", 2, 1, 1) for hours in (-12, -6, 0)]
    assert sorted(listed(windows_df)) == [
        (at(hours=-18), "a", 1, 1, 0),
        *shared_windows,
        (at(hours=6), "a", 1, 0, 1),
    ]


def test_late_rows_are_written_to_side_output_unchanged_and_exactly_once(
    spark, tmp_path
):
    late_row = {
        "tweetcreatedts": at(),
        "extractedts": at(hours=24, microseconds=1),
        "username": "ann",
    }
    on_time_rows = [
        {"tweetcreatedts": at(), "extractedts": fetched_at}
        for fetched_at in (at(hours=24), at(hours=-1), None)
    ]
    job = HourlyCounts(spark, str(tmp_path))
    feed_with_batch_replay(job, [late_row, *on_time_rows])
    assert listed(feed(job, [])) == [(at(), 3, 1)]
    assert count_rows(spark.read.parquet(job.late_folder).drop("batch")) == count_rows(
        make_raw_tweets(spark, [late_row])
    )


def test_late_tweet_merges_sessions_across_week_partitions(spark, tmp_path):
    def make_posts(*minutes):
        return [
            {"userid": 1, "tweetcreatedts": at(days=6, minutes=minute)}
            for minute in minutes
        ]

    job = AuthorSessions(spark, str(tmp_path))
    assert (
        feed(
            job,
            [*make_posts(-40, -40, 20, 51), {"userid": 1}, {"tweetcreatedts": at()}],
        ).count()
        == 3
    )
    assert sorted(listed(feed(job, make_posts(-10)))) == [
        (1, at(days=6, minutes=-40), at(days=6, minutes=20), 4),
        (1, at(days=6, minutes=51), at(days=6, minutes=51), 1),
    ]


def test_late_tweet_rewrites_only_affected_week_partition(spark, tmp_path):
    job = AuthorSessions(spark, str(tmp_path))
    feed(job, [{"userid": 1, "tweetcreatedts": at(days=days)} for days in (0, 14, 28)])
    mtimes_before = get_parquet_mtimes(tmp_path / "sessions")
    assert sorted(
        listed(feed(job, [{"userid": 1, "tweetcreatedts": at(minutes=5)}]), "records")
    ) == [(1,), (1,), (2,)]
    assert (
        len(get_parquet_mtimes(tmp_path / "sessions").items() - mtimes_before.items())
        == 1
    )


def test_deduplication_drops_arbitrarily_late_duplicates(spark, tmp_path):
    post = {"tweetid": 1, "tweetcreatedts": at(days=100), "text": "first"}
    job = PostDeduplicator(spark, str(tmp_path))
    feed(job, [post] * 50 + [{"tweetid": 2}, {"tweetcreatedts": at()}])
    posts_df = feed(
        job,
        [post | {"text": "again"}, post | {"tweetcreatedts": at(), "text": "another"}],
    )
    assert sorted(listed(posts_df, "text")) == [("another",), ("first",)]


def test_replayed_batch_does_not_lose_or_duplicate_posts(spark, tmp_path):
    def make_posts(*tweet_ids):
        return [{"tweetid": tweet_id, "tweetcreatedts": at()} for tweet_id in tweet_ids]

    job = PostDeduplicator(spark, str(tmp_path))
    with patch("tweetlens.streaming.dedupe.release", fail), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        feed(job, make_posts(1, 2))
    assert sorted(listed(feed(job, make_posts(2, 3)), "tweetid")) == [(1,), (2,), (3,)]
    assert feed(job, [{"text": "no key"}]).count() == 3


def test_deduplication_reads_only_week_partitions_in_batch(spark, tmp_path):
    job = PostDeduplicator(spark, str(tmp_path))
    feed(job, [{"tweetid": 1, "tweetcreatedts": at()}])
    (parquet_file,) = tmp_path.glob("posts/*/*/*.parquet")
    # Deliberately corrupt the file so that any read of this week's partition fails.
    parquet_file.write_bytes(b"unreadable")
    feed(job, [{"tweetid": 2, "tweetcreatedts": at(days=30)}])
    assert len(list(tmp_path.glob("posts/*/*/*.parquet"))) == 2


def test_labels_join_to_fetches_regardless_of_arrival_order(
    spark, any_lookups, tmp_path
):
    def process_batch(fetches, labels):
        records = [
            {"tweetid": tweet_id, "extractedts": fetched_at, "text": "good"}
            for tweet_id, fetched_at in fetches
        ]
        return run_batch(
            job,
            make_raw_tweets(spark, records),
            create_small_df(spark, labels, SCHEMAS["tweet_labels"]),
        )

    job = LabelAgreement(spark, str(tmp_path), any_lookups)
    assert process_batch(
        [],
        [
            (1, "POSITIVE", at(hours=72)),
            (3, "positive", at()),
            (9, "NEUTRAL", at(days=300)),
        ],
    ).isEmpty()
    with patch.object(LabelAgreement, "_pair", fail), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        process_batch([(2, at()), (9, at(days=300))], [])
    unmatched_fetches = [
        (1, at(microseconds=-1)),
        (1, at(hours=72, microseconds=1)),
        (1, None),
    ]
    counts_df = process_batch(
        [(1, at()), (1, at()), (2, at()), (3, at()), *unmatched_fetches],
        [(2, "NEGATIVE", at())],
    )
    assert sorted(listed(counts_df)) == [
        (day(0), "NEGATIVE", "POSITIVE", 2),
        (day(3), "POSITIVE", "POSITIVE", 2),
        (day(300), "NEUTRAL", "POSITIVE", 1),
    ]


def test_every_message_is_ingested_or_quarantined(spark, lookups, tmp_path):
    # Both the valid and the invalid payloads are synthetic.
    valid_payload = '{"followers": 2147483648, "following": "3", "tweetcreatedts": "2024-03-01 23:59:59.5", "text": "love"}'
    invalid_payloads = [
        None,
        "",
        valid_payload[:-1],
        f"[{valid_payload}]",
        f"{valid_payload} {valid_payload}",
        '{"limit": 5}',
        valid_payload.replace("03-01", "02-30"),
    ]
    messages = [
        (message_id, at(), payload)
        for message_id, payload in enumerate(
            [valid_payload, valid_payload, *invalid_payloads]
        )
    ]
    job = FeedIngest(spark, str(tmp_path), lookups)
    lake_df = run_batch(job, create_small_df(spark, messages, SCHEMAS["feed_messages"]))
    stored_rows = listed(
        lake_df, "message_id", "followers", "following", "sentiment", "date"
    )
    assert sorted(stored_rows) == [
        (message_id, None, None, "POSITIVE", day(0)) for message_id in (0, 1)
    ]
    assert dict(
        listed(spark.read.parquet(job.quarantine), "message_id", "payload")
    ) == dict(enumerate(invalid_payloads, 2))
