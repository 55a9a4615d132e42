"""Incremental loads apply each batch exactly once, even after a partial failure or a replay."""

from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.builders import (
    Outage,
    at,
    count_rows,
    day,
    fail,
    get_parquet_mtimes,
    lake_rows,
    listed,
    make_raw_tweets,
    serialize_hashtags,
    write_export,
)
from tweetlens.operators.insights import roll_up
from tweetlens.plans import dashboard
from tweetlens.plans.incremental import LatestTweets, append_new_exports
from tweetlens.sources.updatable import UpdatableTable
from tweetlens.sources.warehouse import TWEETS_TABLE
from tweetlens.support.filesystem import FileSystemClient, CommitLog
from tweetlens.support.session import create_small_df


def test_append_interrupted_between_partitions_loads_records_once(
    spark, lookups, dataset, tmp_path
):
    dataset.replace_by_day(TWEETS_TABLE, lake_rows(spark, [{"text": "old"}]))
    append = partial(
        append_new_exports,
        str(tmp_path / "exports"),
        str(tmp_path / "state"),
        dataset,
        lookups,
    )
    records = [
        {"text": "late", "tweetcreatedts": at()},
        {"text": "new", "tweetcreatedts": at(days=1)},
    ]
    write_export(tmp_path / "exports" / "1.csv", records)
    original_move = FileSystemClient.move

    def fail_on_second_day(fs, source, target):
        return (
            fail() if f"date={day(1)}" in target else original_move(fs, source, target)
        )

    with patch.object(FileSystemClient, "move", fail_on_second_day), pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        append()
    write_export(tmp_path / "exports" / "2.csv", records)
    append()
    mtimes_before = get_parquet_mtimes(tmp_path / "warehouse")
    assert append() == 0
    assert get_parquet_mtimes(tmp_path / "warehouse") == mtimes_before
    row_counts = count_rows(dataset.read(TWEETS_TABLE), "text", "date")
    assert row_counts == {("old", day(0)): 1, ("late", day(0)): 2, ("new", day(1)): 2}


def test_append_writes_to_external_table(spark, lookups, dataset, tmp_path):
    writer = lake_rows(spark, [{"text": "old"}]).write.partitionBy("date")
    writer.saveAsTable(
        dataset.qualified(TWEETS_TABLE), path=str(tmp_path / "some %41 place")
    )
    write_export(
        tmp_path / "exports" / "1.csv", [{"text": "new", "tweetcreatedts": at(days=1)}]
    )
    append_new_exports(
        str(tmp_path / "exports"), str(tmp_path / "state"), dataset, lookups
    )
    assert sorted(listed(dataset.read(TWEETS_TABLE), "text")) == [("new",), ("old",)]


def test_hashtag_enters_top_ten_with_cumulative_count(
    spark, lookups, dataset, tmp_path
):
    merge = partial(
        dashboard.merge_into_insights, dataset, str(tmp_path / "state"), lookups=lookups
    )
    history_df = lake_rows(
        spark,
        [
            {"hashtags": serialize_hashtags(*"abcdefghijz")},
            {"hashtags": serialize_hashtags(*"abcdefghij")},
        ],
    )
    batch_df = lake_rows(
        spark,
        [
            {"hashtags": serialize_hashtags("z"), "date": day(offset)}
            for offset in (0, 1)
        ],
    )
    merge("history", history_df)
    with patch.object(CommitLog, "record", fail), pytest.raises(Outage):
        merge("monday", batch_df)
    assert merge("monday", batch_df)
    assert not merge("monday", batch_df)
    assert dict(listed(dataset.read(dashboard.TOP_HASHTAGS))) == {
        "z": 3,
        **dict.fromkeys("abcdefghi", 2),
    }
    assert dict(listed(dataset.read(dashboard.DAILY_VOLUME))) == {day(0): 3, day(1): 1}


def test_upsert_does_not_overwrite_newer_records(spark, tmp_path):
    newer = [
        {"tweetid": 1, "extractedts": at(hours=2)},
        {"tweetid": -(2**62), "text": "a"},
        {"text": "no id"},
    ]
    older = [
        {"tweetid": 1, "extractedts": at(hours=1), "text": "stale"},
        {"tweetid": -(2**62), "text": "b"},
    ]
    latest = LatestTweets(spark, str(tmp_path))
    for batch_id, records in (1, newer), (2, older), (1, newer):
        latest.upsert(batch_id, make_raw_tweets(spark, records))
    assert sorted(listed(latest.read(), "tweetid", "text")) == [
        (-(2**62), "b"),
        (1, None),
    ]
    assert listed(spark.read.parquet(latest.set_aside), "text") == [("no id",)]


def test_pending_deltas_survive_interrupted_compaction(spark, tmp_path, monkeypatch):
    def upsert(batch_id, *tweet_ids):
        latest.upsert(
            batch_id,
            make_raw_tweets(
                spark,
                [
                    {"tweetid": tweet_id, "retweetcount": batch_id}
                    for tweet_id in tweet_ids
                ],
            ),
        )

    def read_current_rows():
        return sorted(listed(latest.read(), "tweetid", "retweetcount"))

    monkeypatch.setattr(LatestTweets, "MAX_DELTAS", 2)
    latest = LatestTweets(spark, str(tmp_path))
    upsert(5, 1, 2, 2**60)
    upsert(6, 2)
    assert not get_parquet_mtimes(tmp_path / "tweets")
    with patch.object(UpdatableTable, "clear", fail), pytest.raises(Outage):
        upsert(7, 1)
    assert read_current_rows() == [(1, 5), (2, 6), (2**60, 5)]

    upsert(7, 1)
    compacted_mtimes = get_parquet_mtimes(tmp_path / "tweets")
    upsert(4, 2, 3)
    assert read_current_rows() == [(1, 7), (2, 6), (3, 4), (2**60, 5)]
    assert (
        compacted_mtimes and get_parquet_mtimes(tmp_path / "tweets") == compacted_mtimes
    )


@pytest.mark.parametrize(
    "step",
    [(UpdatableTable, "_write"), (CommitLog, "append")],
    ids=["before writing", "after it"],
)
def test_retried_merge_applies_once_and_skips_unaffected_partitions(
    spark, tmp_path, step
):
    schema = "key int, count bigint"
    table = UpdatableTable(spark, str(tmp_path), schema, col("key"))

    def increment_counts(batch_id, *keys):
        table.merge(
            create_small_df(spark, [(key, 1) for key in keys], schema),
            lambda df: roll_up(df, "key"),
            batch_id,
        )

    increment_counts("first", 1, 2)
    mtimes_before = get_parquet_mtimes(tmp_path / "rows" / "slot=0" / "part=1")
    with patch.object(*step, fail), pytest.raises(Outage):
        increment_counts("second", 2, 3)
    increment_counts("second", 2, 3)
    assert sorted(listed(table.read())) == [(1, 1), (2, 2), (3, 1)]
    assert (
        mtimes_before
        and get_parquet_mtimes(tmp_path / "rows" / "slot=0" / "part=1") == mtimes_before
    )
    assert len(get_parquet_mtimes(tmp_path)) == 4


def test_erased_tweets_are_purged_from_files_and_not_reinserted(spark, tmp_path):
    def make_tweets(*tweet_ids):
        return make_raw_tweets(
            spark,
            [
                {"tweetid": tweet_id, "text": f"post {tweet_id}"}
                for tweet_id in tweet_ids
            ],
        )

    latest = LatestTweets(spark, str(tmp_path))
    deletions_df = make_tweets(1, 1, 2**60, 7, None)
    latest.upsert(1, make_tweets(1, 2, 2**60))
    latest.compact()
    latest.upsert(2, make_tweets(1, 3))
    with patch.object(UpdatableTable, "purge", fail), pytest.raises(Outage):
        latest.erase(1, deletions_df)
    latest.erase(1, deletions_df)
    on_disk_df = spark.read.parquet(
        *map(
            str,
            get_parquet_mtimes(tmp_path / "tweets")
            | get_parquet_mtimes(tmp_path / "deltas"),
        )
    )
    assert set(listed(on_disk_df, "text")) == {("post 2",), ("post 3",), (None,)}

    latest.upsert(3, make_tweets(1, 4, 7, 2**60))
    assert sorted(listed(latest.read(), "tweetid")) == [(2,), (3,), (4,)]
    assert spark.read.parquet(latest.notices_set_aside).count() == 1


def test_backlog_is_appended_in_size_limited_batches(spark, lookups, dataset, tmp_path):
    dataset.replace_by_day(TWEETS_TABLE, lake_rows(spark, []))
    for i in range(3):
        write_export(tmp_path / "exports" / f"{i}.csv", [{"tweetcreatedts": at()}])
    assert (
        append_new_exports(
            str(tmp_path / "exports"),
            str(tmp_path / "state"),
            dataset,
            lookups,
            load_bytes=1,
        )
        == 3
    )
    assert (
        len(CommitLog(spark, str(tmp_path / "state" / "staged_loads")))
        == dataset.read(TWEETS_TABLE).count()
        == 3
    )
