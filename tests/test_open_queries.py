"""Invariant checks on the sample tables for queries that have no full SQL equivalent."""

from tests.builders import count_rows, listed
from tests.comparison import assert_matches_sql
from tweetlens.functions.tallies import LABEL_COLUMNS, sum_columns
from tweetlens.queries import accounts, live, models, sql
from tweetlens.sources.tables import read_table


def test_deduplication_keeps_one_source_row_per_tweet(spark, data_dir):
    deduplicated_df = live.stream_dedupe_tweets(spark, data_dir)
    keys_sql = "SELECT DISTINCT tweetid, tweetcreatedts FROM tweets WHERE tweetid NOT NULL AND tweetcreatedts NOT NULL"
    assert_matches_sql(
        deduplicated_df.select("tweetid", "tweetcreatedts"), keys_sql, data_dir
    )
    assert count_rows(deduplicated_df) <= count_rows(
        read_table(spark, data_dir, "tweets"), *deduplicated_df.columns
    )


def test_topics_count_every_english_tweet_once(spark, data_dir):
    daily_totals_df = (
        models.topic_discovery(spark, data_dir)
        .groupBy("date")
        .agg(*sum_columns("tweets", *LABEL_COLUMNS))
    )
    totals_sql = f"SELECT date, count(*) AS tweets, {sql.LABEL_COUNTS} FROM {sql.ENGLISH_LAKE} GROUP BY date"
    assert_matches_sql(daily_totals_df, totals_sql, data_dir)


def test_every_account_in_mention_graph_belongs_to_one_community(spark, data_dir):
    totals_sql = f"""
        SELECT count(DISTINCT account) AS accounts, (sum(tweets) // 2)::BIGINT AS mentions
        FROM (SELECT unnest([source, target]) AS account, tweets FROM ({accounts.MENTION_EDGES_SQL}))"""
    communities_df = accounts.mention_communities(spark, data_dir)
    assert_matches_sql(
        communities_df.agg(*sum_columns("accounts", "mentions")), totals_sql, data_dir
    )


def test_regression_uses_every_row_with_non_negative_counts(spark, data_dir):
    count_sql = "SELECT count(*) AS n FROM tweet_lake WHERE followers >= 0 AND retweetcount >= 0"
    assert_matches_sql(
        models.retweet_regression(spark, data_dir).select("n").distinct(),
        count_sql,
        data_dir,
    )


def test_similar_hashtags_excludes_self_matches(spark, data_dir):
    rows = listed(
        models.similar_hashtags(spark, data_dir), "tag", "similar_tag", "similarity"
    )
    assert rows and all(
        tag != similar_tag and 0 < similarity < 1
        for tag, similar_tag, similarity in rows
    )
