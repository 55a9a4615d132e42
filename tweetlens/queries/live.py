"""Streaming jobs, each backfilled by replaying the input tables in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tweetlens.queries import sql
from tweetlens.queries.storage import EXPORT_RECORDS
from tweetlens.queries.trends import DAILY_SENTIMENT_COUNTS_SQL
from tweetlens.queries.workspace import Workspace
from tweetlens.streaming.agreement import LabelAgreement
from tweetlens.streaming.counts import (
    DailySentiment,
    DailyVolume,
    HashtagWindows,
    HourlyCounts,
    TopHashtags,
)
from tweetlens.streaming.dedupe import PostDeduplicator
from tweetlens.streaming.feed import FeedIngest
from tweetlens.streaming.job import StreamJob
from tweetlens.streaming.replay import (
    ReplaySource,
    build_export_source,
    replay,
    build_table_source,
)
from tweetlens.streaming.sessions import AuthorSessions

_ARRIVAL_TIMES = {
    "tweets": "extractedts",
    "tweet_labels": "labelled_at",
    "feed_messages": "received_at",
}

_DATED_TWEETS = sql.with_date("tweets")


def _inbox(
    workspace: Workspace, table: str, columns: Sequence[str] = ("*",)
) -> ReplaySource:
    return build_table_source(
        workspace.table(table), _ARRIVAL_TIMES[table], workspace.path(table), columns
    )


def _backfill(
    workspace: Workspace, job: StreamJob, *extra_sources: ReplaySource
) -> DataFrame:
    return replay(job, _inbox(workspace, "tweets", job.reads), *extra_sources)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed into the lake, writing one cleaned and labelled row per valid message."""
    workspace = Workspace(spark, data_dir, "feed")
    return replay(
        FeedIngest(spark, workspace.path("job"), workspace.lookups),
        _inbox(workspace, "feed_messages"),
    )


_FEED_COUNTERS = ", ".join(
    f"if(json_type(body, '$.{name}') LIKE '%BIGINT', try_cast(body ->> '{name}' AS INT), NULL) AS {name}"
    for name in ("following", "followers", "totaltweets", "retweetcount")
)

STREAM_FEED_INGEST_SQL = f"""
    WITH messages AS (
        SELECT message_id, {_FEED_COUNTERS}, body ->> 'location' AS location, body ->> 'text' AS text,
               body ->> 'hashtags' AS hashtags, body ->> 'language' AS language,
               {sql.parse_timestamp("(body ->> 'tweetcreatedts')")} AS tweetcreatedts
        FROM (SELECT message_id, try_cast(payload AS JSON) AS body FROM feed_messages))
    SELECT * FROM {sql.enrich_tweets("messages", "message_id,")}"""


def stream_export_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily volume table as CSV exports land in a watched directory."""
    workspace = Workspace(spark, data_dir, "volume")
    source = build_export_source(
        workspace.table("export_files"), workspace.path("exports")
    )
    return replay(DailyVolume(spark, workspace.path("job")), source)


STREAM_EXPORT_FOLDER_SQL = (
    f"SELECT date, count(*) AS count FROM {sql.with_date(EXPORT_RECORDS)} GROUP BY date"
)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily sentiment table from a stream of raw tweets."""
    workspace = Workspace(spark, data_dir, "sentiment")
    return _backfill(
        workspace, DailySentiment(spark, workspace.path("job"), workspace.lookups)
    )


STREAM_DAILY_SENTIMENT_SQL = DAILY_SENTIMENT_COUNTS_SQL


def stream_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten English hashtags from a stream of raw tweets."""
    workspace = Workspace(spark, data_dir, "ranking")
    return _backfill(
        workspace, TopHashtags(spark, workspace.path("job"), workspace.lookups)
    )


STREAM_TOP_HASHTAGS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, tag AS hashtags, count(*) AS count
    FROM {sql.explode_tags(_DATED_TWEETS)} WHERE language = 'en' GROUP BY tag QUALIFY rank <= 10"""


def stream_dedupe_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts redelivered by the crawler, keeping the first record to arrive."""
    workspace = Workspace(spark, data_dir, "dedupe")
    return _backfill(workspace, PostDeduplicator(spark, workspace.path("job")))


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet volume and sentiment per hashtag over sliding 24-hour windows."""
    workspace = Workspace(spark, data_dir, "windows")
    return _backfill(
        workspace, HashtagWindows(spark, workspace.path("job"), workspace.lookups)
    )


STREAM_HASHTAG_WINDOWS_SQL = f"""
    SELECT * EXCLUDE (neutral) FROM (
        SELECT to_timestamp((floor(epoch(tweetcreatedts) / 21600) - earlier) * 21600) AS window_start, tag,
               count(*) AS tweets, {sql.LABEL_COUNTS}
        FROM (SELECT *, unnest(range(4)) AS earlier FROM {sql.explode_tags(sql.classified(_DATED_TWEETS))}) GROUP BY ALL)"""


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each author's tweets, allowing gaps of at most 30 minutes within a session."""
    workspace = Workspace(spark, data_dir, "sessions")
    return _backfill(workspace, AuthorSessions(spark, workspace.path("job")))


STREAM_AUTHOR_SESSIONS_SQL = f"""
    WITH instants AS (
        SELECT userid, tweetcreatedts AS posted, count(*) AS n,
               epoch_us(posted) - lag(epoch_us(posted)) OVER (PARTITION BY userid ORDER BY posted) AS pause
        FROM {_DATED_TWEETS} WHERE userid IS NOT NULL GROUP BY userid, tweetcreatedts)
    SELECT userid, min(posted) AS session_start, max(posted) AS session_end, sum(n)::BIGINT AS records
    FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY userid ORDER BY posted) AS session
          FROM instants)
    GROUP BY userid, session"""


def stream_late_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time tweets per hour, with a separate count of the late arrivals diverted from those totals."""
    workspace = Workspace(spark, data_dir, "hourly")
    return _backfill(workspace, HourlyCounts(spark, workspace.path("job")))


STREAM_LATE_TWEETS_SQL = f"""
    SELECT to_timestamp(floor(epoch(tweetcreatedts) / 3600) * 3600) AS hour_start,
           count(*) FILTER (diverted IS NOT TRUE) AS on_time, count(*) FILTER (diverted) AS late
    FROM (SELECT *, epoch_us(extractedts) - epoch_us(tweetcreatedts) > 86400000000 AS diverted FROM {_DATED_TWEETS})
    GROUP BY hour_start"""


def stream_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily confusion matrix of lexicon labels against human labels assigned within 72 hours of a fetch."""
    workspace = Workspace(spark, data_dir, "agreement")
    job = LabelAgreement(spark, workspace.path("job"), workspace.lookups)
    return _backfill(workspace, job, _inbox(workspace, "tweet_labels"))


STREAM_LABEL_AGREEMENT_SQL = f"""
    SELECT timezone('UTC', labelled_at)::DATE AS date, label, sentiment, count(*) AS count
    FROM {sql.classified("tweets")} JOIN tweet_labels USING (tweetid)
    WHERE label IN ('NEGATIVE', 'NEUTRAL', 'POSITIVE')
      AND labelled_at BETWEEN extractedts AND extractedts + INTERVAL 72 HOUR
    GROUP BY ALL"""
