"""Standalone row-level ingestion steps and data quality checks on raw tweets."""

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators import deletions, prepare, quality
from tweetlens.queries import sql
from tweetlens.schema import RETAINED_COLUMNS, RAW_SCHEMA
from tweetlens.sources.lake import DEFAULT_NUM_FILES
from tweetlens.sources.tables import read_lookups, read_table
from tweetlens.support import distribution


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop author-identifying columns and crawl metadata from raw tweets."""
    return prepare.prune_columns(read_table(spark, data_dir, "tweets"))


PRUNE_COLUMNS_SQL = f"SELECT {', '.join(RETAINED_COLUMNS)} FROM tweets"


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's UTC posting date, or null if the timestamp is missing."""
    return prepare.derive_date(read_table(spark, data_dir, "tweets")).select(
        "tweetid", "date"
    )


DERIVE_DATE_SQL = f"SELECT tweetid, {sql.POSTING_DAY} AS date FROM tweets"


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw tweets without a posting date, as ingestion does."""
    return prepare.with_valid_date(read_table(spark, data_dir, "tweets"))


DROP_UNDATED_SQL = f"SELECT * FROM {sql.with_date('tweets')}"


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the lake to English tweets, the input to the hashtag ranking."""
    return prepare.in_language(read_table(spark, data_dir, "tweet_lake"))


FILTER_LANGUAGE_SQL = f"SELECT * FROM {sql.ENGLISH_LAKE}"


def rebalance(
    spark: SparkSession, data_dir: str, files: int = DEFAULT_NUM_FILES
) -> DataFrame:
    """Repartition the lake evenly, with one partition per target output file."""
    return distribution.rebalance(read_table(spark, data_dir, "tweet_lake"), files)


REBALANCE_SQL = "SELECT * FROM tweet_lake"


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw column."""
    return quality.column_profile(read_table(spark, data_dir, "tweets", spread=True))


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(rf"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count("{name}") AS nulls,
           count(*) FILTER (regexp_full_match("{name}"::VARCHAR, '[ \t\r\n]*')) AS blanks,
           count(DISTINCT "{name}") AS distinct_values
    FROM tweets""" for name in RAW_SCHEMA.names)


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated fetches inflate daily counts, since ingestion does not deduplicate."""
    return quality.duplicate_impact(read_table(spark, data_dir, "tweets"))


DUPLICATE_IMPACT_SQL = f"""
    SELECT date, sum(copies)::BIGINT AS records, records - count(*) AS exact_copies,
           count(DISTINCT tweetid) + count(*) FILTER (tweetid IS NULL) AS tweets, records / tweets AS inflation
    FROM (SELECT *, count(*) AS copies FROM {sql.with_date("tweets")} GROUP BY ALL) GROUP BY date"""


def crawl_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posting-to-fetch latency per day, which shows how soon daily counts are final."""
    return quality.crawl_delays(read_table(spark, data_dir, "tweets"))


CRAWL_DELAYS_SQL = f"""
    SELECT date, count(*) AS records, records - count(hours) AS untimed, avg((hours <= 1)::INT) AS within_hour,
           avg((hours <= 24)::INT) AS within_day, avg((hours <= 168)::INT) AS within_week, max(hours) AS longest_hours
    FROM (SELECT date, if(extractedts >= tweetcreatedts, epoch_us(extractedts) - epoch_us(tweetcreatedts), NULL)
                       / 3600e6 AS hours
          FROM {sql.with_date("tweets")})
    GROUP BY date"""


_POSTS_WITH_DELETION_TIME = f"""(
    SELECT tweetcreatedts, sentiment, deleted_at
    FROM {sql.classified("tweets")} LEFT JOIN (
        SELECT tweetid, min(coalesce(deleted_at, received_at)) AS deleted_at FROM deletion_notices GROUP BY tweetid
    ) USING (tweetid)
    WHERE tweetid IS NOT NULL AND tweetcreatedts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweetid ORDER BY extractedts NULLS FIRST, tweetcreatedts, sentiment) = 1)"""


def deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deleted posts by posting date and compare net sentiment before and after removing them."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    notices = read_table(spark, data_dir, "deletion_notices")
    return deletions.deletion_impact(tweets, notices, read_lookups(spark, data_dir))


DELETION_IMPACT_SQL = f"""
    SELECT date, count(*) AS posts, count(deleted_at) AS deleted, avg(score) AS net_before,
           avg(score) FILTER (deleted_at IS NULL) AS net_after
    FROM (SELECT *, (sentiment = 'POSITIVE')::INT - (sentiment = 'NEGATIVE')::INT AS score
          FROM {sql.with_date(_POSTS_WITH_DELETION_TIME)})
    GROUP BY date"""


def deletion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve of time to deletion for each sentiment label."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    notices = read_table(spark, data_dir, "deletion_notices")
    return deletions.deletion_survival(tweets, notices, read_lookups(spark, data_dir))


DELETION_SURVIVAL_SQL = f"""
    WITH watched AS (
        SELECT sentiment, deleted_at, epoch_us(least(deleted_at, known_until)) - epoch_us(tweetcreatedts) AS micros
        FROM {_POSTS_WITH_DELETION_TIME}, (SELECT max(received_at) AS known_until FROM deletion_notices)
        WHERE tweetcreatedts <= known_until),
    ages AS (
        SELECT sentiment, greatest(micros, 0) // 86400000000 AS age_days, count(*) AS ends, count(deleted_at) AS deleted
        FROM watched GROUP BY ALL)
    SELECT sentiment, age_days, at_risk, deleted,
           product(1 - deleted / at_risk) OVER (PARTITION BY sentiment ORDER BY age_days) AS survival
    FROM (SELECT *, sum(ends) OVER (PARTITION BY sentiment ORDER BY age_days DESC)::BIGINT AS at_risk FROM ages)"""
