"""Queries for tweet volume and sentiment, overall and over time."""

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators import insights, trends
from tweetlens.operators.prepare import enrich
from tweetlens.queries import sql
from tweetlens.sources.tables import read_lookups, read_table

AUDIENCE_TIMEZONES = ["UTC", "Europe/Berlin", "America/New_York", "Asia/Kolkata"]


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets in the lake per sentiment label."""
    return insights.sentiment_counts(read_table(spark, data_dir, "tweet_lake"))


SENTIMENT_COUNTS_SQL = (
    "SELECT sentiment, count(*) AS count FROM tweet_lake GROUP BY sentiment"
)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets in the lake per day."""
    return insights.daily_counts(read_table(spark, data_dir, "tweet_lake"))


DAILY_COUNTS_SQL = "SELECT date, count(*) AS count FROM tweet_lake GROUP BY date"


def daily_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per day and sentiment label directly from the raw rows, without intermediate storage."""
    tweets_df = read_table(spark, data_dir, "tweets", spread=True)
    return insights.daily_sentiment_counts(
        enrich(tweets_df, read_lookups(spark, data_dir))
    )


DAILY_SENTIMENT_COUNTS_SQL = f"SELECT date, sentiment, count(*) AS count FROM {sql.enrich_tweets('tweets')} GROUP BY ALL"


def local_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets per calendar day in each audience time zone."""
    return trends.local_day_counts(
        read_table(spark, data_dir, "tweets"), AUDIENCE_TIMEZONES
    )


LOCAL_DAY_COUNTS_SQL = f"""
    SELECT zone, timezone(zone, tweetcreatedts)::DATE AS date, count(*) AS count
    FROM (SELECT tweetcreatedts, unnest({AUDIENCE_TIMEZONES}) AS zone FROM tweets WHERE tweetcreatedts IS NOT NULL)
    GROUP BY ALL"""


def daily_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentiment label's daily share, including dates with no tweets."""
    return trends.daily_sentiment_shares(read_table(spark, data_dir, "tweet_lake"))


_CALENDAR = "(SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM tweet_lake)"

DAILY_SENTIMENT_SHARES_SQL = f"""
    SELECT date, count(sentiment) AS tweets, {sql.LABEL_COUNTS},
           negative / nullif(tweets, 0) AS negative_share, neutral / nullif(tweets, 0) AS neutral_share,
           positive / nullif(tweets, 0) AS positive_share, sum(tweets) OVER (ORDER BY date)::BIGINT AS running_tweets
    FROM {_CALENDAR} LEFT JOIN tweet_lake USING (date) GROUP BY date"""


def rolling_net_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling net sentiment per language for the current and previous seven-day windows."""
    return trends.rolling_net_sentiment(read_table(spark, data_dir, "tweet_lake"))


ROLLING_NET_SENTIMENT_SQL = f"""
    WITH signed AS (SELECT *, {sql.SENTIMENT_SIGN} AS mood FROM tweet_lake)
    SELECT d.language, d.date, count(*) FILTER (d.date - s.date < 7) AS tweets_7d,
           avg(mood) FILTER (d.date - s.date < 7) AS net_7d, avg(mood) FILTER (d.date - s.date >= 7) AS prior_net_7d
    FROM (SELECT DISTINCT language, date FROM tweet_lake) d
    JOIN signed s ON s.language IS NOT DISTINCT FROM d.language AND s.date BETWEEN d.date - 13 AND d.date
    GROUP BY d.language, d.date"""


def sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with a statistically significant change in net sentiment from the previous two weeks."""
    return trends.sentiment_shifts(read_table(spark, data_dir, "tweet_lake"))


SENTIMENT_SHIFTS_SQL = f"""
    WITH signed AS (SELECT date, {sql.SENTIMENT_SIGN} AS mood FROM tweet_lake),
    days AS (SELECT date, count(*) AS tweets, avg(mood) AS net, avg(mood * mood) AS square FROM signed GROUP BY date)
    SELECT d.date, d.tweets, d.net, avg(p.net) AS prior_net,
           (d.net - prior_net) / nullif(sqrt(greatest(
               var_samp(p.net) * (1 + 1 / count(p.net)), (avg(p.square) - prior_net ** 2) / d.tweets)), 0) AS z,
           coalesce(abs(z) >= 3 AND d.tweets >= 30 AND count(p.net) >= 7, false) AS shifted
    FROM days d LEFT JOIN days p ON p.date BETWEEN d.date - 14 AND d.date - 1 GROUP BY d.date, d.tweets, d.net"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with over twice the trailing two-week median volume, and the hashtag that grew most on each."""
    return trends.volume_spikes(
        read_table(spark, data_dir, "tweet_lake"), read_lookups(spark, data_dir)
    )


VOLUME_SPIKES_SQL = f"""
    WITH days AS (
        SELECT date, count(sentiment) AS tweets,
               median(tweets) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline
        FROM {_CALENDAR} LEFT JOIN tweet_lake USING (date) GROUP BY date
        QUALIFY row_number() OVER (ORDER BY date) > 14 AND tweets > 2 * baseline),
    uses AS (SELECT date, tag, count(*) AS n FROM {sql.explode_tags("tweet_lake")} GROUP BY ALL),
    leaders AS (
        SELECT a.date, a.tag, a.n - coalesce(b.n, 0) AS tag_gain
        FROM uses a LEFT JOIN uses b ON b.tag = a.tag AND b.date = a.date - 1
        QUALIFY row_number() OVER (PARTITION BY a.date ORDER BY tag_gain DESC, a.tag) = 1)
    SELECT * FROM days LEFT JOIN leaders USING (date)"""


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets for every grouping set of month, language and sentiment label."""
    return trends.sentiment_cube(read_table(spark, data_dir, "tweet_lake"))


SENTIMENT_CUBE_SQL = """
    SELECT grouping(month, language, sentiment)::INT AS level, month, language, sentiment, count(*) AS count
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM tweet_lake)
    GROUP BY CUBE (month, language, sentiment) HAVING count(*) > 0"""
