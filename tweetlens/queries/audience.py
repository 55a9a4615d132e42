"""Queries on sentiment by location and audience size."""

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators import audience
from tweetlens.queries import sql
from tweetlens.sources.tables import read_lookups, read_table


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by the author's profile location."""
    return audience.sentiment_by_location(
        read_table(spark, data_dir, "tweet_lake"), read_lookups(spark, data_dir)
    )


SENTIMENT_BY_LOCATION_SQL = rf"""
    SELECT nullif(trim(regexp_replace({sql.transliterate("location")}, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS place,
           count(*) AS tweets, {sql.LABEL_COUNTS}, (positive - negative) / tweets AS net
    FROM {sql.with_transliteration_map("tweet_lake")} GROUP BY place"""


def reach_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment weighted by followers and by retweets, along with the unweighted count."""
    return audience.reach_weighted_sentiment(read_table(spark, data_dir, "tweet_lake"))


REACH_WEIGHTED_SENTIMENT_SQL = """
    SELECT date, sentiment, count(*) AS tweets,
           sum(greatest(followers, 0))::BIGINT AS reach, sum(greatest(retweetcount, 0))::BIGINT AS retweets,
           tweets / sum(tweets) OVER same_day AS tweet_share,
           reach / nullif(sum(reach) OVER same_day, 0) AS reach_share,
           retweets / nullif(sum(retweets) OVER same_day, 0) AS retweet_share
    FROM tweet_lake GROUP BY date, sentiment WINDOW same_day AS (PARTITION BY date)"""


def engagement_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retweet statistics by follower-count bucket and sentiment label."""
    return audience.engagement_by_audience(read_table(spark, data_dir, "tweet_lake"))


ENGAGEMENT_BY_AUDIENCE_SQL = """
    SELECT if(followers = 0, 0, 10 ** floor(log10(followers + 0.5)))::INT AS band, sentiment,
           count(*) AS tweets, avg(retweetcount) AS mean_retweets,
           list(retweetcount ORDER BY retweetcount)[(count(*) + 1) // 2] AS median_retweets,
           list(retweetcount ORDER BY retweetcount)[(9 * count(*) + 9) // 10] AS p90_retweets
    FROM tweet_lake WHERE followers >= 0 AND retweetcount >= 0 GROUP BY band, sentiment"""


def geo_grid_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of geotagged tweets on a one-degree grid."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return audience.geo_grid_sentiment(tweets, read_lookups(spark, data_dir))


_POINT = r"""[''"]coordinates[''"]\s*:\s*\[([^,\]]+),([^,\]]+),?\s*\]"""

GEO_GRID_SENTIMENT_SQL = rf"""
    WITH points AS (
        SELECT text, try_cast(regexp_extract(coordinates, '{_POINT}', 1) AS DOUBLE) AS lon,
               try_cast(regexp_extract(coordinates, '{_POINT}', 2) AS DOUBLE) AS lat
        FROM tweets WHERE regexp_full_match(coordinates, '\s*{sql.RECORD}\s*') AND abs(lon) <= 180 AND abs(lat) <= 90)
    SELECT floor(lon)::INT AS lon_cell, floor(lat)::INT AS lat_cell, count(*) AS tweets, {sql.LABEL_COUNTS}
    FROM {sql.classified("points")} GROUP BY ALL"""
