"""Fast approximate queries with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators import sketches
from tweetlens.operators.prepare import in_language, drop_nulls
from tweetlens.queries.workspace import Workspace
from tweetlens.sources.tables import read_lookups, read_table


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per day, per month and overall, within about 1%, from persisted daily sketches."""
    workspace = Workspace(spark, data_dir, "sketches")
    workspace.dataset.replace(
        "daily_author_sketches",
        sketches.daily_author_sketches(workspace.table("tweets")),
    )
    return sketches.distinct_authors(workspace.dataset.read("daily_author_sketches"))


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hashtag, within about 1%, to distinguish broad adoption from a few heavy users."""
    return sketches.hashtag_reach(
        read_table(spark, data_dir, "tweets", spread=True),
        read_lookups(spark, data_dir),
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower and retweet percentiles per label, with a rank error of at most 0.01%."""
    return sketches.engagement_quantiles(read_table(spark, data_dir, "tweet_lake"))


def approx_heavy_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hashtags (at least 0.5% of all uses) in English tweets without counting every hashtag."""
    english_tweets = in_language(
        drop_nulls(read_table(spark, data_dir, "tweets", spread=True), "tweetcreatedts")
    )
    return sketches.heavy_hashtags(english_tweets, read_lookups(spark, data_dir))


def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily label shares from a random sample of 1,000 tweets per day, with a standard error under 0.016."""
    return sketches.sampled_sentiment_shares(
        read_table(spark, data_dir, "tweets"), read_lookups(spark, data_dir)
    )
