"""Dashboard aggregations. All counts are row counts; tweets are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    length,
    lit,
    when,
)

from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import in_language
from tweetlens.operators.tagging import explode_tags, with_tags
from tweetlens.schema import ENGLISH

TOP_HASHTAGS = 10


def sentiment_counts(lake: DataFrame) -> DataFrame:
    """Count tweets per ``sentiment``."""
    return lake.groupBy("sentiment").count()


def daily_sentiment_counts(lake: DataFrame) -> DataFrame:
    """Count tweets per ``date`` and ``sentiment``."""
    return lake.groupBy("date", "sentiment").count()


def daily_counts(lake: DataFrame) -> DataFrame:
    """Count tweets per ``date``."""
    return lake.groupBy("date").count()


def control_totals(lake: DataFrame) -> DataFrame:
    """Compute row, retweet and text length totals per ``date``, for reconciling two copies of the lake."""
    return lake.groupBy("date").agg(
        count("*").alias("count"),
        coalesce(F.sum("retweetcount"), lit(0)).alias("retweets"),
        F.sum(length("text")).alias("text_chars"),
    )


def hashtag_counts(
    lake: DataFrame, lookups: Lookups, language: str = ENGLISH
) -> DataFrame:
    """Count tweets in ``language`` per tag. The tag is returned in the ``hashtags`` column."""
    return (
        explode_tags(in_language(lake, language), lookups)
        .groupBy(col("tag").alias("hashtags"))
        .count()
    )


def day_and_hashtag_counts(
    lake: DataFrame, lookups: Lookups, language: str = ENGLISH
) -> DataFrame:
    """Compute the union of :func:`daily_sentiment_counts` and :func:`hashtag_counts` in a single scan."""
    tagged = with_tags(
        lake.withColumn("hashtags", when(col("language") == language, col("hashtags"))),
        lookups,
    )
    # Prepend a null sentinel to the tags so that each tweet contributes one row to the daily counts.
    exploded = tagged.withColumn("hashtags", explode_outer(array_prepend("tags", None)))
    group_keys = (
        when(col("hashtags").isNull(), col(name)).alias(name)
        for name in ("date", "sentiment")
    )
    return exploded.groupBy(*group_keys, "hashtags").count()


def top_hashtags(counts: DataFrame, k: int = TOP_HASHTAGS) -> DataFrame:
    """Return the top ``k`` rows of :func:`hashtag_counts`, breaking ties by tag in ascending order."""
    return counts.orderBy(desc("count"), "hashtags").limit(k)


def roll_up(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum finer-grained counts by ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))
