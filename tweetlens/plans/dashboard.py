"""Publish the four dashboard tables, either in full or incrementally."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tweetlens.operators import insights
from tweetlens.operators.lookup import Lookups
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.distribution import file_packing_conf
from tweetlens.support.filesystem import CommitLog
from tweetlens.support.scratch import materialize
from tweetlens.support.session import run_concurrently, file_listing_conf, settings

# Existing dashboards depend on these exact table names, including the misspelling.
OVERALL_SENTIMENT = "overall_sentiment_ratio"
DAILY_SENTIMENT = "averall_sentiment_ratio_over_time"
DAILY_VOLUME = "count_tweets_over_time"
TOP_HASHTAGS = "top10Hashtags"
INSIGHT_TABLES = (OVERALL_SENTIMENT, DAILY_SENTIMENT, DAILY_VOLUME, TOP_HASHTAGS)

_TOTALS_KEY = ("date", "sentiment", "hashtags")


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _publish(dataset: Dataset, totals: DataFrame) -> None:
    """Write all four tables from materialized ``totals``, the union of daily sentiment counts and hashtag counts."""
    daily_counts = totals.filter(col("hashtags").isNull()).select(
        "date", "sentiment", "count"
    )
    hashtag_counts = totals.filter(col("hashtags").isNotNull()).select(
        "hashtags", "count"
    )
    tables = {
        OVERALL_SENTIMENT: insights.roll_up(daily_counts, "sentiment"),
        DAILY_SENTIMENT: daily_counts,
        DAILY_VOLUME: insights.roll_up(daily_counts, "date"),
        TOP_HASHTAGS: insights.top_hashtags(hashtag_counts),
    }
    run_concurrently(
        dataset.spark, lambda name: dataset.replace(name, tables[name]), tables
    )


def write_insights(dataset: Dataset, tweets: DataFrame, lookups: Lookups) -> None:
    """Overwrite the four dashboard tables. Two column-pruned scans compute all counts before any table is written."""
    top_hashtags = insights.top_hashtags(insights.hashtag_counts(tweets, lookups))
    with settings(
        dataset.spark, file_packing_conf() | file_listing_conf(dataset.spark)
    ):
        totals = materialize(
            _union_by_name(insights.daily_sentiment_counts(tweets), top_hashtags)
        )
    _publish(dataset, totals)


def publish_insights(
    dataset: Dataset, lookups: Lookups, source_table: str = TWEETS_TABLE
) -> None:
    """Rebuild the dashboard tables from ``source_table``. This is the last stage of a refresh."""
    write_insights(dataset, dataset.read(source_table), lookups)


def read_insights(dataset: Dataset) -> DataFrame:
    """Return the union of the four tables. ``insight`` holds each row's source table, and missing columns are null."""
    tables = [
        dataset.read(name).withColumn("insight", lit(name)) for name in INSIGHT_TABLES
    ]
    return _union_by_name(*tables).select("insight", *_TOTALS_KEY, "count")


def merge_into_insights(
    dataset: Dataset, state: str, batch: str, tweets: DataFrame, lookups: Lookups
) -> bool:
    """Merge a batch of lake rows into the dashboard tables without rereading earlier tweets.

    The ``state`` directory holds running totals, including those of every hashtag, because any hashtag may later
    reach the top ten. Writes alternate between two subdirectories, so an interrupted merge leaves the last complete
    totals intact and is safe to retry. Returns ``False`` without making changes if ``batch`` was already applied.
    """
    spark = dataset.spark
    applied_batches = CommitLog(spark, f"{state}/applied")
    if batch in applied_batches:
        return False
    generation = len(applied_batches)
    previous_path, updated_path = (
        f"{state}/totals-{gen % 2}" for gen in (generation - 1, generation)
    )

    counts = insights.day_and_hashtag_counts(tweets, lookups)
    reader = spark.read.schema(counts.schema)
    if generation:
        counts = insights.roll_up(
            counts.unionByName(reader.parquet(previous_path)), *_TOTALS_KEY
        )
    counts.write.mode("overwrite").parquet(updated_path)
    _publish(dataset, reader.parquet(updated_path))
    applied_batches.record(batch)
    return True
