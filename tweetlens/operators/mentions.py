"""Build and analyze the graph of mentions and retweets between accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lower, min_by, struct

from tweetlens.functions.tallies import (
    LABEL_COLUMNS,
    label_counts,
    net_sentiment,
    sum_columns,
)
from tweetlens.functions.text import mentioned_handles, retweeted_handle
from tweetlens.operators.communities import find_communities
from tweetlens.operators.graph import laid_out, pagerank
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.scoring import classify
from tweetlens.support.scratch import materialize


def mention_edges(raw: DataFrame) -> DataFrame:
    """Count the distinct tweets in which ``source`` mentions ``target``, and how many of them are retweets."""
    text = col("text")
    tweets = drop_nulls(raw, "tweetid", "username").filter(text.contains("@"))
    parsed = tweets.withColumns(
        {"source": lower("username"), "retweeted": lower(retweeted_handle(text))}
    )
    mentions = parsed.withColumn("handle", explode(mentioned_handles(text))).withColumn(
        "target", lower("handle")
    )
    per_tweet = (
        mentions.filter(col("source") != col("target"))
        .groupBy("source", "target", "tweetid")
        .agg(F.max(col("target") == col("retweeted")).alias("is_retweet"))
    )
    aggregations = count("*").alias("tweets"), count_if("is_retweet").alias("retweets")
    return per_tweet.groupBy("source", "target").agg(*aggregations)


def _weighted_edges(raw: DataFrame) -> DataFrame:
    return mention_edges(raw).select("source", "target", col("tweets").alias("weight"))


def mention_rank(raw: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank ``score`` of each ``account`` in the mention graph."""
    with laid_out(_weighted_edges(raw)) as graph:
        return pagerank(graph, iterations).withColumnRenamed("node", "account")


def community_sentiment(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate sentiment per community of accounts, naming each after its most mentioned member.

    ``mentions`` counts the mentions that its members receive. The label counts cover the tweets they post.
    """
    edges = materialize(_weighted_edges(raw))
    mentions = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("mentions")
    )
    labels = (
        classify(drop_nulls(raw, "username"), lookups)
        .groupBy(lower("username").alias("node"))
        .agg(*label_counts())
    )
    accounts = (
        find_communities(edges)
        .join(mentions, "node", "left")
        .join(labels, "node", "left")
        .fillna(0)
    )
    communities = accounts.groupBy("community").agg(
        min_by("node", struct(-col("mentions"), "node")).alias("leader"),
        count("*").alias("accounts"),
        *sum_columns("mentions", "tweets", *LABEL_COLUMNS),
    )
    return (
        communities.drop("community")
        .withColumnRenamed("leader", "community")
        .withColumn("net", net_sentiment())
    )
