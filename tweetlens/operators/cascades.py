"""Match retweets to their original posts by author and text, the only join keys available in the exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from tweetlens.functions.dates import HOUR, seconds_between
from tweetlens.functions.expressions import digest
from tweetlens.functions.tallies import sum_columns
from tweetlens.functions.text import retweeted_handle, extract_retweeted_text
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.scoring import classify
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize

_POST_KEY = ["author", "digest"]


def _retweeters(raw: DataFrame) -> DataFrame:
    """Return one row per retweeted post and retweeting account."""
    text = col("text")
    created_at = col("tweetcreatedts")
    source_columns = lower(retweeted_handle(text)).alias(
        "author"
    ), extract_retweeted_text(text).alias("post")
    retweets = (
        drop_nulls(raw, "userid", "tweetcreatedts")
        .filter(text.startswith("RT @"))
        .select(*source_columns, "userid", created_at)
    )
    time_bounds = F.min(created_at).alias("first_at"), F.max(created_at).alias(
        "last_at"
    )
    retweeters = (
        drop_nulls(retweets, "post")
        .groupBy("author", "post", "userid")
        .agg(count("*").alias("records"), *time_bounds)
    )
    return retweeters.withColumn("digest", digest(col("post")))


def retweet_cascades(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per retweeted ``post`` and ``author``, with its ``sentiment`` and distinct ``retweeters`` count.

    If the original was also fetched, ``posted_at`` is its timestamp and ``in_first_hour`` counts the accounts that first
    retweeted it within the next hour. Otherwise both are null. A post later than all retweets is not an original.
    """
    retweeters = materialize(_retweeters(raw))
    grouped_posts = raw.groupBy(
        lower("username").alias("author"), digest(col("text")).alias("digest")
    )
    last_retweets = retweeters.groupBy(_POST_KEY).agg(F.max("last_at").alias("until"))
    originals = grouped_posts.agg(F.min("tweetcreatedts").alias("posted_at")).join(
        last_retweets, _POST_KEY
    )
    originals = originals.filter(col("posted_at") <= col("until"))
    with_posted_at = join_aggregate(retweeters, originals, _POST_KEY, "left")
    delay = seconds_between(col("posted_at"), col("first_at"))
    cascades = with_posted_at.groupBy("author", "post", "posted_at").agg(
        *sum_columns("records"),
        count("*").alias("retweeters"),
        F.sum(delay.between(0, HOUR).cast("int")).alias("in_first_hour"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return classify(cascades.withColumn("text", col("post")), lookups).drop("text")
