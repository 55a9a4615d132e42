"""Tweet content reports: linked hosts, emoji, distinctive words and viral texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    log,
    struct,
    transform,
    when,
)

from tweetlens.functions import text as T
from tweetlens.functions.expressions import record
from tweetlens.functions.sentiment import VALENCE_SCALE
from tweetlens.functions.tallies import LABEL_COLUMNS, label_counts
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.ranking import top_overall, top_per_group
from tweetlens.operators.scoring import classify, explode_valences
from tweetlens.schema import LABELS


def link_hosts(raw: DataFrame) -> DataFrame:
    """Count tweets and distinct authors per linked ``host``."""
    links = raw.filter(col("text").contains("://")).withColumn(
        "host", explode(T.link_hosts(col("text")))
    )
    return links.groupBy("host").agg(
        count("*").alias("tweets"), count_distinct("userid").alias("authors")
    )


def emoji_sentiment(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return usage and sentiment counts per ``emoji``. Tweets are scored after cleaning, which removes the emoji."""
    with_emoji = raw.filter(col("text").rlike(T.EMOJI_PATTERN)).select(
        "text", T.extract_emoji(col("text")).alias("found")
    )
    # Emit one labelled row per distinct emoji to count tweets, and one unlabelled row per occurrence to count uses.
    tweet_entries = transform(
        array_distinct("found"),
        lambda emoji: record(emoji=emoji, sentiment=col("sentiment")),
    )
    usage_entries = transform(
        "found", lambda emoji: record(emoji=emoji, sentiment=lit(None).cast("string"))
    )
    exploded = classify(with_emoji, lookups).select(
        inline(concat(tweet_entries, usage_entries))
    )
    totals = exploded.groupBy("emoji").agg(
        *label_counts("entries"), count("sentiment").alias("tweets")
    )
    return totals.select(
        "emoji",
        "tweets",
        (col("entries") - col("tweets")).alias("uses"),
        *LABEL_COLUMNS
    )


def daily_sentiment_drivers(lake: DataFrame, lookups: Lookups, k: int = 5) -> DataFrame:
    """Return each day's ``k`` words with the most positive (``up``) and most negative (``down``) total valence."""
    valences = explode_valences(lake.select("date", "text"), lookups)
    exact_sum = F.sum(col("units").cast("decimal(18,0)")).alias("units")
    word_totals = (
        valences.groupBy("date", "token")
        .agg(count("*").alias("uses"), exact_sum)
        .filter(col("units") != 0)
    )
    with_direction = word_totals.withColumn(
        "direction", when(col("units") > 0, "up").otherwise("down")
    )
    top_words = top_per_group(
        with_direction, ["date", "direction"], [F.abs("units").desc(), "token"], k
    )
    return top_words.withColumn(
        "total", col("units").cast("double") / VALENCE_SCALE
    ).drop("units")


def distinctive_words(lake: DataFrame, k: int = 20, min_tweets: int = 5) -> DataFrame:
    """Return each label's ``k`` words with the highest smoothed log odds ratio against the other two labels."""

    def build_label_stats(label: str) -> Column:
        label_count = col(label.lower())
        label_total = col("totals")[label.lower()]
        other_count = col("tweets") - label_count
        other_total = col("totals.tweets") - label_total
        odds_ratio = (
            (label_count + 1.0)
            * (other_total - other_count + 1)
            / ((label_total - label_count + 1.0) * (other_count + 1))
        )
        return record(
            sentiment=lit(label),
            tweets=label_count,
            other_tweets=other_count,
            odds=odds_ratio,
        )

    tweet_words = lake.select(
        "sentiment",
        explode(array_distinct(T.extract_ascii_words(col("text")))).alias("word"),
    )
    totals = lake.agg(struct(*label_counts())).scalar()
    word_counts = (
        tweet_words.groupBy("word").agg(*label_counts()).withColumn("totals", totals)
    )
    candidates = word_counts.select(
        "word", inline(array(*map(build_label_stats, LABELS)))
    ).filter(col("tweets") >= min_tweets)
    top_words = top_per_group(candidates, ["sentiment"], [desc("odds"), "word"], k)
    return top_words.withColumn("score", log("odds")).drop("odds")


def viral_texts(lake: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most repeated texts and their share of all rows, excluding missing texts and those with no words."""
    texts = lake.filter(
        col("text").rlike(r"\p{Alnum}") & (col("text") != T.MISSING_TEXT)
    )
    text_stats = texts.groupBy("text").agg(
        count("*").alias("copies"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("retweetcount").alias("max_retweets"),
    )
    top_texts = top_overall(
        text_stats.filter(col("copies") > 1), [desc("copies"), "text"], k
    )
    return top_texts.withColumn("share", col("copies") / lake.agg(count("*")).scalar())
