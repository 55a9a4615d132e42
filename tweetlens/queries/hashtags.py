"""Hashtag queries: parsing, normalization, counts, trends and the co-occurrence graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tweetlens.functions import hashtags as H
from tweetlens.operators import cooccurrence, hashtag_stats, insights, tagging
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import in_language
from tweetlens.queries import sql
from tweetlens.sources.tables import read_lookups, read_table

_LAKE_TAG_USES = sql.explode_tags("tweet_lake")


def _tweets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookups]:
    return read_table(spark, data_dir, "tweets", spread=True), read_lookups(
        spark, data_dir
    )


def _lake(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookups]:
    return read_table(spark, data_dir, "tweet_lake", spread=True), read_lookups(
        spark, data_dir
    )


def parse_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tweet's hashtags, preserving their spelling. The serialized column is never evaluated as code."""
    tweets = read_table(spark, data_dir, "tweets", spread=True)
    return tweets.select("tweetid", H.parse_hashtags(col("hashtags")).alias("tags"))


PARSE_HASHTAGS_SQL = f"SELECT tweetid, {sql.HASHTAG_VARIANTS} AS tags FROM tweets"


def normalize_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's distinct hashtags, lowercased and transliterated to Latin script."""
    return tagging.with_tags(*_tweets(spark, data_dir)).select("tweetid", "tags")


NORMALIZE_HASHTAGS_SQL = f"SELECT tweetid, tags FROM {sql.with_tags('tweets')}"


def dedupe_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each tweet's tags so it counts once per tag, and report the number of duplicates removed."""
    duplicate_count = (size(H.parse_hashtags(col("hashtags"))) - size("tags")).alias(
        "repeats"
    )
    return tagging.with_tags(*_tweets(spark, data_dir)).select(
        "tweetid", "tags", duplicate_count
    )


DEDUPE_HASHTAGS_SQL = f"""
    SELECT tweetid, tags, (len({sql.HASHTAG_VARIANTS}) - len(tags))::INT AS repeats FROM {sql.with_tags("tweets")}"""


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode hashtags into one row per tweet and tag."""
    return tagging.explode_tags(*_tweets(spark, data_dir)).select("tweetid", "tag")


EXPLODE_HASHTAGS_SQL = f"SELECT tweetid, tag FROM {sql.explode_tags('tweets')}"


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count English tweets per hashtag."""
    return insights.hashtag_counts(*_lake(spark, data_dir))


HASHTAG_COUNTS_SQL = f"SELECT tag AS hashtags, count(*) AS count FROM {sql.explode_tags(sql.ENGLISH_LAKE)} GROUP BY tag"


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags by English tweet count."""
    return insights.top_hashtags(hashtag_counts(spark, data_dir))


TOP_HASHTAGS_SQL = f"{HASHTAG_COUNTS_SQL} ORDER BY count DESC, tag LIMIT 10"


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per day and language."""
    return hashtag_stats.daily_top_hashtags(*_lake(spark, data_dir))


DAILY_TOP_HASHTAGS_SQL = f"""
    SELECT date, language, row_number() OVER (PARTITION BY date, language ORDER BY count(*) DESC, tag)::INT AS rank,
           tag, count(*) AS count
    FROM {_LAKE_TAG_USES} GROUP BY date, language, tag QUALIFY rank <= 10"""


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of each hashtag's English tweets with that of all other English tweets."""
    lake, lookups = _lake(spark, data_dir)
    return hashtag_stats.hashtag_sentiment(in_language(lake), lookups)


HASHTAG_SENTIMENT_SQL = f"""
    WITH overall AS (SELECT count(*) AS tweets, {sql.LABEL_COUNTS} FROM {sql.ENGLISH_LAKE}),
    per_tag AS (SELECT tag, count(*) AS tweets, {sql.LABEL_COUNTS} FROM {sql.explode_tags(sql.ENGLISH_LAKE)} GROUP BY tag)
    SELECT *, (positive - negative) / tweets AS net,
           ((SELECT positive - negative FROM overall) - (positive - negative))
               / nullif((SELECT tweets FROM overall) - tweets, 0) AS rest_net
    FROM per_tag"""


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags whose daily count spikes relative to the previous seven days."""
    return hashtag_stats.trending_hashtags(*_lake(spark, data_dir))


TRENDING_HASHTAGS_SQL = f"""
    WITH uses AS (SELECT date, tag, count(*) AS n FROM {_LAKE_TAG_USES} GROUP BY ALL)
    SELECT a.date, a.tag, a.n AS count, coalesce(sum(b.n), 0)::BIGINT AS prior_count,
           7 * a.n / (prior_count + 7) AS growth
    FROM uses a LEFT JOIN uses b ON b.tag = a.tag AND b.date BETWEEN a.date - 7 AND a.date - 1
    WHERE a.date >= (SELECT min(date) + 7 FROM tweet_lake)
    GROUP BY a.date, a.tag, a.n HAVING 7 * a.n >= 3 * (prior_count + 7)"""


def hashtag_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first, last and peak dates and its longest streak of consecutive days."""
    return hashtag_stats.hashtag_lifetimes(*_lake(spark, data_dir))


HASHTAG_LIFETIMES_SQL = f"""
    WITH days AS (
        SELECT tag, date, count(*) AS n, date - row_number() OVER (PARTITION BY tag ORDER BY date)::INT AS run
        FROM {_LAKE_TAG_USES} GROUP BY tag, date)
    SELECT tag, min(date) AS first_date, max(date) AS last_date, count(*) AS active_days,
           first(date ORDER BY n DESC, date) AS peak_date, max(n) AS peak_count, max(streak) AS longest_streak
    FROM (SELECT *, count(*) OVER (PARTITION BY tag, run) AS streak FROM days) GROUP BY tag"""


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spelling variants of each normalized hashtag and select the most common one for display."""
    return hashtag_stats.hashtag_spellings(*_lake(spark, data_dir))


HASHTAG_SPELLINGS_SQL = f"""
    WITH spelt AS (
        SELECT spelling, count(*) AS n
        FROM (SELECT unnest(list_distinct({sql.HASHTAG_VARIANTS})) AS spelling FROM tweet_lake) GROUP BY spelling),
    totals AS (SELECT tag, count(*) AS tweets FROM {_LAKE_TAG_USES} GROUP BY tag)
    SELECT tag, count(*) AS spellings, tweets, first(spelling ORDER BY n DESC, spelling) AS display,
           max(n) AS display_tweets
    FROM (SELECT spelling, n, {sql.transliterate("spelling")} AS tag FROM {sql.with_transliteration_map("spelt")})
    JOIN totals USING (tag) GROUP BY tag, tweets"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring hashtag pairs with their count, Jaccard similarity and lift."""
    return cooccurrence.hashtag_pairs(*_lake(spark, data_dir))


HASHTAG_PAIRS_SQL = f"""
    WITH uses AS MATERIALIZED (
        SELECT id, unnest(tags) AS tag FROM (SELECT row_number() OVER () AS id, tags FROM {sql.with_tags("tweet_lake")})),
    counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM uses)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, together / (a.n + b.n - together) AS jaccard,
           together * (SELECT count(DISTINCT id) FROM uses) / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n HAVING together >= 2"""

_SYMMETRIC_EDGES = f"""
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour, together, jaccard
    FROM ({HASHTAG_PAIRS_SQL})"""


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into connected components linked by strong co-occurrence."""
    return cooccurrence.hashtag_clusters(*_lake(spark, data_dir))


HASHTAG_CLUSTERS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({_SYMMETRIC_EDGES}) WHERE jaccard >= 0.2),
    reached(tag, other) AS (
        SELECT tag, tag FROM links
        UNION
        SELECT reached.tag, neighbour FROM reached JOIN links ON links.tag = reached.other)
    SELECT tag, min(other) AS cluster, count(*) AS cluster_size FROM reached GROUP BY tag"""


def hashtag_polarity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity over the co-occurrence graph to hashtags missing from the lexicon."""
    return cooccurrence.hashtag_polarity(*_lake(spark, data_dir))


HASHTAG_POLARITY_SPREAD_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (FROM ({_SYMMETRIC_EDGES}) LEFT JOIN lexicon ON token = tag),
    steps(step, tag, anchored, polarity) AS (
        SELECT DISTINCT 0, tag, valence IS NOT NULL, coalesce(valence, 0) FROM links
        UNION ALL
        SELECT step + 1, links.tag, valence IS NOT NULL, coalesce(valence, sum(together * polarity) / sum(together))
        FROM steps JOIN links ON neighbour = steps.tag WHERE step < 10 GROUP BY step, links.tag, valence)
    SELECT tag, anchored, polarity FROM steps WHERE step = 10"""
