"""Queries for each text cleaning step, the full cleaning pipeline, and reports on the content it removes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tweetlens.functions import text as T
from tweetlens.functions.expressions import ColumnFunction
from tweetlens.operators import cleaning, content
from tweetlens.plans.word_index import WordIndex
from tweetlens.queries import sql
from tweetlens.queries.workspace import Workspace
from tweetlens.sources.tables import read_lookups, read_table


def _read_texts(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "tweets", spread=spread).select(
        "tweetid", "text"
    )


def _transform_texts(
    spark: SparkSession, data_dir: str, transform: ColumnFunction
) -> DataFrame:
    return _read_texts(spark, data_dir).withColumn("text", transform(col("text")))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs from each tweet's text."""
    return _transform_texts(spark, data_dir, T.strip_urls)


STRIP_URLS_SQL = f"SELECT tweetid, text FROM {sql.replace_in_text('tweets', sql.URL)}"


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode one level of named and numeric HTML entities in each tweet's text."""
    return cleaning.decode_entities(
        _read_texts(spark, data_dir), read_lookups(spark, data_dir)
    )


DECODE_ENTITIES_SQL = f"SELECT tweetid, text FROM {sql.decoded('tweets')}"


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove HTML markup from each tweet's text and decode its entities."""
    return cleaning.strip_markup(
        _read_texts(spark, data_dir), read_lookups(spark, data_dir)
    )


STRIP_MARKUP_SQL = f"SELECT tweetid, text FROM {sql.decoded(sql.replace_in_text('tweets', sql.MARKUP))}"


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoticons, pictographs, transport symbols and flags from each tweet's text."""
    return _transform_texts(spark, data_dir, T.strip_emoji)


STRIP_EMOJI_SQL = (
    f"SELECT tweetid, text FROM {sql.replace_in_text('tweets', sql.EMOJI)}"
)


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive spaces in each tweet's text, preserving line breaks."""
    return _transform_texts(spark, data_dir, T.collapse_spaces)


COLLAPSE_SPACES_SQL = (
    f"SELECT tweetid, text FROM {sql.replace_in_text('tweets', ' +', ' ')}"
)


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only ASCII words and sentence punctuation in each tweet's text."""
    return _read_texts(spark, data_dir, spread=True).withColumn(
        "text", T.strip_symbols(col("text"))
    )


STRIP_SYMBOLS_SQL = (
    f"SELECT tweetid, text FROM {sql.replace_in_text('tweets', sql.SYMBOLS, ' ')}"
)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to produce the text that is scored and stored."""
    return cleaning.clean_text(
        _read_texts(spark, data_dir, spread=True), read_lookups(spark, data_dir)
    )


CLEAN_TEXT_SQL = f"SELECT tweetid, text FROM {sql.cleaned('tweets')}"


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets and distinct authors that link to each host."""
    return content.link_hosts(read_table(spark, data_dir, "tweets"))


LINK_HOSTS_SQL = r"""
    SELECT host, count(*) AS tweets, count(DISTINCT userid) AS authors
    FROM (SELECT userid, unnest(list_distinct(list_transform(
              regexp_extract_all(text, '[hH][tT][tT][pP][sS]?://([A-Za-z0-9.-]*)', 1),
              lambda found: regexp_replace(rtrim(lower(found), '.'), '^www\.', '')))) AS host
          FROM tweets)
    WHERE host <> '' GROUP BY host"""


def emoji_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentiment labels per emoji. Cleaning removes the emoji themselves before scoring."""
    return content.emoji_sentiment(
        read_table(spark, data_dir, "tweets", spread=True),
        read_lookups(spark, data_dir),
    )


EMOJI_SENTIMENT_SQL = f"""
    WITH found AS (SELECT text, regexp_extract_all(text, '{sql.EMOJI}') AS emojis FROM tweets)
    SELECT emoji, count(*) AS tweets, sum(len(list_filter(emojis, lambda e: e = emoji)))::BIGINT AS uses,
           {sql.LABEL_COUNTS}
    FROM (SELECT *, unnest(list_distinct(emojis)) AS emoji FROM {sql.classified("found")}) GROUP BY emoji"""


def viral_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most duplicated texts in the lake, which contribute most to the unweighted counts."""
    return content.viral_texts(read_table(spark, data_dir, "tweet_lake"))


VIRAL_TEXTS_SQL = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, text)::INT AS rank, text, count(*) AS copies,
           min(date) AS first_date, max(date) AS last_date, max(retweetcount) AS max_retweets,
           count(*) / (SELECT count(*) FROM tweet_lake) AS share
    FROM tweet_lake WHERE regexp_matches(text, '[A-Za-z0-9]') AND text <> 'None'
    GROUP BY text HAVING copies > 1 QUALIFY rank <= 100"""


SEARCH_QUERIES = (
    "war",
    "peace talks",
    '"river flood"',
    "power -outage",
    '"in the new" -rt',
)


def keyword_search(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = SEARCH_QUERIES
) -> DataFrame:
    """Index the lake and return daily sentiment counts for each keyword or phrase query."""
    workspace = Workspace(spark, data_dir, "search")
    index = WordIndex(spark, workspace.path("index"))
    index.build(workspace.table("tweet_lake"))
    return index.daily_sentiment(queries)


KEYWORD_SEARCH_SQL = f"""
    WITH spaced AS (SELECT *, regexp_replace(lower(' ' || text || ' '), '[^a-z0-9]+', ' ', 'g') AS w FROM tweet_lake),
    judged AS (
        SELECT date, sentiment, unnest({list(SEARCH_QUERIES)}) AS search, unnest([
            w LIKE '% war %', w LIKE '% peace %' AND w LIKE '% talks %', w LIKE '% river flood %',
            w LIKE '% power %' AND w NOT LIKE '% outage %', w LIKE '% in the new %' AND w NOT LIKE '% rt %']) AS found
        FROM spaced)
    SELECT search, date, count(*) AS tweets, {sql.LABEL_COUNTS} FROM judged WHERE found GROUP BY ALL"""
