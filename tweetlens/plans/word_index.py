"""Build an inverted index of the lake and serve word and phrase searches without rescanning the lake."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    explode,
    inline,
    lower,
    monotonically_increasing_id,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tweetlens.functions.expressions import matches
from tweetlens.functions.tallies import LABEL_COLUMNS, label_counts, sum_columns
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize, release

_WORD = "[A-Za-z0-9]+"


class Condition(NamedTuple):
    """A phrase of consecutive ``words`` that is required if ``wanted`` is true and excluded otherwise."""

    words: list[str]
    wanted: bool


def parse_conditions(query: str) -> list[Condition]:
    """Parse a search query such as ``flood "river bank" -drill`` into conditions."""
    terms = re.findall(r'(-?)("[^"]*"|\S+)', query)
    conditions = [
        Condition([word.lower() for word in re.findall(_WORD, term)], not negated)
        for negated, term in terms
    ]
    if not conditions or not all(condition.words for condition in conditions):
        raise ValueError(f"Every condition of a search needs a word: {query!r}")
    return conditions


def _matches_condition(condition: Condition) -> Column:
    """Build a predicate that evaluates ``condition`` against ``hits``, a text's postings for the query words."""

    def start_positions(offset: int, word: str) -> Column:
        return transform(
            F.filter("hits", lambda hit: hit["word"] == word),
            lambda hit: hit["position"] - offset,
        )

    phrase_starts = reduce(
        array_intersect,
        (start_positions(offset, word) for offset, word in enumerate(condition.words)),
    )
    return (zeroifnull(array_size(phrase_starts)) > 0) == condition.wanted


class WordIndex:
    """A positional inverted index over distinct texts, stored in a directory with each text's daily label counts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._postings = f"{folder}/postings"
        self._counts = f"{folder}/counts"

    def build(self, lake_df: DataFrame) -> None:
        """Build the index from ``lake_df``. The directory must not already contain an index.

        Postings are sorted by word, so searches can skip most of the data. A frequent word may span several files.
        """
        daily_counts = (
            lake_df.filter(col("text").rlike(_WORD))
            .groupBy("text", "date")
            .agg(*label_counts())
        )
        texts = daily_counts.groupBy("text").agg(
            collect_list(struct("date", "tweets", *LABEL_COLUMNS)).alias("days")
        )
        texts = materialize(texts.withColumn("text_id", monotonically_increasing_id()))
        texts.select("text_id", inline("days")).write.parquet(self._counts)
        postings = texts.select(
            "text_id", posexplode(matches(col("text"), _WORD)).alias("position", "word")
        )
        postings.withColumn("word", lower("word")).orderBy(
            "word", "text_id"
        ).write.parquet(self._postings)
        release(texts)

    def daily_sentiment(self, queries: Sequence[str]) -> DataFrame:
        """Count matching tweets and their labels per ``search`` and date. All queries are evaluated in one pass."""
        parsed = {query: parse_conditions(query) for query in queries}
        words = {
            word
            for conditions in parsed.values()
            for condition in conditions
            for word in condition.words
        }
        postings = self._spark.read.parquet(self._postings).filter(
            col("word").isin(sorted(words))
        )
        hits = postings.groupBy("text_id").agg(
            collect_list(struct("word", "position")).alias("hits")
        )

        # A query with only negated terms also matches texts with no hits, so it requires a left join.
        needs_hits = all(
            any(condition.wanted for condition in conditions)
            for conditions in parsed.values()
        )
        join_type = "inner" if needs_hits else "left"
        counts = join_aggregate(
            self._spark.read.parquet(self._counts), hits, ["text_id"], join_type
        )
        match_exprs = (
            when(reduce(and_, map(_matches_condition, conditions)), query)
            for query, conditions in parsed.items()
        )
        matched_df = counts.withColumn("search", explode(array(*match_exprs))).filter(
            col("search").isNotNull()
        )
        return matched_df.groupBy("search", "date").agg(
            *sum_columns("tweets", *LABEL_COLUMNS)
        )
