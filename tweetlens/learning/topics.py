"""Discover tweet topics by clustering a word co-occurrence graph.

Word pairs that co-occur far more often than chance form edges, and each connected component of the strongest edges is
a topic. The number of topics is therefore data-driven, topics are disjoint, and no texts or words are sampled out.
"""

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from tweetlens.functions.expressions import ColumnFunction, let, record
from tweetlens.functions.tallies import label_counts, net_sentiment
from tweetlens.functions.text import extract_ascii_words
from tweetlens.operators.graph import connected_components
from tweetlens.operators.lookup import Lookup, with_lookup_column
from tweetlens.operators.ranking import top_per_group
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize, materialize_and_measure, release

# Maximum distance between co-occurring words. Pairing all words of a text would be quadratic in its length.
COOCCURRENCE_WINDOW = 8

MIN_PAIR_TEXTS = 5
MIN_LIFT = 2
TOP_ASSOCIATIONS = 4
TERMS_PER_TOPIC = 6

# Smaller components are names or phrases rather than topics.
MIN_TOPIC_WORDS = 4


def _content_words() -> Column:
    return array_except(
        extract_ascii_words(col("text")),
        lit(StopWordsRemover.loadDefaultStopWords("english")),
    )


def _compute_word_associations(tweets: DataFrame) -> DataFrame:
    """Return significantly co-occurring (``word``, ``partner``) pairs with their log-likelihood ``strength``."""
    texts = tweets.select("text").distinct().select(_content_words().alias("words"))
    context_word = explode(F.slice("words", col("pos") + 2, COOCCURRENCE_WINDOW))
    cooccurrences = (
        texts.select("words", posexplode("words"))
        .select("col", context_word)
        .toDF("one", "other")
    )
    counts = cooccurrences.groupBy(
        least("one", "other").alias("word"), greatest("one", "other").alias("partner")
    ).count()
    pairs, (num_pairs, num_cooccurrences) = materialize_and_measure(
        counts, array(count("*"), F.sum("count"))
    )

    symmetric_pairs = pairs.union(pairs.select("partner", "word", "count"))
    totals = materialize(
        symmetric_pairs.groupBy("word").agg(F.sum("count").alias("total"))
    )
    frequent_pairs = symmetric_pairs.filter(col("count") >= MIN_PAIR_TEXTS)
    for join_key in ("word", "partner"):
        frequent_pairs = frequent_pairs.join(
            totals.toDF(join_key, f"{join_key}_total"), join_key
        )
    observed = col("count")
    expected = (
        col("word_total").cast("double")
        * col("partner_total")
        / (2 * (num_cooccurrences or 1))
    )
    strength = (observed * log(observed / expected) - observed + expected).alias(
        "strength"
    )
    scored_pairs = frequent_pairs.filter(observed >= MIN_LIFT * expected).select(
        "word", "partner", strength
    )
    # A strength s occurs by chance with probability below exp(-s), so fewer than one false positive is expected.
    significant_pairs = materialize(
        scored_pairs.filter(col("strength") > math.log(num_pairs or 1))
    )
    release(pairs, totals)
    return significant_pairs


def fit_topics(tweets: DataFrame) -> DataFrame:
    """Return one row per topic ``word``, with its ``weight``, its ``topic`` and that topic's top ``terms``.

    Texts are deduplicated first, so that a single viral text does not become a topic.
    """
    associations = _compute_word_associations(tweets)
    top_associations = top_per_group(
        associations, ["word"], [desc("strength"), "partner"], TOP_ASSOCIATIONS
    )
    endpoints = least("word", "partner").alias("source"), greatest(
        "word", "partner"
    ).alias("target")
    # Keep each word's strongest edge. Other edges must be mutual, so that an ambiguous word does not merge topics.
    edges = (
        top_associations.groupBy(*endpoints)
        .agg(((F.min("rank") == 1) | (count("*") == 2)).alias("holds"))
        .filter("holds")
    )
    members = (
        connected_components(edges)
        .filter(col("size") >= MIN_TOPIC_WORDS)
        .select("node", "component")
    )

    internal_edges = associations.join(members.toDF("word", "component"), "word")
    internal_edges = internal_edges.join(
        members.toDF("partner", "component"), ["partner", "component"]
    )
    weight = F.round(F.sum("strength"), 6).alias("weight")
    words = materialize(
        internal_edges.groupBy("component", "word").agg(
            weight, count("*").alias("partners")
        )
    )
    # Drop star-shaped components, such as those from templated text: their average degree is below two.
    cohesive_components = (
        words.groupBy("component")
        .agg(avg("partners").alias("partners"))
        .filter(col("partners") >= 2)
    )
    top_words = top_per_group(
        words, ["component"], [desc("weight"), "word"], TERMS_PER_TOPIC
    )
    terms = sort_array(collect_list(struct("rank", "word")))["word"]
    topic_names = top_words.groupBy("component").agg(
        terms[0].alias("topic"), array_join(terms, " ").alias("terms")
    )
    topic_words = join_aggregate(
        words, topic_names.join(cohesive_components, "component", "semi"), ["component"]
    )
    return materialize(topic_words.select("word", "weight", "topic", "terms"))


def assign_topics(df: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``terms`` matching the most words in ``text``, or null if none do. Weight breaks ties."""

    def select_best_topic(matches: Column) -> Column:
        def score_topic(terms: Column) -> Column:
            weights = F.filter(matches, lambda entry: entry["terms"] == terms)["weight"]
            return record(words=size(weights), weight=array_max(weights), terms=terms)

        return array_max(transform(array_distinct(matches["terms"]), score_topic))[
            "terms"
        ]

    def get_topic_terms(look_up: ColumnFunction) -> Column:
        return let(
            array_compact(transform(_content_words(), lambda word: look_up(word))),
            select_best_topic,
        )

    topic_lookup = Lookup(
        topics.select("word", struct("weight", "terms").alias("entry")), "word", "entry"
    )
    assigned_df = with_lookup_column(
        df, "terms", get_topic_terms, keys=_content_words(), tables=[topic_lookup]
    )
    return assigned_df.withColumn("topic", substring_index("terms", " ", 1))


def daily_topics(tweets: DataFrame, topics: DataFrame) -> DataFrame:
    """Aggregate label counts and net sentiment by day and ``topic``. Unmatched tweets are grouped under null."""
    assigned_df = assign_topics(tweets.select("date", "sentiment", "text"), topics)
    return (
        assigned_df.groupBy("date", "topic", "terms")
        .agg(*label_counts())
        .withColumn("net", net_sentiment())
    )
