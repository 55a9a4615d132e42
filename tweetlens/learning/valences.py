"""Learn valences for slang and other words missing from the lexicon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, count, count_if, explode

from tweetlens.functions.sentiment import words
from tweetlens.operators.cleaning import clean_text
from tweetlens.operators.lookup import Lookups
from tweetlens.schema import NEGATIVE, POSITIVE
from tweetlens.sources.lexicon_files import MAX_VALENCE

# Smoothing prior: every word is treated as if it had also occurred in this many neutral tweets.
PRIOR_EXAMPLES = 10


def learn_word_valences(
    examples: DataFrame, lookups: Lookups, min_examples: int = 5
) -> DataFrame:
    """Estimate each out-of-vocabulary word's ``valence`` from its tweets' mean human label, smoothed toward zero."""

    def count_label(label: str) -> Column:
        return count_if(col("label") == label).alias(label.lower())

    token = explode(array_distinct(words(col("text")))).alias("token")
    occurrences = clean_text(examples, lookups).select("label", token)
    token_counts = occurrences.groupBy("token").agg(
        count("*").alias("examples"), count_label(POSITIVE), count_label(NEGATIVE)
    )
    known_tokens = lookups.lexicon.table.select("token").union(
        lookups.modifiers.table.select("token")
    )
    oov_tokens = token_counts.filter(col("examples") >= min_examples).join(
        known_tokens, "token", "anti"
    )
    smoothed_polarity = (col("positive") - col("negative")) / (
        col("examples") + PRIOR_EXAMPLES
    )
    return oov_tokens.withColumn("valence", MAX_VALENCE * smoothed_polarity)
