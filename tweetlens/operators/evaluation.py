"""Evaluate and calibrate the lexicon-based sentiment labels."""

from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    size,
    try_divide,
)

from tweetlens.functions import sentiment as S
from tweetlens.functions.expressions import ColumnFunction, record
from tweetlens.operators.cleaning import clean_text
from tweetlens.operators.lookup import Lookups, with_lookup_column
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.scoring import with_scores
from tweetlens.schema import LABELS


def usable_labels(labels: DataFrame) -> DataFrame:
    """Drop the human labels that were skipped or misspelt."""
    return labels.filter(col("label").isin(*LABELS))


def labelled_examples(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``tweetid, label, text`` per labelled tweet, deduplicating repeated fetches by taking the minimum text."""
    valid_labels = usable_labels(labels).select("tweetid", "label")
    texts = drop_nulls(raw, "text").groupBy("tweetid").agg(F.min("text").alias("text"))
    # If the labels can be broadcast, Spark pushes the semi join down to the scan and shuffles only labelled texts.
    return valid_labels.join(texts.join(valid_labels, "tweetid", "semi"), "tweetid")


def precision_and_recall(
    predictions: DataFrame, prediction_column: str = "sentiment"
) -> DataFrame:
    """Compute precision and recall per label, comparing ``prediction_column`` with the human ``label``."""

    def count_outcomes(label: str) -> Column:
        is_actual = col("label") == label
        is_predicted = col(prediction_column) == label
        return record(
            label=lit(label),
            examples=count_if(is_actual),
            predicted=count_if(is_predicted),
            correct=count_if(is_actual & is_predicted),
        )

    counts = predictions.agg(
        array(*map(count_outcomes, LABELS)).alias("tallies")
    ).select(inline("tallies"))
    return counts.withColumns(
        {
            "precision": try_divide("correct", "predicted"),
            "recall": try_divide("correct", "examples"),
        }
    )


def calibrated_shares(daily_counts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the lexicon's ``share`` and the estimated human-labelled ``calibrated_share`` per day and label.

    ``daily_counts`` counts tweets by ``date`` and lexicon ``sentiment``. The labelled ``predictions`` give a confusion
    matrix, whose per-label rates do not depend on a day's class distribution. Each day's true shares are estimated by
    inverting it (Forman, 2008), then clipped at zero and normalised to sum to 1.
    """
    # Smooth with one correct example per label, so the system stays solvable when a label has no examples.
    confusion = np.eye(len(LABELS))
    for sentiment, label, example_count in (
        predictions.groupBy("sentiment", "label").count().collect()
    ):
        confusion[LABELS.index(sentiment), LABELS.index(label)] += example_count
    inverse_confusion = np.linalg.pinv(confusion / confusion.sum(axis=0))

    shares = [
        F.sum(col("count") * (col("sentiment") == name).cast("int")) / F.sum("count")
        for name in LABELS
    ]
    estimates = [
        greatest(sum(map(mul, shares, weights)), lit(0.0))
        for weights in inverse_confusion.tolist()
    ]
    label_structs = (
        record(label=lit(name), share=share, calibrated_share=estimate / sum(estimates))
        for name, share, estimate in zip(LABELS, shares, estimates)
    )
    return (
        daily_counts.groupBy("date")
        .agg(array(*label_structs).alias("labels"))
        .select("date", inline("labels"))
    )


def label_rule_comparison(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Cross-tabulate the stored threshold labels with those of the unbiased compound rule."""
    scores = col("scores")
    label_columns = S.threshold_label(scores).alias("sentiment"), S.compound_label(
        scores
    ).alias("compound_label")
    crosstab = (
        with_scores(clean_text(raw, lookups), lookups)
        .select(*label_columns)
        .groupBy("sentiment", "compound_label")
        .count()
    )
    return crosstab.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy())
    )


def lexicon_coverage(lake: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the stored tweets and tokens with a lexicon match, per language."""

    def count_known_tokens(valence_of: ColumnFunction) -> Column:
        return size(F.filter("words", lambda word: valence_of(word).isNotNull()))

    tokenized = lake.select("language", S.words(col("text")).alias("words"))
    with_counts = with_lookup_column(
        tokenized,
        "known",
        count_known_tokens,
        keys=col("words"),
        tables=[lookups.lexicon],
    )
    language_stats = with_counts.groupBy("language").agg(
        count("*").alias("tweets"),
        count_if(size("words") == 0).alias("blank_tweets"),
        count_if(col("known") > 0).alias("matched_tweets"),
        F.sum(size("words")).alias("tokens"),
        F.sum("known").alias("known_tokens"),
    )
    return language_stats.withColumn("coverage", try_divide("known_tokens", "tokens"))
