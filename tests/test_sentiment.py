"""Tests for tokenization, valences, sentiment scores and labels."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, struct

from tests.builders import listed
from tweetlens.functions import sentiment as S
from tweetlens.operators import scoring
from tweetlens.support.session import create_small_df


def texts(spark, values):
    return create_small_df(spark, [(text,) for text in values], "text string")


def test_tokenizer_matches_reference_on_all_short_texts(spark):
    def reference_tokenize(text):
        tokens = [token for token in text.lower().split(" ") if len(token) > 1]
        return [
            stripped if len(stripped := token.strip("?!.,")) > 1 else token
            for token in tokens
        ]

    samples = ["".join(characters) for characters in product("Ab!. ", repeat=6)]
    actual = listed(texts(spark, samples).withColumn("words", S.words(col("text"))))
    assert dict(actual) == {text: reference_tokenize(text) for text in samples}


def test_valences_are_adjusted_for_context(spark, lookups):
    expected = {
        ("a good, day", 1): 2.0,
        ("GOOD day", 1): 2.733,
        ("GOOD DAY", 1): 2.0,
        ("BAD 42", 1): -3.233,
        ("very bad", 2): -2.793,
        ("very barely so good", 4): 2 + 0.293 * 0.9 - 0.293 * 0.95,
        ("not one bit of good", 5): 2.0,
        ("never NOT good", 3): 2 * 0.74 * 0.74,
        ("very MEH", 2): 0.0,
        ("good But bad but war", 1): 1.0,
        ("good But bad but war", 3): -3.75,
        ("good But bad but war", 5): -4.5,
    }
    valences_df = scoring.explode_valences(
        texts(spark, {"", "nothing known", *(text for text, _ in expected)}), lookups
    )
    actual = {
        (text, position): scaled_valence / S.VALENCE_SCALE
        for text, position, _, scaled_valence in listed(valences_df)
    }
    assert actual == pytest.approx(expected)


def test_scores_and_labels(spark, lookups):
    # Each value is (negative weight, neutral weight, positive weight, net valence, label).
    expected = {
        "good": (0, 0, 3, 2, "POSITIVE"),
        "the report is out!!": (0, 4, 0, 0, "NEUTRAL"),
        "not good": (2.48, 1, 0, -1.48, "NEGATIVE"),
        "GREAT news today!!": (0, 2, 5.317, 4.317, "POSITIVE"),
        "good but terrible": (4, 1, 2, -2, "NEGATIVE"),
        "good terrible!!!": (3, 0, 3, 0, "NEUTRAL"),
        "meh war?": (4, 1, 0, -3, "NEGATIVE"),
        "meh war???": (4.54, 1, 0, -3.54, "NEGATIVE"),
        "meh war????!!!!!!": (6.128, 1, 0, -5.128, "NEGATIVE"),
        "don t love it": (0, 2, 4, 3, "POSITIVE"),
        "good" + " word" * 17: (0, 17, 3, 2, "NEGATIVE"),
        "word " * 30_000 + "good " * 30_000: (0, 30_000, 90_000, 60_000, "POSITIVE"),
        " a ": (0, 0, 0, 0, "NEUTRAL"),
    }
    rows = listed(
        scoring.with_sentiment(
            scoring.with_scores(texts(spark, expected), lookups), lookups
        )
    )
    assert len(rows) == len(expected)
    for text, scores, label in rows:
        *weights, net, expected_label = expected[text]
        shares = [weight / (sum(weights) or 1) for weight in weights]
        assert list(scores.values()) == pytest.approx(
            [*shares, net / math.sqrt(net * net + 15)]
        ), text
        assert label == expected_label, text


def test_threshold_rule_on_hand_picked_shares(spark):
    expected = [
        (0.7, 0.3, 0.0, "NEGATIVE"),
        (0.0, 0.3, 0.7, "POSITIVE"),
        (0.0, 0.951, 0.049, "NEUTRAL"),
        (0.0, 0.9505, 0.0495, "NEUTRAL"),
        (0.0, 0.95, 0.05, "NEGATIVE"),
        (0.0, 0.85, 0.15, "NEGATIVE"),
        (0.0, 0.8, 0.2, "POSITIVE"),
        (0.25, 0.5, 0.25, "NEGATIVE"),
        (0.3, 0.25, 0.45, "POSITIVE"),
        (0.45, 0.08, 0.47, "NEGATIVE"),
        (0.43, 0.08, 0.49, "POSITIVE"),
        (0.499, 0.001, 0.5, "POSITIVE"),
        (0.5, 0.0, 0.5, "NEUTRAL"),
        (0.0, 0.0, 0.0, "NEUTRAL"),
    ]
    shares_df = create_small_df(
        spark, [case[:3] for case in expected], "neg double, neu double, pos double"
    )
    assert (
        listed(
            shares_df.withColumn(
                "label", S.threshold_label(struct("neg", "neu", "pos"))
            )
        )
        == expected
    )


def test_threshold_rule_matches_iterative_reference_for_all_shares(spark):
    def count_steps_to_threshold(share, increment):
        steps = 0
        while share <= 0.6:
            share, steps = share + increment, steps + 1
        return steps

    grid_df = spark.range(1, 951).select(
        "id", explode(sequence(lit(0), 1000 - col("id"))).alias("down")
    )
    shares_df = grid_df.selectExpr(
        "down / 1000 AS neg", "id / 1000 AS neu", "(1000 - id - down) / 1000 AS pos"
    )
    for neg, neu, pos, label in listed(
        shares_df.withColumn("label", S.threshold_label(struct("neg", "neu", "pos")))
    ):
        positive_crosses_first = count_steps_to_threshold(
            pos, neu / 2
        ) < count_steps_to_threshold(neg, neu / 2)
        assert label == ("POSITIVE" if positive_crosses_first else "NEGATIVE"), (
            neg,
            neu,
            pos,
        )


def test_compound_rule_has_no_negative_bias(spark, lookups):
    expected = {
        "good" + " word" * 17: "POSITIVE",
        "bad" + " word" * 17: "NEGATIVE",
        "word": "NEUTRAL",
    }
    assert (
        dict(
            listed(
                scoring.with_sentiment(
                    texts(spark, expected), lookups, S.compound_label
                )
            )
        )
        == expected
    )
