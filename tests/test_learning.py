"""Models recover known patterns from synthetic tweets and are evaluated on held-out rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.builders import at, lake_rows, listed, make_raw_tweets, serialize_hashtags
from tweetlens.learning import classifier, topics
from tweetlens.learning.regression import retweet_regression
from tweetlens.learning.similarity import similar_hashtags
from tweetlens.operators.evaluation import labelled_examples
from tweetlens.queries import models
from tweetlens.schema import LABELS
from tweetlens.sources.tables import SCHEMAS, read_table, table_path, write_lookups
from tweetlens.support.session import create_small_df

# Words that predict the label. None of them are in the lexicon.
SLANG = {
    "NEGATIVE": ["yuck", "ugh"],
    "NEUTRAL": ["report", "update"],
    "POSITIVE": ["yay", "lit"],
}
TRUE_LABELS = dict(enumerate(random.Random(1).choices(LABELS, k=450), start=-50))

TOPIC_WORDS = {
    "sport": "goal match coach league score team keeper pitch".split(),
    "weather": "rain flood storm cloud wind frost thunder fog".split(),
    "travel": "train ticket station platform ferry harbor cabin luggage".split(),
}


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfghklmnprstvw", k=8)) for _ in range(count)]


@pytest.fixture(scope="module")
def labelled_dir(spark, lookups, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("labelled"))
    rng = random.Random(1)
    records = [
        {
            "tweetid": tweet_id,
            "text": f"the {rng.choice(SLANG[label])} w{rng.randrange(30)}",
            "tweetcreatedts": at(),
        }
        for tweet_id, label in TRUE_LABELS.items()
    ]
    edge_cases = [
        {"tweetid": 1000, "tweetcreatedts": at()},
        {"tweetid": 1005, "text": "unseen", "tweetcreatedts": at()},
        {},
    ]
    make_raw_tweets(spark, [*records, records[0], *edge_cases]).write.parquet(
        table_path(output_dir, "tweets")
    )
    labels = [
        (tweet_id, label, at())
        for tweet_id, label in (TRUE_LABELS | {1000: "POSITIVE", 1005: None}).items()
    ]
    create_small_df(spark, labels, SCHEMAS["tweet_labels"]).write.parquet(
        table_path(output_dir, "tweet_labels")
    )
    write_lookups(lookups, output_dir)
    return output_dir


def accuracy(predictions):
    return np.mean(
        [
            predictions[tweet_id] == label
            for tweet_id, label in TRUE_LABELS.items()
            if tweet_id % 5 == 0
        ]
    )


def test_model_learns_slang(spark, labelled_dir):
    rows = listed(models.train_sentiment_model(spark, labelled_dir))
    assert sorted(row[:2] for row in rows) == [
        example for example in TRUE_LABELS.items() if example[0] % 5 == 0
    ]
    assert accuracy({tweet_id: predicted for tweet_id, _, predicted, _ in rows}) > 0.95
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in rows)


def test_held_out_labels_do_not_leak_into_training(
    spark, lookups, labelled_dir, tmp_path
):
    examples_df = labelled_examples(
        *(read_table(spark, labelled_dir, name) for name in ("tweets", "tweet_labels"))
    )
    is_held_out = col("tweetid") % 5 == 0
    # A model trained on these rows would learn that the marker means NEGATIVE.
    overrides = {"text": concat("text", lit(" marker")), "label": lit("NEGATIVE")}
    poisoned_df = examples_df.withColumns(
        {
            name: when(is_held_out, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    predictions = dict(
        listed(
            classifier.train(poisoned_df, lookups, str(tmp_path)),
            "tweetid",
            "predicted",
        )
    )
    assert accuracy(predictions) > 0.95
    assert spark.read.parquet(str(tmp_path / "accuracy")).first().lexicon_accuracy == 0

    reclassified_df = classifier.SentimentModel.load(spark, str(tmp_path)).classify(
        poisoned_df.filter(is_held_out)
    )
    assert dict(listed(reclassified_df, "tweetid", "sentiment")) == predictions


def test_saved_model_labels_every_row_with_timestamp(spark, labelled_dir):
    rows = listed(
        models.model_label_tweets(spark, labelled_dir), "tweetid", "sentiment"
    )
    assert len(rows) == len(TRUE_LABELS) + 3
    assert (
        accuracy(dict(rows)) > 0.95
        and dict(rows)[1000] == "NEUTRAL"
        and dict(rows)[1005] in LABELS
    )


def test_tuning_selects_first_setting_with_best_mean_score(spark, labelled_dir):
    rows = sorted(listed(models.tune_sentiment_model(spark, labelled_dir)))
    assert [row[:3] for row in rows] == [
        (setting, fold, 150) for setting in (1, 2, 3) for fold in range(3)
    ]
    mean_scores = {
        setting: np.mean([row[3] for row in rows if row[0] == setting])
        for setting in (1, 2, 3)
    }
    assert {setting for setting, *_, is_selected in rows if is_selected} == {
        max(mean_scores, key=mean_scores.get)
    }
    assert max(mean_scores.values()) > 0.95


def test_learned_valence_signs_match_tweet_labels(spark, labelled_dir):
    valences = dict(
        listed(models.learn_word_valences(spark, labelled_dir), "token", "valence")
    )
    assert (
        valences["yuck"] < -3
        and valences["report"] == 0
        and valences["yay"] > 3
        and abs(valences["the"]) < 0.5
    )


def test_regression_matches_numpy_least_squares(spark, lookups):
    rng = random.Random(1)
    samples = [
        (rng.randrange(10**6), rng.randrange(4), rng.choice(LABELS), rng.randrange(99))
        for _ in range(200)
    ]
    records = [
        {
            "followers": followers,
            "hashtags": serialize_hashtags(*"abc"[:num_tags]),
            "sentiment": label,
            "retweetcount": retweets,
        }
        for followers, num_tags, label, retweets in [
            *samples,
            (-1, 0, "NEUTRAL", 5),
            (5, 0, "NEUTRAL", None),
        ]
    ]
    features = [
        [1, np.log1p(followers), num_tags, label == "NEGATIVE", label == "POSITIVE"]
        for followers, num_tags, label, _ in samples
    ]
    response = np.log1p([retweets for *_, retweets in samples])
    coefficients, (residual,), *_ = np.linalg.lstsq(np.array(features), response)

    rows = listed(retweet_regression(lake_rows(spark, records), lookups))
    assert [row[1] for row in rows] == pytest.approx(coefficients)
    assert rows[0][2:] == (pytest.approx(1 - residual / (200 * response.var())), 200)


@pytest.mark.parametrize("count", [5, 30])
def test_topic_model_recovers_all_synthetic_topics(spark, count):
    rng = random.Random(1)
    noise_words = generate_words("chatter", 300)
    words_by_topic = {str(i): generate_words(i, 10) for i in range(count)}
    records = [
        {
            "location": name,
            "text": " ".join(rng.sample(words, 4) + rng.sample(noise_words, 3)),
        }
        for name, words in [*words_by_topic.items()] * 300
    ]
    lake_df = lake_rows(spark, [*records, {"text": "None"}, {}])
    model = topics.fit_topics(lake_df)
    assignment_counts = Counter(
        listed(topics.assign_topics(lake_df, model), "location", "topic")
    )
    assert assignment_counts.pop((None, None)) == 2
    assert len(assignment_counts) == count and all(
        topic in words_by_topic[name] for name, topic in assignment_counts
    )
    assert (
        sum(
            num_tweets
            for (num_tweets,) in listed(topics.daily_topics(lake_df, model), "tweets")
        )
        == len(records) + 2
    )


def test_too_few_distinct_texts_are_counted_under_null_topic(spark):
    lake_df = lake_rows(
        spark, [{"text": "one viral text that everybody keeps passing along"}] * 99
    )
    assert listed(
        topics.daily_topics(lake_df, topics.fit_topics(lake_df)), "topic", "tweets"
    ) == [(None, 99)]


def test_rare_synonyms_are_found_among_thousands_of_tags(spark, lookups):
    rng = random.Random(1)
    noise_words = generate_words("chatter", 2000)
    shared_words = generate_words("shared", 8)
    tag_specs = {f"tag{i}": (rng.sample(noise_words, 6), 8) for i in range(2000)}
    tag_specs |= {"rare": (shared_words, 6), "scarce": (shared_words, 6)}
    records = [
        {"hashtags": serialize_hashtags(tag), "text": " ".join(rng.sample(words, 4))}
        for tag, (words, num_tweets) in tag_specs.items()
        for _ in range(num_tweets)
    ]
    nearest = dict(
        listed(
            similar_hashtags(lake_rows(spark, records), lookups, k=1),
            "tag",
            "similar_tag",
        )
    )
    assert nearest.keys() == tag_specs.keys()
    assert (nearest["rare"], nearest["scarce"]) == ("scarce", "rare")


def test_model_beats_majority_class_baseline_on_sample_data(spark, data_dir):
    rows = listed(models.train_sentiment_model(spark, data_dir), "label", "predicted")
    majority_count = max(Counter(label for label, _ in rows).values())
    assert (
        sum(label == predicted for label, predicted in rows) - majority_count
    ) / len(rows) >= 0.15


def test_synonyms_are_found_without_cooccurrence(spark, lookups):
    rng = random.Random(1)
    records = [
        {
            "hashtags": serialize_hashtags(f"{name}{variant}"),
            "text": " ".join(["the", *rng.sample(TOPIC_WORDS[name], 4)]),
        }
        for name in [*TOPIC_WORDS] * 30
        for variant in "ab"
    ]
    lake_df = lake_rows(
        spark, [*records, {"hashtags": serialize_hashtags("wordless")}, {}]
    )
    expected = {
        f"{name}{a}": f"{name}{b}" for name in TOPIC_WORDS for a, b in ("ab", "ba")
    }
    assert (
        dict(listed(similar_hashtags(lake_df, lookups, k=1), "tag", "similar_tag"))
        == expected
    )
    assert listed(
        similar_hashtags(lake_df, lookups, ["sporta"], k=1), "tag", "similar_tag"
    ) == [("sporta", "sportb")]
