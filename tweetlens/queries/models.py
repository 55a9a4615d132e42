"""Model training and inference on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tweetlens.learning import (
    classifier,
    regression,
    similarity,
    topics,
    tuning,
    valences,
)
from tweetlens.operators.evaluation import labelled_examples
from tweetlens.operators.prepare import with_valid_date, in_language
from tweetlens.queries import sql
from tweetlens.queries.sentiment import EXAMPLES
from tweetlens.queries.workspace import Workspace
from tweetlens.schema import LAKE_COLUMNS
from tweetlens.sources.lake import write_lake
from tweetlens.sources.lexicon_files import write_lexicon_file
from tweetlens.sources.tables import read_lookups, read_table
from tweetlens.support.scratch import materialize


def _examples(workspace: Workspace) -> DataFrame:
    return labelled_examples(workspace.table("tweets"), workspace.table("tweet_labels"))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the human labels, save it and return its predictions for the 20% holdout set."""
    workspace = Workspace(spark, data_dir, "training")
    return classifier.train(
        _examples(workspace), workspace.lookups, workspace.path("model")
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold cross-validation accuracy for three settings. Refit the best on all examples and save it."""
    workspace = Workspace(spark, data_dir, "tuning")
    return tuning.tune_hyperparameters(
        _examples(workspace), workspace.lookups, workspace.path("model")
    )


def model_label_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dated tweets with a saved and reloaded model, write them to a lake and return their labels."""
    workspace = Workspace(spark, data_dir, "labelling")
    classifier.train(_examples(workspace), workspace.lookups, workspace.path("model"))
    model = classifier.SentimentModel.load(spark, workspace.path("model"))
    labelled = model.classify(with_valid_date(workspace.table("tweets", spread=True)))
    # The lake omits tweet IDs, so the result is a separate output. Cache to avoid running inference twice.
    labelled = labelled.select("tweetid", *LAKE_COLUMNS).persist()
    try:
        write_lake(labelled.drop("tweetid"), workspace.path("lake"))
        return materialize(labelled.select("tweetid", "date", "sentiment"))
    finally:
        labelled.unpersist()


def learn_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn valences for out-of-lexicon words from human labels and write them to a lexicon file."""
    workspace = Workspace(spark, data_dir, "valences")
    learned_valences = materialize(
        valences.learn_word_valences(_examples(workspace), workspace.lookups)
    )
    write_lexicon_file(learned_valences, workspace.path("learned_lexicon"))
    return learned_valences


LEARN_WORD_VALENCES_SQL = f"""
    SELECT token, count(*) AS examples,
           count(*) FILTER (label = 'POSITIVE') AS positive, count(*) FILTER (label = 'NEGATIVE') AS negative,
           4 * (positive - negative) / (examples + {valences.PRIOR_EXAMPLES}) AS valence
    FROM (SELECT label, unnest(list_distinct(list_transform({sql.TOKENS}, lambda t: lower(t)))) AS token
          FROM {sql.cleaned(EXAMPLES)})
    WHERE token NOT IN (SELECT token FROM lexicon UNION SELECT token FROM modifier_words)
    GROUP BY token HAVING examples >= 5"""


def retweet_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress retweets on sentiment, controlling for audience size and hashtags."""
    lake = read_table(spark, data_dir, "tweet_lake", spread=True)
    return regression.retweet_regression(lake, read_lookups(spark, data_dir))


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to English tweets and return each topic's top terms, daily volume and sentiment."""
    english_tweets = in_language(read_table(spark, data_dir, "tweet_lake", spread=True))
    return topics.daily_topics(english_tweets, topics.fit_topics(english_tweets))


def similar_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's ten nearest neighbours by tweet text similarity, as candidates for tracking."""
    return similarity.similar_hashtags(
        read_table(spark, data_dir, "tweet_lake"), read_lookups(spark, data_dir)
    )
