"""A sentiment classifier trained on human labels: logistic regression on a tweet's words and lexicon scores."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    greatest,
    lit,
    when,
)

from tweetlens.functions.sentiment import threshold_label, words
from tweetlens.operators.cleaning import clean_text
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.scoring import with_scores
from tweetlens.schema import LABELS, NEUTRAL
from tweetlens.sources.tables import read_lookups, write_lookups
from tweetlens.support.scratch import materialize
from tweetlens.support.session import run_concurrently

# One in this many labelled tweets is held out. Splitting on the tweet id keeps the split deterministic.
HOLDOUT_MODULUS = 5

# Lexicon scores are thermometer-encoded, with one token per bucket reached. The scores are known to be predictive, and
# spreading their weight over several tokens avoids most of the regularization intended for word features.
_SCORE_BUCKETS = 16


@dataclass(frozen=True)
class Hyperparameters:
    """Training hyperparameters. The L2 ``penalty`` is divided by the number of training examples."""

    penalty: float = 5.0
    iterations: int = 15
    word_features: int = 1 << 17
    """Number of hashed features. Hashing bounds the model size without dropping any words."""


def _score_tokens(name: str, score: Column) -> Column:
    """Encode a score as tokens, or none if it is negative. Tokens contain a space, so they never equal a word."""
    bucket_count = F.round(greatest(score, lit(0.0)) * _SCORE_BUCKETS).cast("int")
    return F.slice(
        lit([f"{name} {bucket}" for bucket in range(_SCORE_BUCKETS)]), 1, bucket_count
    )


def prepare_features(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Clean ``text`` and add its lexicon ``scores`` and the model's input ``terms``: words and score tokens."""
    scores = col("scores")
    signals = {
        "neg": scores["neg"],
        "pos": scores["pos"],
        "up": scores["compound"],
        "down": -scores["compound"],
    }
    terms = concat(
        words(col("text")),
        *(_score_tokens(name, signal) for name, signal in signals.items()),
    )
    return with_scores(clean_text(raw_df, lookups), lookups).withColumn("terms", terms)


def fit(
    features_df: DataFrame, params: Hyperparameters = Hyperparameters()
) -> PipelineModel:
    """Fit a pipeline to the output of :func:`prepare_features`, which must include a ``label`` column."""
    target = (array_position(lit(list(LABELS)), col("label")) - 1).alias("target")
    # Add-one smoothing: one featureless example per label ensures all three classes appear in any training set.
    prior_df = features_df.sparkSession.range(len(LABELS), numPartitions=1).select(
        "id", array().cast("array<string>")
    )
    train_df = features_df.select(target, "terms").union(prior_df)
    reg_param = params.penalty / train_df.count()
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            binary=True,
            numFeatures=params.word_features,
        ),
        LogisticRegression(
            labelCol="target",
            regParam=reg_param,
            maxIter=params.iterations,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(pipeline: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` label and its probability (``confidence``) to the output of :func:`prepare_features`."""
    label = lit(list(LABELS))[col("prediction").cast("int")].alias("predicted")
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return pipeline.transform(features_df).select(
        *features_df.columns, label, confidence
    )


@dataclass(frozen=True)
class SentimentModel:
    """A fitted pipeline and its preprocessing lookup tables, bundled so that a saved model can classify raw tweets."""

    pipeline: PipelineModel
    lookups: Lookups

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the pipeline and its lookup tables to a new directory."""
        writes = (
            lambda: self.pipeline.save(f"{model_dir}/pipeline"),
            lambda: write_lookups(self.lookups, f"{model_dir}/lookups"),
        )
        run_concurrently(spark, lambda write: write(), writes)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SentimentModel":
        """Load the model saved in ``model_dir``."""
        return cls(
            PipelineModel.load(f"{model_dir}/pipeline"),
            read_lookups(spark, f"{model_dir}/lookups"),
        )

    def classify(self, raw_df: DataFrame) -> DataFrame:
        """Clean ``text`` and add ``sentiment`` using the model instead of the lexicon rule. Null text is neutral."""
        predictions_df = predict(
            self.pipeline,
            prepare_features(
                raw_df.withColumn("missing", col("text").isNull()), self.lookups
            ),
        )
        sentiment = when(col("missing"), NEUTRAL).otherwise(col("predicted"))
        return predictions_df.select(*raw_df.columns, sentiment.alias("sentiment"))


def train(
    examples_df: DataFrame,
    lookups: Lookups,
    model_dir: str,
    params: Hyperparameters = Hyperparameters(),
) -> DataFrame:
    """Fit a model on the training split, save it to ``model_dir`` and return its predictions for the holdout set.

    The holdout accuracy of both the model and the lexicon rule is written to ``<model_dir>/accuracy``.
    """
    features_df = materialize(prepare_features(examples_df, lookups).drop("text"))
    is_holdout = col("tweetid") % HOLDOUT_MODULUS == 0
    pipeline = fit(features_df.filter(~is_holdout), params)
    SentimentModel(pipeline, lookups).save(examples_df.sparkSession, model_dir)

    predictions_df = predict(pipeline, features_df.filter(is_holdout))
    prediction_by_metric = {
        "model_accuracy": col("predicted"),
        "lexicon_accuracy": threshold_label(col("scores")),
    }
    accuracies = [
        avg((prediction == col("label")).cast("int")).alias(name)
        for name, prediction in prediction_by_metric.items()
    ]
    predictions_df.agg(count("*").alias("examples"), *accuracies).write.parquet(
        f"{model_dir}/accuracy"
    )
    return predictions_df.select("tweetid", "label", "predicted", "confidence")
