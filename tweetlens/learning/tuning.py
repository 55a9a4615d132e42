"""Tune the classifier's hyperparameters by cross-validation."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from tweetlens.learning.classifier import (
    SentimentModel,
    Hyperparameters,
    fit,
    predict,
    prepare_features,
)
from tweetlens.operators.lookup import Lookups
from tweetlens.support.scratch import materialize
from tweetlens.support.session import run_concurrently, create_small_df

PARAM_GRID = (
    Hyperparameters(penalty=50.0),
    Hyperparameters(penalty=5.0),
    Hyperparameters(penalty=0.5),
)
NUM_FOLDS = 3


def tune_hyperparameters(
    examples: DataFrame,
    lookups: Lookups,
    model_dir: str,
    param_grid: Sequence[Hyperparameters] = PARAM_GRID,
) -> DataFrame:
    """Cross-validate each entry of ``param_grid``, refit the best on all ``examples`` and save it to ``model_dir``.

    Returns one row per ``setting`` (numbered from 1) and non-empty ``fold``. Folds are assigned by tweet id. The
    first setting with the highest mean accuracy is flagged as ``chosen``.
    """
    spark = examples.sparkSession
    features_df = materialize(
        prepare_features(examples, lookups)
        .drop("text")
        .withColumn("fold", pmod("tweetid", NUM_FOLDS))
    )
    fold_sizes = dict(features_df.groupBy("fold").count().collect())
    params_by_id = dict(enumerate(param_grid, start=1))

    def evaluate_accuracy(trial: tuple[int, int]) -> Fraction:
        setting_id, fold = trial
        pipeline = fit(
            features_df.filter(col("fold") != fold), params_by_id[setting_id]
        )
        predictions = predict(pipeline, features_df.filter(col("fold") == fold))
        return Fraction(
            predictions.filter(col("predicted") == col("label")).count(),
            fold_sizes[fold],
        )

    trials = list(product(params_by_id, sorted(fold_sizes)))
    results = dict(zip(trials, run_concurrently(spark, evaluate_accuracy, trials)))
    best_id = max(
        params_by_id,
        key=lambda setting_id: sum(results[setting_id, fold] for fold in fold_sizes),
    )
    SentimentModel(fit(features_df, params_by_id[best_id]), lookups).save(
        spark, model_dir
    )

    report = [
        (setting_id, fold, fold_sizes[fold], float(accuracy), setting_id == best_id)
        for (setting_id, fold), accuracy in results.items()
    ]
    return create_small_df(
        spark,
        report,
        "setting int, fold int, examples bigint, accuracy double, chosen boolean",
    )
