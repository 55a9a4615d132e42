"""Regression of retweet counts on sentiment, controlling for audience size and hashtag count."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop, log1p, size

from tweetlens.operators.audience import with_valid_counters
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.tagging import with_tags
from tweetlens.schema import NEGATIVE, POSITIVE
from tweetlens.support.session import create_small_df


def fit_least_squares(
    df: DataFrame, response_col: str, feature_cols: list[str]
) -> DataFrame:
    """Fit OLS with an intercept and return each ``term`` with its ``coefficient``, ``r_squared`` and ``n``.

    The solution needs only the means and covariances, which are computed in a single pass. If features are linearly
    dependent, the minimum-norm solution is returned. For empty input, the coefficients and ``r_squared`` are null.
    """
    variables = [*feature_cols, response_col]
    covariances = [
        covar_pop(*pair) for pair in combinations_with_replacement(variables, 2)
    ]
    n, means, upper_triangle = df.agg(
        count("*"), array(*map(avg, variables)), array(*covariances)
    ).first()

    coefficients, r_squared = [None] * len(variables), None
    if n:
        cov_matrix = np.zeros((len(variables), len(variables)))
        cov_matrix[np.triu_indices_from(cov_matrix)] = upper_triangle
        cov_matrix += np.triu(cov_matrix, 1).T
        response_cov = cov_matrix[:-1, -1]
        response_variance = cov_matrix[-1, -1]
        slopes = np.linalg.lstsq(cov_matrix[:-1, :-1], response_cov)[0]
        coefficients = [means[-1] - slopes @ means[:-1], *slopes]
        r_squared = (
            slopes @ response_cov / response_variance if response_variance else None
        )
    report_rows = [
        (term, value, r_squared, n)
        for term, value in zip(["intercept", *feature_cols], coefficients)
    ]
    return create_small_df(
        df.sparkSession,
        report_rows,
        "term string, coefficient double, r_squared double, n bigint",
    )


def retweet_regression(lake: DataFrame, lookups: Lookups) -> DataFrame:
    """Regress log retweets on log followers, the number of tags and the label. Neutral tweets are the baseline."""
    features = {
        "log_followers": log1p("followers"),
        "tag_count": size("tags"),
        "negative": (col("sentiment") == NEGATIVE).cast("int"),
        "positive": (col("sentiment") == POSITIVE).cast("int"),
    }
    tweets_df = with_tags(with_valid_counters(lake), lookups)
    return fit_least_squares(
        tweets_df.withColumns({**features, "response": log1p("retweetcount")}),
        "response",
        list(features),
    )
