"""Approximate aggregations using bounded-size sketches and sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    rand,
    trunc,
)

from tweetlens.functions.tallies import label_counts, label_shares
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import with_valid_date, drop_nulls
from tweetlens.operators.ranking import top_per_group
from tweetlens.operators.scoring import classify
from tweetlens.operators.tagging import explode_tags
from tweetlens.support.scratch import materialize

# HyperLogLog sketches with 2**14 registers take 8 KB at most and have a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# The probability that prefiltering leaves a day with fewer rows than the sample size.
_UNDERSAMPLE_PROBABILITY = 1e-20


def daily_author_sketches(raw: DataFrame) -> DataFrame:
    """Compute the daily number of ``records`` and a mergeable HyperLogLog ``sketch`` of their authors."""
    sketch = hll_sketch_agg("userid", HLL_BITS).alias("sketch")
    return (
        with_valid_date(drop_nulls(raw, "userid"))
        .groupBy("date")
        .agg(count("*").alias("records"), sketch)
    )


def distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per day, per month and overall by merging :func:`daily_author_sketches`."""
    periods = create_map(
        lit("day"),
        "date",
        lit("month"),
        trunc("date", "month"),
        lit("all"),
        lit(None).cast("date"),
    )
    by_period = sketches.select("*", explode(periods).alias("grain", "period")).groupBy(
        "grain", "period"
    )
    authors = hll_sketch_estimate(hll_union_agg("sketch")).alias("authors")
    return by_period.agg(F.sum("records").alias("records"), authors)


def hashtag_reach(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute the exact tweet count and approximate distinct author count per tag."""
    estimate = hll_sketch_estimate(hll_sketch_agg("userid", HLL_BITS))
    by_tag = explode_tags(drop_nulls(raw, "userid"), lookups).groupBy("tag")
    return by_tag.agg(
        count("*").alias("tweets"), least(estimate, count("*")).alias("authors")
    )


def engagement_quantiles(
    lake: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of followers and retweets per label. Null and negative counts are excluded."""
    values = lake.unpivot(
        "sentiment", ["followers", "retweetcount"], "metric", "value"
    ).filter(col("value") >= 0)
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    aggregated = values.groupBy("sentiment", "metric").agg(
        count("*").alias("n"), estimates.alias("values")
    )
    percentile_cols = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "percentile", "value"
    )
    return aggregated.select("*", percentile_cols).select(
        "sentiment", "metric", "percentile", "n", "value"
    )


def heavy_hashtags(
    df: DataFrame, lookups: Lookups, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every tag with a relative frequency of at least ``support``, none below ``support - error``.

    Each task keeps one frequent-items sketch, regardless of tag cardinality.
    """
    threshold = support - error / 2
    # A sketch that tracks m items has a count error below 3.5 / m of the total.
    capacity = math.ceil(3.5 / (error / 2))
    frequent = call_function(
        "approx_top_k", col("tag"), lit(math.ceil(1 / (support - error))), lit(capacity)
    )
    summary = explode_tags(df, lookups).agg(
        frequent.alias("frequent"), count("*").alias("total")
    )
    estimates = summary.select(inline("frequent").alias("tag", "estimate"), "total")
    return estimates.filter(col("estimate") >= threshold * col("total"))


def sample_per_day(raw: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` rows per day uniformly without replacement, or all rows if the day has fewer.

    Adds ``date`` and the day's number of ``tweets``. Each row gets a random sort key and the smallest keys are
    selected. Rows whose key is almost certainly too large are filtered out before the shuffle (Meng, ICML 2013).
    """
    df = with_valid_date(raw)
    # Once materialized, the totals have a known size, so Spark broadcasts them only if they are under its threshold.
    totals = materialize(df.groupBy("date").agg(count("*").alias("tweets")))
    margin = -math.log(_UNDERSAMPLE_PROBABILITY)
    cutoff = size + margin + math.sqrt(margin**2 + 2 * margin * size)
    candidates = (
        df.withColumn("lot", rand(seed))
        .join(totals, "date")
        .filter(col("lot") * col("tweets") < cutoff)
    )
    return top_per_group(candidates, ["date"], ["lot"], size).drop("rank", "lot")


def sampled_sentiment_shares(
    raw: DataFrame, lookups: Lookups, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate daily label shares by scoring a sample of ``size`` rows per day."""
    sample = sample_per_day(raw.select("tweetcreatedts", "text"), size, seed)
    daily = (
        classify(sample, lookups)
        .groupBy("date", "tweets")
        .agg(*label_counts("sampled"))
    )
    return daily.select("date", "tweets", "sampled", *label_shares("sampled"))
