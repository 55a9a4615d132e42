"""Attribute week-over-week changes in net sentiment to account behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    trunc,
    when,
)

from tweetlens.functions.expressions import record
from tweetlens.functions.tallies import label_counts, net_sentiment, sum_columns
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import with_valid_date, drop_nulls
from tweetlens.operators.scoring import classify
from tweetlens.support.scratch import materialize


def _with_prior_week(
    counts: DataFrame, keys: list[str], current: str, prior: str
) -> DataFrame:
    """Return current and prior week structs of ``tweets`` and ``net`` per week and ``keys``; null for missing weeks."""
    metrics = record(tweets=col("tweets"), net=net_sentiment())
    exploded = counts.select(
        *keys, "week", metrics.alias("state"), explode(lit([0, 7])).alias("ahead")
    )
    aggs = (
        F.max(when(col("ahead") == lag, col("state"))).alias(name)
        for lag, name in ((0, current), (7, prior))
    )
    return exploded.groupBy(*keys, date_add("week", "ahead").alias("week")).agg(*aggs)


def sentiment_change_sources(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Decompose each week's change in ``net`` sentiment into four additive effects.

    Accounts active in both weeks change their sentiment (tone) or tweet share (activity); the others join or leave.
    Effects are measured at the midpoint of the two weeks. Weeks start on Monday and require tweets in the prior week.
    """
    labelled = classify(with_valid_date(drop_nulls(raw, "userid")), lookups)
    accounts = materialize(
        labelled.groupBy("userid", trunc("date", "week").alias("week")).agg(
            *label_counts()
        )
    )
    totals = accounts.groupBy("week").agg(
        *sum_columns("tweets", "negative", "positive")
    )
    # Safe to broadcast: one row per calendar week.
    weekly = broadcast(
        drop_nulls(
            _with_prior_week(totals, [], "all_now", "all_prior"), "all_now", "all_prior"
        )
    )
    joined = _with_prior_week(accounts, ["userid"], "now", "prior").join(weekly, "week")

    net = col("now.net")
    prior_net = col("prior.net")
    weight, prior_weight = (
        col(f"{period}.tweets") / col(f"all_{period}.tweets")
        for period in ("now", "prior")
    )
    midpoint = (col("all_now.net") + col("all_prior.net")) / 2

    def sum_effect(name: str, contribution: Column) -> Column:
        return coalesce(F.sum(contribution), lit(0.0)).alias(f"{name}_effect")

    return joined.groupBy(
        "week", col("all_now.net").alias("net"), col("all_prior.net").alias("prior_net")
    ).agg(
        count(net + prior_net).alias("stayers"),
        count_if(prior_net.isNull()).alias("joiners"),
        count_if(net.isNull()).alias("leavers"),
        sum_effect("tone", (net - prior_net) * (weight + prior_weight) / 2),
        sum_effect(
            "activity", (weight - prior_weight) * ((net + prior_net) / 2 - midpoint)
        ),
        sum_effect("join", when(prior_net.isNull(), weight * (net - midpoint))),
        sum_effect("leave", when(net.isNull(), prior_weight * (midpoint - prior_net))),
    )
