"""Sentiment and volume over time.

All windows run over daily aggregates rather than individual tweets, so their size is bounded by the number of days.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping_id,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_samp,
    when,
)

from tweetlens.functions.dates import to_local_date
from tweetlens.functions.tallies import (
    LABEL_COLUMNS,
    label_counts,
    label_shares,
    net_sentiment,
)
from tweetlens.operators.insights import roll_up
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.tagging import explode_tags


def trailing_days_window(
    max_lag: int, min_lag: int, *partition_cols: str
) -> WindowSpec:
    """Build a range window from ``max_lag`` through ``min_lag`` calendar days before the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("date"))
        .rangeBetween(-max_lag, -min_lag)
    )


def local_day_counts(raw: DataFrame, timezones: list[str]) -> DataFrame:
    """Count tweets per calendar day in each of ``timezones``, in a single scan."""
    local_dates = [
        to_local_date(col("tweetcreatedts"), timezone).alias(timezone)
        for timezone in timezones
    ]
    counts = drop_nulls(raw, "tweetcreatedts").groupBy(*local_dates).count()
    return roll_up(counts.unpivot("count", timezones, "zone", "date"), "zone", "date")


def daily_sentiment_shares(lake: DataFrame) -> DataFrame:
    """Compute daily label counts, label shares and a running total, filling date gaps with zero counts."""
    by_date = Window.orderBy("date")
    daily = lake.groupBy("date").agg(*label_counts())
    # Extend each date up to the day before the next one, so that exploding the ranges fills the gaps.
    date_ranges = daily.withColumns(
        {
            "running_tweets": F.sum("tweets").over(by_date),
            "until": coalesce(date_sub(lead("date").over(by_date), 1), "date"),
        }
    )
    date_spine = date_ranges.withColumn(
        "day", explode(sequence(unix_date("date"), unix_date("until")))
    )
    has_tweets = col("day") == unix_date("date")
    count_cols = ["tweets", *LABEL_COLUMNS]
    filled = date_spine.withColumns(
        {name: when(has_tweets, col(name)).otherwise(0) for name in count_cols}
    )
    return filled.select(
        date_from_unix_date("day").alias("date"),
        *count_cols,
        *label_shares(),
        "running_tweets"
    )


def rolling_net_sentiment(lake: DataFrame) -> DataFrame:
    """Compute net sentiment per language over a rolling seven-day window and over the preceding seven days."""

    def compute_net(window: WindowSpec) -> Column:
        return F.sum(col("positive") - col("negative")).over(window) / F.sum(
            "tweets"
        ).over(window)

    current_week = trailing_days_window(6, 0, "language")
    prior_week = trailing_days_window(13, 7, "language")
    daily = lake.groupBy("language", "date").agg(*label_counts())
    return daily.select(
        "language",
        "date",
        F.sum("tweets").over(current_week).alias("tweets_7d"),
        compute_net(current_week).alias("net_7d"),
        compute_net(prior_week).alias("prior_net_7d"),
    )


def sentiment_shifts(
    lake: DataFrame, history_days: int = 14, min_tweets: int = 30, min_z: float = 3.0
) -> DataFrame:
    """Compare each day's ``net`` sentiment with its trailing mean, giving the difference in standard errors as ``z``.

    Duplicates and copies mean tweets are not independent, so the error is estimated from the between-day variance,
    unless the day's own sampling error is larger. A day is flagged as ``shifted`` if ``abs(z) >= min_z``, it has at
    least ``min_tweets`` tweets, and at least half of the days in the trailing window have data.
    """
    daily = lake.groupBy("date").agg(*label_counts())
    window = trailing_days_window(history_days, 1)
    prior_net = avg(net_sentiment()).over(window)
    observed_days = count("*").over(window)
    day_variance = var_samp(net_sentiment()).over(window) * (
        1 + try_divide(lit(1), observed_days)
    )
    # A tweet's sentiment is -1, 0 or 1, so its mean square is the share of non-neutral tweets.
    tweet_variance = (
        avg(1 - col("neutral") / col("tweets")).over(window) - prior_net * prior_net
    )
    z = try_divide(
        net_sentiment() - prior_net,
        sqrt(greatest(day_variance, tweet_variance / col("tweets"))),
    )
    has_enough_data = (col("tweets") >= min_tweets) & (
        2 * observed_days >= history_days
    )
    is_shift = z.isNotNull() & (F.abs(z) >= min_z) & has_enough_data
    metrics = {
        "net": net_sentiment(),
        "prior_net": prior_net,
        "z": z,
        "shifted": is_shift,
    }
    return daily.withColumns(metrics).drop(*LABEL_COLUMNS)


def _spike_days(lake: DataFrame, history_days: int, factor: float) -> DataFrame:
    daily = lake.groupBy("date").agg(count("*").alias("tweets"))
    with_history = daily.withColumns(
        {
            "busy_days": collect_list("tweets").over(
                trailing_days_window(history_days, 1)
            ),
            "age": datediff("date", F.min("date").over(Window.orderBy("date"))),
        }
    )
    zero_padding = array_repeat(lit(0).cast("long"), history_days - size("busy_days"))
    sorted_counts = concat(zero_padding, sort_array("busy_days"))
    median = (
        sorted_counts[(history_days - 1) // 2] + sorted_counts[history_days // 2]
    ) / 2
    with_baseline = with_history.filter(col("age") >= history_days).select(
        "date", "tweets", median.alias("baseline")
    )
    return with_baseline.filter(col("tweets") > factor * col("baseline"))


def volume_spikes(
    lake: DataFrame, lookups: Lookups, history_days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Find days with over ``factor`` times the trailing median volume, and each one's top tag by day-over-day gain."""
    spikes = _spike_days(lake, history_days, factor)
    # Collects at most one value per calendar day. Filtering on literal dates lets the scan prune all other days.
    dates = {
        spike.date - timedelta(lag)
        for spike in spikes.select("date").collect()
        for lag in (0, 1)
    }
    tag_counts = (
        explode_tags(lake.filter(col("date").isin(sorted(dates))), lookups)
        .groupBy("tag", "date")
        .count()
    )
    prior_count = coalesce(
        F.sum("count").over(trailing_days_window(1, 1, "tag")), lit(0)
    )
    top_tags = (
        tag_counts.withColumn("loss", prior_count - col("count"))
        .groupBy("date")
        .agg(F.min(struct("loss", "tag")).alias("leader"))
        .select("date", "leader.tag", (-col("leader.loss")).alias("tag_gain"))
    )
    return spikes.join(top_tags, "date", "left")


def sentiment_cube(lake: DataFrame) -> DataFrame:
    """Count tweets over a cube of month, language and sentiment. ``level`` has a bit set per rolled-up dimension."""
    counts = lake.groupBy(
        trunc("date", "month").alias("month"), "language", "sentiment"
    ).count()
    dimensions = ["month", "language", "sentiment"]
    cube = counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"), F.sum("count").alias("count")
    )
    return cube.select("level", *dimensions, "count")
