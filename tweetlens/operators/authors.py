"""Per-account activity, retention, profile and session reports.

The data is skewed: one bot can produce a large share of all rows. Windows therefore never run over all of an
account's tweets, only over its weekly or half-hourly aggregates, or its rows within one range partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    trunc,
    when,
)

from tweetlens.functions.dates import MINUTE, seconds_between, time_bucket
from tweetlens.functions.tallies import (
    LABEL_COLUMNS,
    label_counts,
    net_sentiment,
    sum_columns,
)
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import with_valid_date, drop_nulls
from tweetlens.operators.scoring import classify
from tweetlens.support.scratch import materialize

PROFILE_COLUMNS = ("username", "acctdesc", "location")
SESSION_GAP = 30 * MINUTE


def author_summary(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each account's activity metrics, sentiment counts and share of all rows."""
    posts = with_valid_date(drop_nulls(raw, "userid"))
    # Two distinct counts in one aggregation would triple the rows, so count distinct tweets in a separate scan.
    tweet_counts = posts.groupBy("userid").agg(
        count_distinct("tweetid").alias("tweets")
    )
    time_bounds = F.min("tweetcreatedts").alias("first_at"), F.max(
        "tweetcreatedts"
    ).alias("last_at")
    daily_stats = (
        classify(posts, lookups)
        .groupBy("userid", "date")
        .agg(*label_counts("records"), *time_bounds)
    )
    account_stats = daily_stats.groupBy("userid").agg(
        *sum_columns("records", *LABEL_COLUMNS),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        count("*").alias("active_days"),
    )
    share = (col("records") / posts.agg(count("*")).scalar()).alias("share")
    activity_columns = "records", "tweets", "first_at", "last_at", "active_days"
    return account_stats.join(tweet_counts, "userid").select(
        "userid", *activity_columns, *LABEL_COLUMNS, share
    )


def author_balanced_sentiment(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return the daily ``net`` sentiment and ``balanced_net``, which weights every account equally."""
    author_counts = (
        classify(with_valid_date(drop_nulls(raw, "userid")), lookups)
        .groupBy("date", "userid")
        .agg(*label_counts())
    )
    daily_stats = author_counts.groupBy("date").agg(
        count("*").alias("authors"),
        F.max("tweets").alias("loudest"),
        avg(net_sentiment()).alias("balanced_net"),
        *sum_columns("tweets", "negative", "positive"),
    )
    top_author_share = (col("loudest") / col("tweets")).alias("loudest_share")
    return daily_stats.select(
        "date",
        "tweets",
        "authors",
        top_author_share,
        net_sentiment().alias("net"),
        "balanced_net",
    )


def author_retention(raw: DataFrame) -> DataFrame:
    """Return the share of each weekly cohort of new authors that posts in each later week. Weeks start on Monday."""
    active_weeks = (
        with_valid_date(drop_nulls(raw, "userid"))
        .select("userid", trunc("date", "week").alias("week"))
        .distinct()
    )
    with_cohort = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userid"))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohort_counts = with_cohort.groupBy("cohort_week", week_offset).agg(
        count("*").alias("authors")
    )
    cohort_size = F.max("authors").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumn("retention", col("authors") / cohort_size)


def _profile_runs(raw: DataFrame) -> DataFrame:
    """Return each account's first snapshot and profile changes per range partition (``stretch``), numbered by ``run``.

    Partitions are balanced by row count rather than by time, so even a sudden burst is spread across tasks.
    """
    snapshots = (
        drop_nulls(raw, "userid", "extractedts")
        .groupBy("userid", col("extractedts").alias("valid_from"))
        .agg(F.max(struct(*PROFILE_COLUMNS)).alias("profile"))
        .repartitionByRange("userid", "valid_from")
        .withColumn("stretch", spark_partition_id())
    )
    partition_window = Window.partitionBy("userid", "stretch").orderBy("valid_from")
    flagged = snapshots.withColumn(
        "same", col("profile").eqNullSafe(lag("profile").over(partition_window))
    )
    return flagged.filter(~col("same")).withColumns(
        {
            "run": row_number().over(partition_window),
            "next_in_stretch": lead("valid_from").over(partition_window),
        }
    )


def _link_runs_across_ranges(runs: DataFrame) -> DataFrame:
    """Link each account's runs across range partitions, flagging where the first run ``continues`` a prior version."""
    is_first_run = col("run") == 1
    range_summaries = runs.groupBy("userid", "stretch").agg(
        count("*").alias("runs"),
        min_by("profile", "run").alias("opening"),
        max_by("profile", "run").alias("closing"),
        F.min("valid_from").alias("first_from"),
        F.min(when(is_first_run, col("next_in_stretch"))).alias("second_from"),
    )
    account_window = Window.partitionBy("userid").orderBy("stretch")
    following_window = (
        Window.partitionBy("userid")
        .orderBy(desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues = col("continues")
    first_change_at = when(continues, col("second_from")).otherwise(col("first_from"))
    return range_summaries.withColumn(
        "continues", col("opening").eqNullSafe(lag("closing").over(account_window))
    ).select(
        "userid",
        "stretch",
        "continues",
        (
            F.sum(col("runs") - continues.cast("int")).over(account_window)
            - col("runs")
        ).alias("version_offset"),
        F.min(first_change_at).over(following_window).alias("next_after_stretch"),
    )


def profile_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per account and profile ``version``, valid from when it was first fetched."""
    # Spark samples the data to choose range boundaries. Materialize so both uses below see the same partitioning.
    runs = materialize(_profile_runs(raw))
    linked_runs = runs.join(_link_runs_across_ranges(runs), ["userid", "stretch"])
    return linked_runs.filter((col("run") > 1) | ~col("continues")).select(
        "userid",
        (col("version_offset") + col("run")).cast("int").alias("version"),
        "profile.*",
        "valid_from",
        coalesce("next_in_stretch", "next_after_stretch").alias("valid_to"),
    )


def posting_bursts(raw: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Aggregate rows into partial sessions per account and ``gap_seconds`` bucket. A bucket never spans two sessions."""
    slot = time_bucket(col("tweetcreatedts"), gap_seconds).alias("slot")
    posts = drop_nulls(raw, "userid", "tweetcreatedts")
    bursts = posts.groupBy("userid", slot).agg(
        F.min("tweetcreatedts").alias("session_start"),
        F.max("tweetcreatedts").alias("session_end"),
        count("*").alias("records"),
    )
    return bursts.drop("slot")


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Merge an account's bursts or existing sessions that are at most ``gap_seconds`` apart."""
    account_window = Window.partitionBy("userid").orderBy(
        "session_start", "session_end"
    )
    previous_end = F.max("session_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "after_pause", seconds_between(previous_end, col("session_start")) > gap_seconds
    )
    with_session_id = flagged.withColumn(
        "session", count_if("after_pause").over(account_window)
    )
    sessions = with_session_id.groupBy("userid", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"),
    )
    return sessions.drop("session")
