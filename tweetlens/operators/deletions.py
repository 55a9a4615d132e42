"""Measure which posts their authors delete, and how applying those deletions biases the stored sentiment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    product,
    struct,
    when,
)

from tweetlens.functions.dates import DAY, to_local_date, seconds_between
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.scoring import classify


def _posts_with_deletion_time(
    raw: DataFrame, notices: DataFrame, lookups: Lookups
) -> DataFrame:
    """Deduplicate posts to their first fetch and add the earliest ``deleted_at``, or null if there is no notice.

    Notices without a deletion time fall back to ``received_at``.
    """
    classified = classify(drop_nulls(raw, "tweetid", "tweetcreatedts"), lookups)
    first_fetch = F.min(struct("extractedts", "tweetcreatedts", "sentiment")).alias(
        "first"
    )
    deletions = notices.groupBy("tweetid").agg(
        F.min(coalesce("deleted_at", "received_at")).alias("deleted_at")
    )
    return (
        classified.groupBy("tweetid")
        .agg(first_fetch)
        .join(deletions, "tweetid", "left")
        .select("first.*", "deleted_at")
    )


def deletion_impact(raw: DataFrame, notices: DataFrame, lookups: Lookups) -> DataFrame:
    """Return ``posts`` and ``deleted`` counts per posting date, with net sentiment before and after deletions.

    ``net_after`` is null if all of a day's posts were deleted.
    """
    score = (
        when(col("sentiment") == "POSITIVE", 1)
        .when(col("sentiment") == "NEGATIVE", -1)
        .otherwise(0)
    )
    by_date = _posts_with_deletion_time(raw, notices, lookups).groupBy(
        to_local_date(col("tweetcreatedts")).alias("date")
    )
    return by_date.agg(
        count("*").alias("posts"),
        count("deleted_at").alias("deleted"),
        avg(score).alias("net_before"),
        avg(when(col("deleted_at").isNull(), score)).alias("net_after"),
    )


def deletion_survival(
    raw: DataFrame, notices: DataFrame, lookups: Lookups
) -> DataFrame:
    """Estimate post survival probability per ``sentiment`` and age in whole days (Kaplan and Meier, 1958).

    Observation ends when the last notice is received, and later posts are excluded. Posts not deleted by then are
    right-censored (``at_risk`` only up to their age at that time), so recent posts do not inflate survival. A deletion
    dated before its post counts at age 0. Ages with no deleted or censored posts have no row.
    """
    observation_end = notices.agg(F.max("received_at")).scalar()
    posts = _posts_with_deletion_time(
        raw.filter(col("tweetcreatedts") <= observation_end), notices, lookups
    )
    observed_seconds = seconds_between(
        col("tweetcreatedts"), least("deleted_at", observation_end)
    )
    with_age = posts.withColumn(
        "age_days", greatest(floor(observed_seconds / DAY), lit(0))
    )
    age_counts = with_age.groupBy("sentiment", "age_days").agg(
        count("*").alias("ends"), count("deleted_at").alias("deleted")
    )

    age_window = Window.partitionBy("sentiment").orderBy("age_days")
    at_risk = F.sum("ends").over(
        age_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival = (
        product(1 - col("deleted") / col("at_risk")).over(age_window).alias("survival")
    )
    return age_counts.withColumn("at_risk", at_risk).select(
        "sentiment", "age_days", "at_risk", "deleted", survival
    )
