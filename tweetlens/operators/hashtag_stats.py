"""Per-hashtag reports.

Tweets are aggregated by tag and day before any window is applied, so even a tag on a third of all tweets
does not skew the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    datediff,
    desc,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from tweetlens.functions.expressions import record
from tweetlens.functions.tallies import label_counts, net_sentiment
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.ranking import top_per_group
from tweetlens.operators.tagging import explode_tags, prefilter_tagged, with_spellings
from tweetlens.operators.trends import trailing_days_window


def daily_top_hashtags(lake: DataFrame, lookups: Lookups, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent tags per day and language."""
    counts = explode_tags(lake, lookups).groupBy("date", "language", "tag").count()
    return top_per_group(counts, ["date", "language"], [desc("count"), "tag"], k)


def hashtag_sentiment(lake: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute label counts and net sentiment per tag, plus the net sentiment of all tweets without that tag."""
    overall = lake.agg(struct(*label_counts())).scalar()
    tag_counts = (
        explode_tags(lake, lookups)
        .groupBy("tag")
        .agg(*label_counts())
        .withColumn("overall", overall)
    )
    rest_counts = {
        name: col("overall")[name] - col(name)
        for name in ("tweets", "negative", "positive")
    }
    rest_net = try_divide(
        rest_counts["positive"] - rest_counts["negative"], rest_counts["tweets"]
    )
    return tag_counts.withColumns({"net": net_sentiment(), "rest_net": rest_net}).drop(
        "overall"
    )


def trending_hashtags(
    lake: DataFrame, lookups: Lookups, history_days: int = 7, min_growth: int = 3
) -> DataFrame:
    """Find the days on which a tag's count is at least ``min_growth`` times its trailing daily average.

    Add-one smoothing of the average keeps the growth of a new tag finite.
    """
    counts = explode_tags(lake, lookups).groupBy("date", "tag").count()
    prior_count = coalesce(
        F.sum("count").over(trailing_days_window(history_days, 1, "tag")), lit(0)
    )
    current = history_days * col("count")
    baseline = col("prior_count") + history_days
    has_history = datediff("date", lake.agg(F.min("date")).scalar()) >= history_days
    trending = counts.withColumn("prior_count", prior_count).filter(
        has_history & (current >= min_growth * baseline)
    )
    return trending.withColumn("growth", current / baseline)


def hashtag_lifetimes(lake: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each tag's first and last date, peak day and longest streak of consecutive days."""
    daily = explode_tags(lake, lookups).groupBy("tag", "date").count()
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    run_id = unix_date("date") - row_number().over(
        Window.partitionBy("tag").orderBy("date")
    )
    runs = daily.withColumn("run", run_id).withColumn(
        "streak", count("*").over(Window.partitionBy("tag", "run"))
    )
    return runs.groupBy("tag").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("active_days"),
        min_by("date", struct(-col("count"), "date")).alias("peak_date"),
        F.max("count").alias("peak_count"),
        F.max("streak").alias("longest_streak"),
    )


def hashtag_spellings(lake: DataFrame, lookups: Lookups) -> DataFrame:
    """Count the spellings of each normalized tag and select the most frequent as ``display``."""
    # A tweet yields each distinct (tag, spelling) once, and each distinct tag once more with a null spelling.
    variants = zip_with(
        "tags", "spellings", lambda tag, spelling: record(tag=tag, spelling=spelling)
    )
    normalized = transform(
        array_distinct("tags"),
        lambda tag: record(tag=tag, spelling=lit(None).cast("string")),
    )
    occurrences = with_spellings(prefilter_tagged(lake), lookups).select(
        inline(concat(variants, normalized))
    )
    is_spelling = col("spelling").isNotNull()
    counts = occurrences.groupBy("tag", "spelling").count()
    return counts.groupBy("tag").agg(
        count("spelling").alias("spellings"),
        F.max("count").alias("tweets"),
        F.min(when(is_spelling, struct(-col("count"), "spelling")))["spelling"].alias(
            "display"
        ),
        F.max(when(is_spelling, col("count"))).alias("display_tweets"),
    )
