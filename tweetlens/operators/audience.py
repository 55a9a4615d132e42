"""Sentiment reports by location and audience size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    greatest,
    length,
    lit,
    nullif,
    regexp_replace,
    shiftright,
    size,
    split,
    trim,
    try_divide,
    when,
)

from tweetlens.functions.expressions import ColumnFunction, let
from tweetlens.functions.literals import extract_numbers_by_key
from tweetlens.functions.tallies import (
    LABEL_COLUMNS,
    label_counts,
    net_sentiment,
    sum_columns,
)
from tweetlens.functions.text import transliterate_to_latin
from tweetlens.operators.lookup import Lookups, with_lookup_column
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.scoring import classify

# A 32-bit counter splits into at most 2**16 range buckets of 2**16 values.
_RANGE_BITS = 16


def sentiment_by_location(tweets: DataFrame, lookups: Lookups) -> DataFrame:
    """Compute label counts and net sentiment per self-declared ``place``, ignoring case, accents and spacing."""

    def normalize_location(latin_lookup: ColumnFunction) -> Column:
        normalized = regexp_replace(
            transliterate_to_latin(col("location"), latin_lookup), r"[ \t\r\n]+", " "
        )
        return nullif(trim(normalized), lit(""))

    # Pre-aggregate so each distinct location is normalized once, not once per tweet.
    location_counts = tweets.groupBy("location").agg(*label_counts())
    with_place = with_lookup_column(
        location_counts,
        "place",
        normalize_location,
        keys=split("location", ""),
        tables=[lookups.letters],
    )
    totals = with_place.groupBy("place").agg(*sum_columns("tweets", *LABEL_COLUMNS))
    return totals.withColumn("net", net_sentiment())


def geo_grid_sentiment(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Count labels per one-degree grid cell. Only tweets with valid coordinates are scored."""

    def to_grid_cell(point: Column) -> Column:
        longitude = get(point, 0)
        latitude = get(point, 1)
        is_valid = (
            (size(point) == 2) & (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
        )
        return when(
            is_valid, array(floor(longitude), floor(latitude)).cast("array<int>")
        )

    point = extract_numbers_by_key(col("coordinates"), "coordinates")
    geotagged = drop_nulls(
        drop_nulls(raw, "coordinates").select(
            "text", let(point, to_grid_cell).alias("cell")
        ),
        "cell",
    )
    cell_columns = col("cell")[0].alias("lon_cell"), col("cell")[1].alias("lat_cell")
    return classify(geotagged, lookups).groupBy(*cell_columns).agg(*label_counts())


def reach_weighted_sentiment(tweets: DataFrame) -> DataFrame:
    """Compute each label's daily share of tweets, follower reach and retweets. Invalid counters are treated as 0."""

    def sum_non_negative(counter: str) -> Column:
        return F.sum(greatest(counter, lit(0)))

    def daily_share(weight: str) -> Column:
        return try_divide(weight, F.sum(weight).over(Window.partitionBy("date")))

    weights = tweets.groupBy("date", "sentiment").agg(
        count("*").alias("tweets"),
        sum_non_negative("followers").alias("reach"),
        sum_non_negative("retweetcount").alias("retweets"),
    )
    return weights.withColumns(
        {
            "tweet_share": daily_share("tweets"),
            "reach_share": daily_share("reach"),
            "retweet_share": daily_share("retweets"),
        }
    )


def with_valid_counters(tweets: DataFrame) -> DataFrame:
    """Keep the rows whose follower and retweet counts are both non-null and non-negative."""
    return tweets.filter((col("followers") >= 0) & (col("retweetcount") >= 0))


def _with_cumulative(
    histogram: DataFrame, group_keys: list[str], value_column: str
) -> DataFrame:
    """Add each group's ``total`` count and the cumulative count (``through``) at each value of a 32-bit counter.

    The running sum is computed within range buckets and then across buckets, which bounds the size of both windows.
    """
    bucketed = histogram.withColumn("stretch", shiftright(value_column, _RANGE_BITS))
    group_window = Window.partitionBy(*group_keys)
    bucket_keys = [*group_keys, "stretch"]
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(F.sum("count").alias("size"))
    offsets = bucket_sizes.select(
        *bucket_keys,
        (F.sum("size").over(group_window.orderBy("stretch")) - col("size")).alias(
            "before"
        ),
        F.sum("size").over(group_window).alias("total"),
    )
    within_bucket = bucketed.withColumn(
        "through",
        F.sum("count").over(Window.partitionBy(*bucket_keys).orderBy(value_column)),
    )
    return within_bucket.join(offsets, bucket_keys).withColumn(
        "through", col("before") + col("through")
    )


def engagement_by_audience(tweets: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of retweets per label and power-of-ten ``band`` of followers.

    The percentiles are exact. They are computed from a histogram, so no task has to hold all of a group's tweets.
    """

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("through") * 100 >= col("total") * percent, col("retweetcount"))
        )

    digits = length(col("followers").cast("string"))
    band = (
        when(col("followers") > 0, F.pow(10, digits - 1).cast("int"))
        .otherwise(0)
        .alias("band")
    )
    histogram = (
        with_valid_counters(tweets).groupBy(band, "sentiment", "retweetcount").count()
    )
    group_keys = ["band", "sentiment"]
    cumulative = _with_cumulative(histogram, group_keys, "retweetcount")
    return cumulative.groupBy(*group_keys).agg(
        F.sum("count").alias("tweets"),
        (
            F.sum(col("retweetcount").cast("double") * col("count")) / F.sum("count")
        ).alias("mean_retweets"),
        percentile(50).alias("median_retweets"),
        percentile(90).alias("p90_retweets"),
    )
