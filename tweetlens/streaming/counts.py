"""Streaming jobs that maintain running counts. Rows are partially aggregated map-side, before any shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, window, year
from pyspark.sql.streaming import DataStreamWriter

from tweetlens.functions.dates import (
    DAY,
    HOUR,
    WEEK,
    truncate_to_hour,
    seconds_between,
    time_bucket,
)
from tweetlens.functions.tallies import label_counts, sum_columns
from tweetlens.operators import insights
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import with_valid_date, drop_nulls
from tweetlens.operators.ranking import top_overall
from tweetlens.operators.scoring import classify
from tweetlens.operators.tagging import explode_tags
from tweetlens.plans.dashboard import DAILY_SENTIMENT, DAILY_VOLUME, TOP_HASHTAGS
from tweetlens.schema import RAW_SCHEMA
from tweetlens.sources.updatable import UpdatableTable
from tweetlens.streaming.job import StreamJob, append_batch, read_appended


class DailyVolume(StreamJob):
    """Count tweets per day from a stream of raw tweets or export records."""

    reads = ("tweetcreatedts",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = UpdatableTable(
            spark, f"{folder}/{DAILY_VOLUME}", "date date, count bigint", year("date")
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        # Running counts increase monotonically, so the max of the stored and updated values is the latest.
        self._table.merge(
            updates_df,
            lambda df: df.groupBy("date").agg(F.max("count").alias("count")),
            str(batch_id),
        )

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return (
            insights.daily_counts(with_valid_date(raw_df))
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class DailySentiment(StreamJob):
    """Count tweets per day and sentiment label from a stream of raw tweets."""

    reads = ("tweetcreatedts", "text")

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups):
        super().__init__(spark, folder)
        self._lookups = lookups
        schema = "date date, sentiment string, count bigint"
        self._table = UpdatableTable(
            spark, f"{folder}/{DAILY_SENTIMENT}", schema, year("date")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = insights.daily_sentiment_counts(
            classify(with_valid_date(batch_df), self._lookups)
        )
        self._table.merge(
            counts_df,
            lambda df: insights.roll_up(df, "date", "sentiment"),
            str(batch_id),
        )

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.select(*self.reads).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._table.read()


class TopHashtags(StreamJob):
    """Maintain the top ``k`` English hashtags by exact tweet count since the stream started.

    Any hashtag could enter the top ``k`` later, so totals for all hashtags are stored in a separate table.
    """

    reads = ("tweetcreatedts", "hashtags", "language")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Lookups,
        k: int = insights.TOP_HASHTAGS,
    ):
        super().__init__(spark, folder)
        self._lookups, self._k = lookups, k
        schema = "rank int, hashtags string, count bigint"
        self._table = UpdatableTable(spark, f"{folder}/{TOP_HASHTAGS}", schema, lit(0))
        self._totals = UpdatableTable(
            spark, f"{folder}/totals", "hashtags string, count bigint", lit(0)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = insights.hashtag_counts(
            drop_nulls(batch_df, "tweetcreatedts"), self._lookups
        )
        self._totals.rewrite(
            {0},
            lambda df: insights.roll_up(df.union(counts_df), "hashtags"),
            str(batch_id),
        )
        top_k_df = top_overall(
            self._totals.read(), [desc("count"), "hashtags"], self._k
        )
        self._table.rewrite({0}, lambda _: top_k_df, str(batch_id))

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.select(*self.reads).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._table.read()


class HashtagWindows(StreamJob):
    """Count tweets and sentiment labels per hashtag over 24-hour windows that slide every six hours.

    A late tweet can update any window, so streaming state could never be evicted. Counts are kept only in the output
    table instead, where old weekly partitions are not read or rewritten unless a tweet affects them.
    """

    LENGTH, SLIDE = "24 hours", "6 hours"

    reads = ("tweetcreatedts", "text", "hashtags")

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups):
        super().__init__(spark, folder)
        self._lookups = lookups
        schema = "window_start timestamp, tag string, tweets bigint, negative bigint, positive bigint"
        self._table = UpdatableTable(
            spark, f"{folder}/windows", schema, time_bucket(col("window_start"), WEEK)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        tags_df = explode_tags(
            classify(drop_nulls(batch_df, "tweetcreatedts"), self._lookups),
            self._lookups,
        )
        # Pre-aggregate into six-hour tumbling windows so that only totals are replicated to the four sliding windows.
        tumbling_df = tags_df.groupBy(
            window("tweetcreatedts", self.SLIDE).start.alias("at"), "tag"
        ).agg(*label_counts())
        sliding_df = tumbling_df.withColumn(
            "window", window("at", self.LENGTH, self.SLIDE)
        )
        measures = ("tweets", "negative", "positive")
        counts_df = sliding_df.select(
            col("window.start").alias("window_start"), "tag", *measures
        )
        self._table.merge(
            counts_df,
            lambda df: df.groupBy("window_start", "tag").agg(*sum_columns(*measures)),
            str(batch_id),
        )

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.select(*self.reads).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._table.read()


class HourlyCounts(StreamJob):
    """Count tweets per hour.

    Tweets fetched more than ``deadline`` seconds after posting are written in full to a side output for backfill.
    """

    def __init__(self, spark: SparkSession, folder: str, deadline: int = 24 * HOUR):
        super().__init__(spark, folder)
        self._deadline = deadline
        self.late_folder = f"{folder}/late"
        year_bucket = time_bucket(col("hour_start"), 365 * DAY)
        self._table = UpdatableTable(
            spark,
            f"{folder}/on_time",
            "hour_start timestamp, on_time bigint",
            year_bucket,
        )

    @staticmethod
    def _per_hour(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(
            truncate_to_hour(col("tweetcreatedts")).alias("hour_start")
        ).agg(count("*").alias(count_col))

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = seconds_between(col("tweetcreatedts"), col("extractedts"))
        is_late = coalesce(delay > self._deadline, lit(False))
        append_batch(batch_df.filter(is_late), self.late_folder, batch_id)
        counts_df = self._per_hour(batch_df.filter(~is_late), "on_time")
        self._table.merge(
            counts_df,
            lambda df: df.groupBy("hour_start").agg(*sum_columns("on_time")),
            str(batch_id),
        )

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return drop_nulls(raw_df, "tweetcreatedts").writeStream.foreachBatch(
            self._route
        )

    def result(self) -> DataFrame:
        late_counts_df = self._per_hour(
            read_appended(self.spark, self.late_folder, RAW_SCHEMA), "late"
        )
        return self._table.read().join(late_counts_df, "hour_start", "full").fillna(0)
