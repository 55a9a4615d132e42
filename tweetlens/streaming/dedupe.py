"""Deduplicate tweets that the crawler fetches more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tweetlens.functions.dates import WEEK, time_bucket
from tweetlens.operators.prepare import drop_nulls
from tweetlens.streaming.job import StreamJob, read_appended
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.scratch import materialize_and_measure, release


class PostDeduplicator(StreamJob):
    """Append the first fetch of each post to the ``posts`` directory, partitioned by the week it was posted.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Instead, each batch is checked
    against the existing output, reading keys only for the weeks in the batch. Duplicates within a batch are combined
    map-side, before the shuffle.
    """

    KEY = ["tweetid", "tweetcreatedts"]
    SCHEMA = "tweetid bigint, tweetcreatedts timestamp, userid bigint, text string, extractedts timestamp"

    reads = (*KEY, "userid", "text", "extractedts")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.posts = f"{folder}/posts"

    def _passed_before(self, batch_id: int, weeks: list[int]) -> DataFrame:
        """Return the keys that earlier batches wrote to ``weeks``, excluding previous attempts at this batch."""
        fs = FileSystemClient(self.spark)
        fs.make_folder(self.posts)
        partitions = {f"week={week}" for week in weeks}.intersection(
            fs.names_in(self.posts)
        )
        reader = self.spark.read.schema(f"{self.SCHEMA}, batch bigint").option(
            "basePath", self.posts
        )
        existing_df = reader.parquet(
            *(f"{self.posts}/{partition}" for partition in partitions)
        )
        return existing_df.filter(col("batch") < batch_id).select(self.KEY)

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = batch_df.groupBy(self.KEY).agg(
            F.min(struct("extractedts", "userid", "text")).alias("fetch")
        )
        week = time_bucket(col("tweetcreatedts"), WEEK).alias("week")
        posts_df, weeks = materialize_and_measure(
            earliest_df.select(*self.KEY, "fetch.*", week), collect_set("week")
        )
        # This join order lets Spark broadcast a small batch and scan the existing keys without a shuffle.
        duplicates_df = self._passed_before(batch_id, weeks).join(
            posts_df, self.KEY, "left_semi"
        )
        new_posts_df = posts_df.join(duplicates_df, self.KEY, "left_anti").withColumn(
            "batch", lit(batch_id)
        )
        writer = new_posts_df.hint("rebalance", "week").write.partitionBy(
            "week", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.posts
        )
        release(posts_df)

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return (
            drop_nulls(raw_df, *self.KEY)
            .select(*self.reads)
            .writeStream.foreachBatch(self._pass_on)
        )

    def result(self) -> DataFrame:
        return read_appended(self.spark, self.posts, self.SCHEMA).drop("week")
