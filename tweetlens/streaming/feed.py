"""Clean, label and store tweets from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import enrich
from tweetlens.schema import LAKE_SCHEMA
from tweetlens.sources.feed import parse_messages
from tweetlens.streaming.job import StreamJob, append_batch, read_appended


class FeedIngest(StreamJob):
    """Enrich valid messages and append them to the lake. Quarantine invalid ones as is, with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str, lookups: Lookups):
        super().__init__(spark, folder)
        self._lookups = lookups
        self.lake = f"{folder}/lake"
        self.quarantine = f"{folder}/quarantine"

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_messages(batch_df).persist()
        try:
            is_rejected = col("reason").isNotNull()
            valid_df = parsed_df.filter(~is_rejected).select("message_id", "tweet.*")
            append_batch(enrich(valid_df, self._lookups), self.lake, batch_id)
            append_batch(
                parsed_df.filter(is_rejected).drop("tweet"), self.quarantine, batch_id
            )
        finally:
            parsed_df.unpersist()

    def _writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return messages_df.writeStream.foreachBatch(self._route)

    def result(self) -> DataFrame:
        return read_appended(
            self.spark,
            self.lake,
            StructType([StructField("message_id", LongType()), *LAKE_SCHEMA]),
        )
