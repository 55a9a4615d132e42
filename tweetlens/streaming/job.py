"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.session import SMALL_PARTITIONS_CONF, settings


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint under one shared ``folder``.

    Restarting a job with the same folder resumes from its checkpoint with exactly-once semantics. No job sets a
    watermark on tweet creation time, because tweets can be fetched weeks late and must still be processed.
    """

    reads: tuple[str, ...] = ("*",)
    """The columns required from the job's first input stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``streams`` and return a writer for its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, process all available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with settings(self.spark, SMALL_PARTITIONS_CONF):
            return writer.start()


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotently append a batch to a Parquet directory. A retried batch overwrites only its own partition."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_appended(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all batches appended to ``folder``, or return an empty DataFrame if there are none yet."""
    FileSystemClient(spark).make_folder(folder)
    return spark.read.schema(schema).parquet(folder).drop("batch")
