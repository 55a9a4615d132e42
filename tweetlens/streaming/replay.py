"""Replay archived tables through a streaming job in arrival order to backfill its output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, unix_seconds, when

from tweetlens.sources.exports import extract_exports, stream_exports
from tweetlens.sources.tables import stream_table
from tweetlens.streaming.job import StreamJob
from tweetlens.support.distribution import (
    TASK_BYTES,
    get_scan_size,
    repartition_small_scan,
)
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.session import file_listing_conf, settings

DEFAULT_NUM_BATCHES = 3

# Capped because each state store partition writes a checkpoint file in every micro-batch.
_MAX_STATE_PARTITIONS = 50_000


def assign_batch_number(
    df: DataFrame, arrival_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a zero-based batch number that splits ``df`` into roughly equal batches by ``arrival_col``.

    Rows with a null arrival time go in the first batch.
    """
    arrival_seconds = unix_seconds(arrival_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(arrival_seconds.alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    return sum(
        (when(arrival_seconds > boundary, 1).otherwise(0) for boundary in boundaries),
        lit(0),
    )


@dataclass(frozen=True)
class ReplaySource:
    """An archive of ``size`` bytes, staged in ``folder`` and fed to ``stream`` one batch at a time."""

    folder: str
    stream: DataFrame
    size: int

    def deliver(self, batch_number: int) -> None:
        """Move a staged batch into the stream's input directory."""
        fs = FileSystemClient(self.stream.sparkSession)
        staged_dir = f"{self.folder}/waiting/delivery={batch_number}"
        if fs.exists(staged_dir):
            fs.move(staged_dir, f"{self.folder}/delivered/{batch_number}")


def build_table_source(
    df: DataFrame, arrival_col: str, folder: str, columns: Sequence[str] = ("*",)
) -> ReplaySource:
    """Stage a table as Parquet files for replay. The stream has the full schema, but only ``columns`` are copied."""
    spark = df.sparkSession
    batched_df = repartition_small_scan(df).select(
        *columns, assign_batch_number(df, arrival_col).alias("delivery")
    )
    batched_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    FileSystemClient(spark).make_folder(f"{folder}/delivered")
    return ReplaySource(
        folder, stream_table(spark, f"{folder}/delivered", df.schema), get_scan_size(df)
    )


def build_export_source(exports_df: DataFrame, folder: str) -> ReplaySource:
    """Stage archived exports as their original CSV files for replay."""
    spark = exports_df.sparkSession
    batch_dir = format_string(
        "delivery=%d", assign_batch_number(exports_df, "delivered_at")
    )
    extract_exports(exports_df, f"{folder}/waiting", batch_dir)
    FileSystemClient(spark).make_folder(f"{folder}/delivered")
    return ReplaySource(
        folder, stream_exports(spark, f"{folder}/delivered"), get_scan_size(exports_df)
    )


def replay(job: StreamJob, *sources: ReplaySource) -> DataFrame:
    """Run ``job`` over all staged batches and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, as a scheduled job would.
    """
    # The state partition count is fixed on the first run, and adaptive query execution does not adjust it.
    target_partitions = sum(source.size for source in sources) // (
        DEFAULT_NUM_BATCHES * TASK_BYTES
    )
    num_partitions = min(
        max(target_partitions, job.spark.sparkContext.defaultParallelism),
        _MAX_STATE_PARTITIONS,
    )
    with settings(
        job.spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            **file_listing_conf(job.spark),
        },
    ):
        for batch_number in range(DEFAULT_NUM_BATCHES):
            for source in sources:
                source.deliver(batch_number)
            job.start(*(source.stream for source in sources)).awaitTermination()
    return job.result()
