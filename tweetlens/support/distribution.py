"""Helpers for partitioning, task sizing and handling data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tweetlens.support.session import SMALL_PARTITIONS_CONF

# Target on-disk input size per task.
TASK_BYTES = 128 << 20

_MIN_TASK_BYTES = 1 << 20
_MAX_FILES_PER_TASK = 2048


def get_scan_size(df: DataFrame) -> int:
    """Return the size in bytes of a scan's input files, based on Spark's cached file listing."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row processing.

    A scan with enough splits to use half the cores is returned unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_splits = num_cores / 2
    too_few_splits = (
        get_scan_size(df) < min_splits * TASK_BYTES
        and len(df.inputFiles()) < min_splits
    )
    return df.repartition(num_cores) if too_few_splits else df


def file_packing_conf(task_bytes: int = TASK_BYTES) -> dict[str, str]:
    """Return Spark settings that pack files into evenly sized input partitions, regardless of file size.

    Spark's default file open cost of 4 MB leaves partitions of small files nearly empty.
    """
    return {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.files.openCostInBytes": str(task_bytes // _MAX_FILES_PER_TASK),
    }


def skew_rebalance_conf(df: DataFrame) -> dict[str, str]:
    """Return Spark settings that split any key larger than one core's share of ``df`` when rebalancing by key."""
    bytes_per_core = (
        get_scan_size(df) // df.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(TASK_BYTES, max(_MIN_TASK_BYTES, bytes_per_core))
    return {
        **SMALL_PARTITIONS_CONF,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
    }


def rebalance(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` round-robin into ``num_partitions``, or let Spark choose the count from the data size."""
    return (
        df.hint("rebalance")
        if num_partitions is None
        else df.repartition(num_partitions)
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key back to a DataFrame whose join keys may be skewed.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come directly from a
    shuffle. An aggregate is already partitioned by its keys and would not be shuffled, so it is rebalanced first.
    """
    return df.join(rebalance(agg_df), list(join_keys), how)
