"""The first two stages of a refresh: ingest CSV exports into the lake, then load the lake into the warehouse."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tweetlens.functions.dates import UTC
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import Labeller, enrich
from tweetlens.operators.scoring import classify
from tweetlens.sources.exports import get_exports_size, read_exports
from tweetlens.sources.lake import DEFAULT_NUM_FILES, Lake, read_lake
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.distribution import (
    TASK_BYTES,
    file_packing_conf,
    rebalance,
    get_scan_size,
    repartition_small_scan,
)
from tweetlens.support.session import settings


def _read_balanced_exports(
    spark: SparkSession, source: str, task_bytes: int
) -> DataFrame:
    """Read ``source`` into partitions of bounded size. In a large scan, only files over ``task_bytes`` are shuffled."""
    records = read_exports(spark, source)
    oversized_bytes = (
        get_exports_size(spark, source, larger_than=task_bytes)
        if get_scan_size(records) > task_bytes
        else 0
    )
    if not oversized_bytes:
        return repartition_small_scan(records)
    is_oversized = col("_metadata.file_size") > task_bytes
    return records.filter(~is_oversized).union(
        rebalance(records.filter(is_oversized), math.ceil(oversized_bytes / task_bytes))
    )


def ingest(
    spark: SparkSession,
    source: str,
    lake: str,
    lookups: Lookups,
    *,
    files: int = DEFAULT_NUM_FILES,
    task_bytes: int = TASK_BYTES,
    zone: str = UTC,
    labeller: Labeller = classify,
) -> None:
    """Overwrite ``lake`` with the cleaned, labelled and dated records of the exports under ``source``.

    Text processing runs in about one task per ``task_bytes`` of input. The result is then repartitioned evenly into
    ``files`` output files. Aim for about one file per 500 MB of exports.
    """
    enriched = enrich(
        _read_balanced_exports(spark, source, task_bytes), lookups, zone, labeller
    )
    with settings(spark, file_packing_conf(task_bytes)):
        Lake(spark, lake).replace(rebalance(enriched, files), "ingested")


def load(lake: str, dataset: Dataset, table: str = TWEETS_TABLE) -> None:
    """Overwrite ``table`` with the rows of ``lake``, partitioned by date. Dates missing from the lake are dropped."""
    dataset.replace_by_day(table, read_lake(dataset.spark, lake))
