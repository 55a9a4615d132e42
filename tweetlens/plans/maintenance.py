"""Maintenance of the lake and the warehouse table: compaction, relabelling and retention.

Rewrites are staged alongside the existing data and validated before they replace it.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tweetlens.functions.expressions import ColumnFunction
from tweetlens.functions.sentiment import threshold_label
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.scoring import with_sentiment
from tweetlens.plans.dashboard import publish_insights
from tweetlens.sources.lake import DEFAULT_NUM_FILES, Lake, read_lake
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.distribution import file_packing_conf, rebalance
from tweetlens.support.scratch import materialize
from tweetlens.support.session import file_listing_conf, settings

RETENTION_DAYS = 90


def _require_same_row_count(old: DataFrame, new: DataFrame) -> None:
    old_count, new_count = old.count(), new.count()
    if old_count != new_count:
        raise RuntimeError(
            f"The rewrite holds {new_count} rows instead of {old_count}; the stored data was left as it is."
        )


def compact_lake(spark: SparkSession, lake: str, files: int = DEFAULT_NUM_FILES) -> int:
    """Compact the lake into ``files`` evenly sized files and return the new version number."""
    lake_df = read_lake(spark, lake)
    with settings(spark, file_packing_conf()):
        return Lake(spark, lake).replace(
            rebalance(lake_df, files),
            "compacted",
            partial(_require_same_row_count, lake_df),
        )


def describe_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Return one row with the lake's row, distinct row and non-empty file counts, and its min and max rows per file."""
    lake_df = read_lake(spark, lake)
    file_stats = (
        lake_df.groupBy(col("_metadata.file_path"))
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("*").cast("int").alias("files"),
            F.min("count").alias("smallest"),
            F.max("count").alias("largest"),
        )
    )
    distinct_rows = lake_df.distinct().agg(count("*")).scalar().alias("distinct_rows")
    return file_stats.select("row_count", distinct_rows, "files", "smallest", "largest")


def relabel(
    dataset: Dataset,
    lookups: Lookups,
    table: str = TWEETS_TABLE,
    rule: ColumnFunction = threshold_label,
) -> DataFrame:
    """Recompute the stored sentiment labels with ``lookups`` and return row counts by date, old label and new label.

    Rows are scored and written once. The data files also contain ``old_sentiment``, which the table schema omits.
    """
    spark = dataset.spark
    existing_df = dataset.read(table)
    relabelled_df = with_sentiment(
        existing_df.withColumn("old_sentiment", col("sentiment")), lookups, rule
    )
    with settings(spark, file_packing_conf() | file_listing_conf(spark)):
        # Each input file holds a single date, so the rows are already clustered by date and need no shuffle.
        dataset.replace(
            table,
            relabelled_df,
            "date",
            partial(_require_same_row_count, existing_df),
            unlisted=["old_sentiment"],
        )
        written_df = spark.read.schema(relabelled_df.schema).parquet(
            dataset.folder(table)
        )
        return materialize(
            written_df.groupBy(
                "date", "old_sentiment", col("sentiment").alias("new_sentiment")
            ).count()
        )


def expire_old_days(
    dataset: Dataset,
    table: str = TWEETS_TABLE,
    keep_days: int = RETENTION_DAYS,
    today: date | None = None,
) -> list[date]:
    """Drop partitions dated at least ``keep_days`` days before ``today`` and return their dates. No rows are scanned.

    ``today`` defaults to the table's latest date, so a pause in deliveries does not empty the table.
    """
    if keep_days < 1:
        raise ValueError("At least one day must be kept.")
    days = dataset.days(table)
    expired = [day for day in days if (today or days[-1]) - day >= timedelta(keep_days)]
    dataset.drop_days(table, expired)
    return expired


def apply_retention(
    dataset: Dataset, lookups: Lookups, keep_days: int = RETENTION_DAYS
) -> list[date]:
    """Drop expired partitions from a dataset written by any earlier run, then rebuild its dashboard tables."""
    expired = expire_old_days(dataset, keep_days=keep_days)
    publish_insights(dataset, lookups)
    return expired
