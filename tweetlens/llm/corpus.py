"""Shared operator helpers for reading document columns, building keys and joining decisions back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tweetlens.functions.expressions import matches, record
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize
from tweetlens.support.session import settings

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

# Shuffle files are not needed once a step is materialized. By default they would stay on the executors' disks.
MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_BINS_PER_DOUBLING = 8


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return :func:`text` as UTF-8 bytes."""
    return text().cast("binary").alias("text")


def words(text_col: Column) -> Column:
    return matches(text_col, WORD_PATTERN)


def document_key(*extra_cols: Column) -> Column:
    """Build a key from the id and a hash of the text and ``extra_cols``, which tolerates null or duplicate ids."""
    return record(doc_id=doc_id(), content=xxhash64(text(), *extra_cols)).alias("key")


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and return the stored copy."""
    with settings(df.sparkSession, MATERIALIZE_CONF):
        return materialize(df)


def join_decisions(
    documents: DataFrame, join_key: Column, decisions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to ``decisions`` on ``join_key``, nesting document columns in ``row`` to avoid name collisions."""
    return join_aggregate(
        documents.select(join_key, struct("*").alias("row")), decisions, ["key"], how
    )


def select_one_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row for each :func:`document_key` in ``keys``, breaking ties on the remaining columns."""
    matched_df = join_decisions(documents, document_key(), keys, "left_semi")
    tiebreaker = to_json(col("row").withField("text", col("row.text").isNull()))
    return (
        matched_df.groupBy("key")
        .agg(min_by("row", tiebreaker).alias("row"))
        .select("row.*")
    )


def select_frequent_within_budget(
    df: DataFrame, frequency_col: str, cost: Column, budget: int
) -> DataFrame:
    """Select the most frequent rows whose total ``cost`` fits within ``budget``, so that they can be broadcast.

    The threshold comes from a histogram of a few hundred bins, so the rows are never sorted or collected.
    """
    frequency_bin = floor(log2(frequency_col) * _BINS_PER_DOUBLING)
    for bin_id, bin_cost in sorted(
        df.groupBy(frequency_bin).agg(F.sum(cost)).collect(), reverse=True
    ):
        budget -= bin_cost
        if budget < 0:
            return df.filter(frequency_bin > bin_id)
    return df
