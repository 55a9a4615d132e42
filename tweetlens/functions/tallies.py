"""Count and ratio expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from tweetlens.schema import LABELS

LABEL_COLUMNS = tuple(label.lower() for label in LABELS)


def label_counts(total_col: str = "tweets") -> list[Column]:
    """Return aggregates for the row count (``total_col``) and the ``negative``, ``neutral`` and ``positive`` counts."""
    per_label_counts = [
        count_if(col("sentiment") == label).alias(label.lower()) for label in LABELS
    ]
    return [count("*").alias(total_col), *per_label_counts]


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregates that sum each column under its existing name, to roll up finer-grained counts."""
    return [F.sum(name).alias(name) for name in columns]


def label_shares(total_col: str = "tweets") -> list[Column]:
    """Compute each ``<label>_share`` from the columns of :func:`label_counts`; null where the total is 0."""
    return [
        try_divide(name, total_col).alias(f"{name}_share") for name in LABEL_COLUMNS
    ]


def net_sentiment() -> Column:
    """Compute ``(positive - negative) / tweets`` from the columns of :func:`label_counts`."""
    return try_divide(col("positive") - col("negative"), "tweets")
