"""Transform raw tweets into the data lake schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tweetlens.functions.dates import UTC, to_local_date
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.scoring import classify
from tweetlens.schema import ENGLISH, RETAINED_COLUMNS, LAKE_COLUMNS, RAW_SCHEMA

# Cleans ``text`` and adds ``sentiment``, using either a lexicon-based rule or a trained model.
Labeller = Callable[[DataFrame, Lookups], DataFrame]


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def derive_date(raw: DataFrame, timezone: str = UTC) -> DataFrame:
    """Add ``date``, the tweet's creation date in ``timezone``."""
    return raw.withColumn("date", to_local_date(col("tweetcreatedts"), timezone))


def with_valid_date(raw: DataFrame, timezone: str = UTC) -> DataFrame:
    """Drop rows with a null creation timestamp and add ``date``."""
    return derive_date(drop_nulls(raw, "tweetcreatedts"), timezone)


def prune_columns(raw: DataFrame) -> DataFrame:
    """Drop author identifiers and crawl metadata. Columns outside the raw schema are preserved."""
    return raw.drop(
        *(name for name in RAW_SCHEMA.names if name not in RETAINED_COLUMNS)
    )


def in_language(df: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Filter to rows whose language code is exactly ``language``."""
    return df.filter(col("language") == language)


def enrich(
    raw: DataFrame, lookups: Lookups, timezone: str = UTC, labeller: Labeller = classify
) -> DataFrame:
    """Clean and label raw tweets and add ``date``. Rows without a creation timestamp are dropped; duplicates are kept.

    The result has any extra columns added by the caller, followed by the lake columns.
    """
    labelled = labeller(prune_columns(with_valid_date(raw, timezone)), lookups)
    return labelled.select(
        *(name for name in labelled.columns if name not in LAKE_COLUMNS), *LAKE_COLUMNS
    )
