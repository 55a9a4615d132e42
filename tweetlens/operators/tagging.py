"""Parse the serialized ``hashtags`` column into normalized tags."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, col, explode_outer, split

from tweetlens.functions.expressions import ColumnFunction
from tweetlens.functions.hashtags import (
    dedupe_hashtags,
    normalize_hashtags,
    may_contain_hashtags,
    parse_hashtags,
)
from tweetlens.operators.lookup import Lookups, memoize, with_lookup_column


@cache
def _parsed_hashtags() -> Column:
    return parse_hashtags(col("hashtags"))


@memoize
def _normalized_hashtags(latin_of: ColumnFunction) -> Column:
    return normalize_hashtags(col("spellings"), latin_of)


def with_spellings(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``spellings``, the row's distinct raw hashtags, and ``tags``, their normalized forms in the same order."""
    letters = split(array_join("spellings", ""), "")
    parsed = df.withColumn("spellings", array_distinct(_parsed_hashtags()))
    return with_lookup_column(
        parsed, "tags", _normalized_hashtags, keys=letters, tables=[lookups.letters]
    )


def with_tags(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``tags``, a sorted array of the row's distinct normalized hashtags. It may be empty but is never null."""
    return with_spellings(df, lookups).select(
        *df.columns, dedupe_hashtags(col("tags")).alias("tags")
    )


def prefilter_tagged(df: DataFrame) -> DataFrame:
    """Drop rows that cannot contain hashtags, using a filter that is pushed down to the scan."""
    return df.filter(may_contain_hashtags(col("hashtags")))


def explode_tags(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per input row and ``tag``. Rows without tags are dropped."""
    # With a plain explode, Spark would infer a filter on the array that parses every value two more times.
    exploded = with_tags(prefilter_tagged(df), lookups).select(
        *df.columns, explode_outer("tags").alias("tag")
    )
    return exploded.filter(col("tag").isNotNull())
