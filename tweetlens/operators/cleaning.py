"""Clean the ``text`` column of a DataFrame. These steps require the HTML entity lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tweetlens.functions import text as T
from tweetlens.functions.expressions import ColumnFunction
from tweetlens.operators.lookup import Lookups, memoize, with_lookup_column


@memoize
def _decoded(glyph_of: ColumnFunction) -> Column:
    return T.decode_entities(col("text"), glyph_of)


def decode_entities(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode one level of HTML entities in ``text``."""
    return with_lookup_column(
        rows,
        "text",
        _decoded,
        keys=T.extract_entity_names(col("text")),
        tables=[lookups.entities],
    )


def strip_markup(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Strip HTML tags from ``text``, then decode the remaining entities."""
    return decode_entities(rows.withColumn("text", T.strip_tags(col("text"))), lookups)


def clean_text(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Normalise ``text`` to ASCII words and sentence punctuation for scoring and storage.

    Entities are decoded both before and after stripping markup, so escaped tags are removed too.
    Stripping symbols also collapses repeated spaces. The result is never null, and is not trimmed.
    """
    without_urls = rows.withColumn(
        "text", T.strip_urls(coalesce("text", lit(T.MISSING_TEXT)))
    )
    without_markup = strip_markup(decode_entities(without_urls, lookups), lookups)
    return without_markup.withColumn(
        "text", T.strip_symbols(T.strip_emoji(col("text")))
    )
