"""Map-side sentiment scoring and labelling of the ``text`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline_outer

from tweetlens.functions import sentiment as S
from tweetlens.functions.expressions import ColumnFunction, prevent_inlining
from tweetlens.operators.cleaning import clean_text
from tweetlens.operators.lookup import Lookups, memoize, with_lookup_column


@memoize
def _found(valence_of: ColumnFunction, kind_of: ColumnFunction) -> Column:
    return S.match_lexicon(col("text"), valence_of, kind_of)


@memoize
def _sums() -> Column:
    return prevent_inlining(
        S.valence_sums(col("text"), col("_found.tokens"), col("_found.hits.units"))
    )


@memoize
def _scores() -> Column:
    return S.polarity_scores(col("_sums"))


@memoize
def _label(rule: ColumnFunction) -> Column:
    return rule(col("_scores"))


def _with_lexicon_matches(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    tables = [lookups.lexicon, lookups.modifiers]
    return with_lookup_column(
        cleaned, "_found", _found, keys=S.words(col("text")), tables=tables
    )


def explode_valences(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per lexicon match in ``text``, with its ``position``, ``token`` and adjusted valence ``units``."""
    matches = _with_lexicon_matches(cleaned, lookups).select(
        *cleaned.columns, inline_outer("_found.hits")
    )
    return matches.filter(col("position").isNotNull())


def with_scores(
    cleaned: DataFrame, lookups: Lookups, output_col: str = "scores"
) -> DataFrame:
    """Add a struct of ``neg``, ``neu``, ``pos`` and ``compound`` scores to rows with cleaned text."""
    summed = _with_lexicon_matches(cleaned, lookups).withColumn("_sums", _sums())
    return summed.withColumn(output_col, _scores()).drop("_found", "_sums")


def with_sentiment(
    cleaned: DataFrame, lookups: Lookups, rule: ColumnFunction = S.threshold_label
) -> DataFrame:
    """Set ``sentiment`` on rows with cleaned text. ``rule`` maps the scores to a label."""
    return (
        with_scores(cleaned, lookups, "_scores")
        .withColumn("sentiment", _label(rule))
        .drop("_scores")
    )


def classify(
    raw: DataFrame, lookups: Lookups, rule: ColumnFunction = S.threshold_label
) -> DataFrame:
    """Clean the ``text`` of raw rows and add ``sentiment``, regardless of language."""
    return with_sentiment(clean_text(raw, lookups), lookups, rule)
