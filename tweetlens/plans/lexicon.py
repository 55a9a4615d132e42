"""Apply a user's revision to the sentiment lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, max_by, when

from tweetlens.sources.lexicon_files import parse_lexicon_lines
from tweetlens.sources.warehouse import Dataset
from tweetlens.support.scratch import materialize

LEXICON_TABLE = "lexicon"


def validate_lexicon_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Return ``token`` and ``valence`` from the last valid line for each token.

    Rejected lines are written to the new directory ``quarantine_path`` with their line number and rejection reason.
    """
    parsed = parse_lexicon_lines(lines)
    is_rejected = col("reason").isNotNull()
    parsed.filter(is_rejected).select("line_no", "line", "reason").write.parquet(
        quarantine_path
    )
    return (
        parsed.filter(~is_rejected)
        .groupBy("token")
        .agg(max_by("valence", "line_no").alias("valence"))
    )


def merge_lexicons(base: DataFrame, revision: DataFrame) -> DataFrame:
    """Upsert ``revision`` into ``base``. ``origin`` marks each token ``added``, ``updated`` or ``base`` (unchanged)."""
    merged = base.select("token", "valence").join(
        revision.withColumnRenamed("valence", "revised"), "token", "full"
    )
    origin = (
        when(col("revised").isNull(), "base")
        .when(col("valence").isNull(), "added")
        .otherwise("updated")
    )
    return merged.select(
        "token", coalesce("revised", "valence").alias("valence"), origin.alias("origin")
    )


def revise_lexicon(
    base: DataFrame, lines: DataFrame, dataset: Dataset, quarantine_path: str
) -> DataFrame:
    """Merge the ``lines`` that pass :func:`validate_lexicon_lines` into ``base``, then save and return the table."""
    # Materialize first: the base may be the target table itself, which must be fully read before it is overwritten.
    dataset.replace(
        LEXICON_TABLE,
        materialize(
            merge_lexicons(base, validate_lexicon_lines(lines, quarantine_path))
        ),
    )
    return dataset.read(LEXICON_TABLE)
