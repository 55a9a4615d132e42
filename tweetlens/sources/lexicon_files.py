"""Read and write lexicon files: one tab-separated token and valence per line. Extra fields are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    split_part,
    trim,
    when,
)

MAX_VALENCE = 4

_DECIMAL_PATTERN = r"\A[-+]?[0-9]+(?:\.[0-9]+)?\z"
# Validate the range on the string, because casting to double can round a value just above 4 down to 4.
_VALENCE_RANGE_PATTERN = r"\A[-+]?0*(?:[0-3](?:\.[0-9]+)?|4(?:\.0+)?)\z"


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single lexicon file into one row per ``line``, with a 1-based ``line_no``."""
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    numbered_df = spark.read.text(path, wholetext=True).select(
        posexplode(lines).alias("at", "line")
    )
    return numbered_df.select((col("at") + 1).cast("long").alias("line_no"), "line")


def parse_lexicon_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``token``, ``valence`` and a rejection ``reason``, which is null for valid lines."""
    token, raw_valence = (
        trim(split_part("line", lit("\t"), lit(position))) for position in (1, 2)
    )
    reason = (
        when(token == "", "no token")
        .when(~raw_valence.rlike(_DECIMAL_PATTERN), "no readable valence")
        .when(~raw_valence.rlike(_VALENCE_RANGE_PATTERN), "valence out of range")
    )
    return lines_df.withColumns(
        {
            "token": lower(token),
            "valence": raw_valence.try_cast("double"),
            "reason": reason,
        }
    )


def write_lexicon_file(lexicon_df: DataFrame, output_dir: str) -> None:
    """Write ``token`` and ``valence`` to a new directory, in the format that :func:`parse_lexicon_lines` accepts."""
    line = concat_ws("\t", "token", col("valence").cast("decimal(5,4)"))
    lexicon_df.select(line).hint("rebalance").write.text(output_dir)
