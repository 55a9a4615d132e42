"""Read the input tables from a directory that stores each one as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tweetlens.operators.lookup import MAX_INLINE_ROWS, Lookup, Lookups
from tweetlens.schema import LAKE_SCHEMA, RAW_SCHEMA
from tweetlens.support.distribution import repartition_small_scan
from tweetlens.support.filesystem import FILE_STREAM_OPTIONS
from tweetlens.support.session import run_concurrently

SCHEMAS = {
    "tweets": RAW_SCHEMA,
    "tweet_lake": LAKE_SCHEMA,
    "export_files": "file_id bigint, file_name string, delivered_at timestamp, content string",
    "feed_messages": "message_id bigint, received_at timestamp, payload string",
    "tweet_labels": "tweetid bigint, label string, labelled_at timestamp",
    "deletion_notices": "notice_id bigint, received_at timestamp, tweetid bigint, userid bigint, deleted_at timestamp",
    "crawled_retweets": "tweetid bigint, userid bigint, username string, tweetcreatedts timestamp, text string",
    "lexicon": "token string, valence double",
    "lexicon_lines": "line_no bigint, line string",
    "modifier_words": "token string, kind string",
    "translit_map": "letter string, latin string",
    "html_entities": "entity string, glyph string",
}

# Maps each Lookups field to its (table name, key column, value column).
_LOOKUP_TABLES = {
    "entities": ("html_entities", "entity", "glyph"),
    "lexicon": ("lexicon", "token", "valence"),
    "modifiers": ("modifier_words", "token", "kind"),
    "letters": ("translit_map", "letter", "latin"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table. Set ``spread`` to repartition a small table across all cores before text processing."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return repartition_small_scan(df) if spread else df


def stream_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(folder)
    )


def read_lookups(
    spark: SparkSession, data_dir: str, max_inline_rows: int = MAX_INLINE_ROWS
) -> Lookups:
    """Return the lookup tables in ``data_dir``. They are loaded lazily, so unused tables need not exist."""

    def build_lookup(table_name: str, key_col: str, value_col: str) -> Lookup:
        return Lookup(
            lambda: read_table(spark, data_dir, table_name),
            key_col,
            value_col,
            max_inline_rows,
        )

    return Lookups(
        **{field: build_lookup(*spec) for field, spec in _LOOKUP_TABLES.items()}
    )


def write_lookups(lookups: Lookups, folder: str) -> None:
    """Write the lookup tables for :func:`read_lookups`. They must not already exist in ``folder``."""

    def write_lookup(field: str) -> None:
        table_name, *columns = _LOOKUP_TABLES[field]
        getattr(lookups, field).table.select(columns).write.parquet(
            table_path(folder, table_name)
        )

    run_concurrently(lookups.lexicon.table.sparkSession, write_lookup, _LOOKUP_TABLES)
