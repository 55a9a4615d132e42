"""Queries that exercise each source and sink in isolation. Write queries read their output back and return it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, TimestampType

from tweetlens.operators.prepare import enrich
from tweetlens.plans.lexicon import revise_lexicon
from tweetlens.queries import sql
from tweetlens.queries.workspace import Workspace
from tweetlens.schema import ENGLISH, RAW_SCHEMA
from tweetlens.sources.exports import read_exports
from tweetlens.sources.lake import DEFAULT_NUM_FILES, read_lake, write_lake
from tweetlens.sources.tables import table_path
from tweetlens.sources.warehouse import TWEETS_TABLE
from tweetlens.support.distribution import rebalance


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV export records, including malformed ones, into the 18 typed raw columns."""
    return read_exports(spark, Workspace(spark, data_dir, "scan").landed_exports())


def _cast_field_sql(position: int, field: StructField) -> str:
    value = f"fields[{position}]"
    if isinstance(field.dataType, StringType):
        return value
    if isinstance(field.dataType, TimestampType):
        return sql.parse_timestamp(value)
    return rf"if(regexp_full_match({value}, '[-+]?\d+'), try_cast({value} AS {field.dataType.simpleString()}), NULL)"


_TYPED_FIELDS = ", ".join(
    f'{_cast_field_sql(pos, field)} AS "{field.name}"'
    for pos, field in enumerate(RAW_SCHEMA, 1)
)

EXPORT_RECORDS = rf"""(
    SELECT file_id, fields, {_TYPED_FIELDS}
    FROM (SELECT file_id, list_transform(
              regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
              lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
          FROM (SELECT file_id, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+')[2:]) AS record
                FROM export_files)))"""

CSV_SCAN_SQL = f"SELECT * EXCLUDE (file_id, fields) FROM {EXPORT_RECORDS}"


def lake_write(
    spark: SparkSession, data_dir: str, num_files: int = DEFAULT_NUM_FILES
) -> DataFrame:
    """Write a lake from the raw ``tweets`` table rather than from CSV files."""
    workspace = Workspace(spark, data_dir, "lake")
    enriched_df = enrich(workspace.table("tweets", spread=True), workspace.lookups)
    write_lake(rebalance(enriched_df, num_files), workspace.path("lake"))
    return read_lake(spark, workspace.path("lake"))


LAKE_WRITE_SQL = f"SELECT * FROM {sql.enrich_tweets('tweets')}"


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored lake, inferring the schema from its files."""
    return read_lake(spark, table_path(data_dir, "tweet_lake"))


LAKE_SCAN_SQL = "SELECT * FROM tweet_lake"


def warehouse_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a date-partitioned warehouse table from raw tweets, bypassing the lake."""
    workspace = Workspace(spark, data_dir, "warehouse")
    workspace.dataset.replace_by_day(
        TWEETS_TABLE, enrich(workspace.table("tweets", spread=True), workspace.lookups)
    )
    return workspace.dataset.read(TWEETS_TABLE)


WAREHOUSE_WRITE_SQL = LAKE_WRITE_SQL


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse table, then read all its rows by dataset and table name."""
    return Workspace(spark, data_dir, "warehouse").loaded_dataset().read(TWEETS_TABLE)


WAREHOUSE_SCAN_SQL = LAKE_SCAN_SQL


def warehouse_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read English tweets from the warehouse table's latest seven days, scanning only those partitions."""
    dataset = Workspace(spark, data_dir, "warehouse").loaded_dataset()
    days = dataset.days(TWEETS_TABLE)
    if not days:
        return dataset.read(TWEETS_TABLE)
    return dataset.read_days(
        TWEETS_TABLE, days[-1] - timedelta(days=6), days[-1], ENGLISH
    )


WAREHOUSE_RANGE_SCAN_SQL = f"SELECT * FROM {sql.ENGLISH_LAKE} WHERE date >= (SELECT max(date) - 6 FROM tweet_lake)"


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid lines of a user-supplied revision into the base lexicon."""
    workspace = Workspace(spark, data_dir, "lexicon")
    base_df = workspace.table("lexicon")
    lines_df = workspace.table("lexicon_lines")
    return revise_lexicon(
        base_df, lines_df, workspace.dataset, workspace.path("rejected_lines")
    )


LEXICON_LOAD_SQL = r"""
    WITH fields AS (
        SELECT line_no, lower(trim(split_part(line, chr(9), 1), ' ')) AS token,
               trim(split_part(line, chr(9), 2), ' ') AS number
        FROM lexicon_lines),
    revision AS (
        SELECT token, arg_max(try_cast(number AS DOUBLE), line_no) AS revised FROM fields
        WHERE token <> '' AND regexp_full_match(number, '[-+]?\d+(\.\d+)?')
          AND abs(try_cast(number AS DECIMAL(38, 30))) <= 4
        GROUP BY token)
    SELECT token, coalesce(revised, base) AS valence,
           CASE WHEN revised IS NULL THEN 'base' WHEN base IS NULL THEN 'added' ELSE 'updated' END AS origin
    FROM (SELECT token, valence AS base FROM lexicon) FULL JOIN revision USING (token)"""
