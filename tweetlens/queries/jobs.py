"""Batch jobs, each run in an isolated workspace."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators import insights
from tweetlens.operators.lookup import Lookup
from tweetlens.plans import audit, dashboard, maintenance, refresh
from tweetlens.plans.incremental import append_new_exports
from tweetlens.plans.ingest import ingest
from tweetlens.queries import sql
from tweetlens.queries.storage import EXPORT_RECORDS, LEXICON_LOAD_SQL, lexicon_load
from tweetlens.queries.workspace import Workspace
from tweetlens.schema import RAW_SCHEMA
from tweetlens.sources.exports import extract_exports
from tweetlens.sources.lake import read_lake
from tweetlens.sources.tables import read_table
from tweetlens.sources.warehouse import TWEETS_TABLE
from tweetlens.streaming.replay import assign_batch_number
from tweetlens.support.scratch import materialize

_DELIVERIES = 2

_INGESTED = sql.enrich_tweets(EXPORT_RECORDS)


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into the lake and return the cleaned, labelled and dated tweets."""
    workspace = Workspace(spark, data_dir, "ingest")
    ingest(spark, workspace.landed_exports(), workspace.path("lake"), workspace.lookups)
    return read_lake(spark, workspace.path("lake"))


INGEST_JOB_SQL = f"SELECT * FROM {_INGESTED}"


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake into the warehouse table, then read it back and return daily control totals."""
    return insights.control_totals(
        Workspace(spark, data_dir, "load").loaded_dataset().read(TWEETS_TABLE)
    )


LOAD_JOB_SQL = """
    SELECT date, count(*) AS count, coalesce(sum(retweetcount), 0)::BIGINT AS retweets,
           sum(length(text))::BIGINT AS text_chars
    FROM tweet_lake GROUP BY date"""


def insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dashboard tables from the warehouse table and return their union."""
    workspace = Workspace(spark, data_dir, "insights")
    dashboard.publish_insights(workspace.loaded_dataset(), workspace.lookups)
    return dashboard.read_insights(workspace.dataset)


INSIGHTS_JOB_SQL = sql.insights("tweet_lake")


def insights_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dashboard tables directly from the lake, for deployments without a warehouse table."""
    workspace = Workspace(spark, data_dir, "insights")
    dashboard.write_insights(
        workspace.dataset, workspace.table("tweet_lake", spread=True), workspace.lookups
    )
    return dashboard.read_insights(workspace.dataset)


INSIGHTS_WRITE_SQL = INSIGHTS_JOB_SQL


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake, warehouse and dashboard tables from CSV exports and return the unioned dashboard tables."""
    workspace = Workspace(spark, data_dir, "refresh")
    refresh.full_refresh(
        workspace.landed_exports(), workspace.root, workspace.dataset, workspace.lookups
    )
    return dashboard.read_insights(workspace.dataset)


FULL_REFRESH_SQL = sql.insights(_INGESTED)


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that ingestion would corrupt or drop, and return counts per export file."""
    workspace = Workspace(spark, data_dir, "audit")
    findings = audit.audit_exports(
        spark, workspace.landed_exports(), workspace.path("quarantine")
    )
    return (
        workspace.table("export_files")
        .select("file_id")
        .join(findings.drop("path"), "file_id", "left")
        .fillna(0)
    )


_HAS_PARSE_ERROR = " OR ".join(
    f'fields[{i}] NOT NULL AND "{name}" IS NULL'
    for i, name in enumerate(RAW_SCHEMA.names, 1)
)

VALIDATE_EXPORTS_SQL = f"""
    WITH checked AS (
        SELECT file_id, len(fields) <> 18 OR {_HAS_PARSE_ERROR} AS broken, tweetcreatedts IS NULL AS timeless
        FROM {EXPORT_RECORDS})
    SELECT file_id, count(broken) AS records, count(*) FILTER (broken) AS malformed,
           count(*) FILTER (timeless) AS undated, count(*) FILTER (broken OR timeless) AS quarantined,
           records - undated AS loadable
    FROM export_files LEFT JOIN checked USING (file_id) GROUP BY file_id"""


def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exports redelivered under a new file ID, which cause tweets to be double-counted."""
    return audit.find_duplicate_exports(read_table(spark, data_dir, "export_files"))


RESENT_EXPORTS_SQL = """
    SELECT file_id, delivered_at,
           first(file_id) OVER (PARTITION BY content ORDER BY delivered_at, file_id) AS original_id
    FROM export_files QUALIFY file_id <> original_id"""


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exports to the loaded warehouse table in two batches and count its rows by day and label.

    The job runs after each batch, then once more to verify that nothing is left to load.
    """
    workspace = Workspace(spark, data_dir, "append")
    export_files = workspace.table("export_files")
    source_dir = workspace.path("exports")
    append = partial(
        append_new_exports,
        source_dir,
        workspace.path("loads"),
        workspace.loaded_dataset(),
        workspace.lookups,
    )
    batch_col = assign_batch_number(export_files, "delivered_at", _DELIVERIES)
    for batch_number in range(_DELIVERIES):
        extract_exports(export_files.filter(batch_col == batch_number), source_dir)
        append()
    if missed_count := append():
        raise RuntimeError(
            f"{missed_count} records were not loaded with their delivery."
        )
    return insights.daily_sentiment_counts(workspace.dataset.read(TWEETS_TABLE))


INCREMENTAL_INGEST_SQL = f"""
    SELECT date, sentiment, count(*) AS count FROM (FROM tweet_lake UNION ALL FROM {_INGESTED}) GROUP BY ALL"""


def relabel_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the warehouse table with the revised lexicon and count rows by day, old label and new label."""
    workspace = Workspace(spark, data_dir, "relabel")
    revised_lexicon = Lookup(lexicon_load(spark, data_dir), "token", "valence")
    return maintenance.relabel(
        workspace.loaded_dataset(), replace(workspace.lookups, lexicon=revised_lexicon)
    )


RELABEL_LAKE_SQL = f"""
    WITH revised_lexicon AS ({LEXICON_LOAD_SQL}),
    stored AS (SELECT date, text, sentiment AS old_sentiment FROM tweet_lake)
    SELECT date, old_sentiment, sentiment AS new_sentiment, count(*) AS count
    FROM {sql.labelled("stored", "revised_lexicon")} GROUP BY ALL"""


def expire_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 90-day retention policy to the warehouse table and return daily row counts before and after."""
    dataset = Workspace(spark, data_dir, "retention").loaded_dataset()
    counts_before = materialize(insights.daily_counts(dataset.read(TWEETS_TABLE))).toDF(
        "date", "rows_before"
    )
    maintenance.expire_old_days(dataset)
    counts_after = insights.daily_counts(dataset.read(TWEETS_TABLE)).toDF(
        "date", "rows_after"
    )
    return counts_before.join(counts_after, "date", "left").fillna(0)


EXPIRE_OLD_DAYS_SQL = """
    SELECT date, count(*) AS rows_before, if(max(date) OVER () - date >= 90, 0, rows_before) AS rows_after
    FROM tweet_lake GROUP BY date"""
