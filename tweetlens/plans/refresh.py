"""Run a full refresh from the CSV exports, or resume an interrupted one from the failed stage."""

import uuid
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tweetlens.operators.lookup import Lookups
from tweetlens.plans.dashboard import INSIGHT_TABLES, TOP_HASHTAGS, publish_insights
from tweetlens.plans.ingest import ingest, load
from tweetlens.sources.lake import read_lake
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.filesystem import CommitLog
from tweetlens.support.scratch import materialize


class ReconciliationError(RuntimeError):
    """Raised when tweet counts differ between the outputs of a refresh."""


def lake_path(root: str) -> str:
    """Return the lake path that a refresh uses under ``root``."""
    return f"{root}/lake"


def _finished_stages(dataset: Dataset, root: str, run: str) -> CommitLog:
    return CommitLog(dataset.spark, f"{root}/runs/{run}/finished")


def full_refresh(
    source: str,
    root: str,
    dataset: Dataset,
    lookups: Lookups,
    run: str | None = None,
    **ingest_options: Any,
) -> str:
    """Ingest, load and publish, then return the run id. Each stage reads the previous output and overwrites its own.

    Completed stages are recorded under ``root`` for each ``run``. Retrying with the same id skips them, so a failed
    load does not repeat the expensive ingest stage. ``ingest_options`` are forwarded to :func:`ingest`.
    """
    run = run or uuid.uuid4().hex
    attempts = CommitLog(dataset.spark, f"{root}/runs/{run}/attempts")
    attempt = len(attempts) + 1
    attempts.record(str(attempt))

    stages = {
        "ingest": lambda: ingest(
            dataset.spark, source, lake_path(root), lookups, **ingest_options
        ),
        "load": lambda: load(lake_path(root), dataset),
        "insights": lambda: publish_insights(dataset, lookups),
    }
    finished_stages = _finished_stages(dataset, root, run)
    for stage, run_stage in stages.items():
        if stage not in finished_stages:
            run_stage()
            finished_stages.record(stage, attempt)
    return run


def reconcile(root: str, dataset: Dataset, run: str) -> DataFrame:
    """Return the successful ``attempt``, row count and tweet count for each output of a finished run.

    Raises :class:`ReconciliationError` if the tweet counts differ. The top hashtags table is excluded from this check.
    """
    finished_stages = _finished_stages(dataset, root, run)

    def summarize_output(name: str, stage: str, df: DataFrame) -> DataFrame:
        tweet_count = (
            coalesce(F.sum("count"), lit(0)) if stage == "insights" else count("*")
        )
        metrics = df.agg(count("*").alias("row_count"), tweet_count.alias("tweets"))
        return metrics.select(
            lit(name).alias("dataset"),
            lit(finished_stages[stage]).cast("int").alias("attempt"),
            "*",
        )

    report = summarize_output(
        "lake", "ingest", read_lake(dataset.spark, lake_path(root))
    )
    for table in (TWEETS_TABLE, *INSIGHT_TABLES):
        report = report.union(
            summarize_output(
                table,
                "load" if table == TWEETS_TABLE else "insights",
                dataset.read(table),
            )
        )
    report = materialize(report)
    tweet_counts = {
        row.dataset: row.tweets
        for row in report.collect()
        if row.dataset != TOP_HASHTAGS
    }
    if len(set(tweet_counts.values())) > 1:
        raise ReconciliationError(
            f"The outputs disagree about the number of tweets: {tweet_counts}"
        )
    return report
