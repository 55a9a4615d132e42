"""Incrementally sessionize each account's posting activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from tweetlens.functions.dates import WEEK, time_bucket
from tweetlens.functions.tallies import sum_columns
from tweetlens.operators.authors import SESSION_GAP, merge_sessions, posting_bursts
from tweetlens.sources.updatable import UpdatableTable
from tweetlens.streaming.job import StreamJob
from tweetlens.support.scratch import materialize, materialize_and_measure, release


class AuthorSessions(StreamJob):
    """Maintain per-account posting sessions with an inactivity gap of at most ``gap`` seconds.

    Spark finalizes session windows once the watermark passes, but here a late tweet may still bridge two stored
    sessions. Each batch is therefore aggregated into partial sessions (bursts), which are merged with any stored
    sessions within the gap. Only the weekly partitions with changed sessions are rewritten.
    """

    SCHEMA = (
        "userid bigint, session_start timestamp, session_end timestamp, records bigint"
    )

    reads = ("userid", "tweetcreatedts")

    def __init__(self, spark: SparkSession, folder: str, gap: int = SESSION_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        # Partition by the week of the latest timestamp that could extend the session. Any session that a burst
        # can merge with is then in the partition for the burst's start week or a later one.
        week = floor((unix_seconds("session_end") + gap) / WEEK)
        self._table = UpdatableTable(spark, f"{folder}/sessions", self.SCHEMA, week)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.has_applied(str(batch_id)):
            return
        min_week_expr = F.min(time_bucket(col("session_start"), WEEK))
        bursts_df, min_week = materialize_and_measure(
            posting_bursts(batch_df, self._gap), min_week_expr
        )
        weeks = [
            week
            for week in self._table.parts()
            if min_week is not None and week >= min_week
        ]
        candidates_df = self._table.read(weeks).join(
            bursts_df.select("userid").distinct(), "userid", "semi"
        )
        merged_df = merge_sessions(candidates_df.unionByName(bursts_df), self._gap)
        # Diff the merged (+1) and stored (-1) sessions; unchanged sessions sum to zero.
        signed_df = merged_df.withColumn("change", lit(1)).unionByName(
            candidates_df.withColumn("change", lit(-1))
        )
        changes_df = materialize(
            signed_df.groupBy(merged_df.columns)
            .agg(*sum_columns("change"))
            .filter(col("change") != 0)
        )
        deletes_df, inserts_df = (
            changes_df.filter(col("change") == sign).drop("change") for sign in (-1, 1)
        )

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                deletes_df, ["userid", "session_start"], "anti"
            ).unionByName(inserts_df)

        self._table.rewrite(
            self._table.parts_of(changes_df), apply_changes, str(batch_id)
        )
        release(bursts_df, changes_df)

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return raw_df.select(*self.reads).writeStream.foreachBatch(self._merge)

    def result(self) -> DataFrame:
        return self._table.read()
