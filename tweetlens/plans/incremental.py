"""Load new deliveries into existing tables incrementally."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

from tweetlens.functions.dates import UTC
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import Labeller, with_valid_date, enrich, drop_nulls
from tweetlens.operators.scoring import classify
from tweetlens.schema import RETAINED_COLUMNS
from tweetlens.sources.exports import stream_exports
from tweetlens.sources.updatable import UpdatableTable
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.filesystem import CommitLog
from tweetlens.support.session import SMALL_PARTITIONS_CONF, file_listing_conf, settings

# A backlog is loaded in micro-batches of about this many bytes of exports, each committed independently.
LOAD_BYTES = 256 << 30


def append_new_exports(
    source: str,
    state: str,
    dataset: Dataset,
    lookups: Lookups,
    table: str = TWEETS_TABLE,
    *,
    zone: str = UTC,
    labeller: Labeller = classify,
    load_bytes: int = LOAD_BYTES,
) -> int:
    """Append unprocessed exports under ``source`` to ``table`` and return the number of records read.

    The ``state`` directory holds the streaming checkpoint that tracks loaded files. Files are identified by name,
    so the same content under a new id is loaded again. Each micro-batch is fully staged and then moved into the
    table. After a failure during staging, the next call restages the same files; after a failure during the move,
    it moves the remainder. Either way, no record is loaded twice.
    """
    spark = dataset.spark
    columns = dataset.read(table).columns
    staged_batches = CommitLog(spark, f"{state}/staged_loads")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = f"{state}/staged_rows/{batch_id}"
        if str(batch_id) not in staged_batches:
            # Rebalancing splits skewed dates, so one shuffle both clusters by date and balances text processing.
            enriched = enrich(
                with_valid_date(batch_df, zone).hint("rebalance", "date"),
                lookups,
                zone,
                labeller,
            ).select(columns)
            enriched.write.partitionBy("date").option(
                "partitionOverwriteMode", "static"
            ).mode("overwrite").parquet(staging_path)
            staged_batches.record(str(batch_id))
        dataset.move_in_days(table, staging_path)

    exports = stream_exports(spark, source, maxBytesPerTrigger=load_bytes)
    writer = exports.select(
        *RETAINED_COLUMNS, "tweetcreatedts"
    ).writeStream.foreachBatch(load_batch)
    with settings(spark, SMALL_PARTITIONS_CONF | file_listing_conf(spark)):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{state}/loaded_files"
        )
        query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


class LatestTweets:
    """A merge-on-read table with the latest snapshot of every tweet that its author has not deleted.

    Late-arriving snapshots spread every batch across many partitions. Each batch is therefore appended as a *delta*
    that is merged at read time, and partitions are rewritten only once every several batches.
    """

    SCHEMA = (
        "tweetid bigint, userid bigint, tweetcreatedts timestamp, text string, "
        "retweetcount int, favorite_count int, extractedts timestamp"
    )

    # Deduplication keeps the maximum by these columns. They cover the whole row, so arrival order never matters.
    PRECEDENCE = (
        "extractedts",
        "retweetcount",
        "favorite_count",
        "tweetcreatedts",
        "userid",
        "text",
    )

    # The high bits of a tweet id increase with creation time, so a batch of recent tweets touches few partitions.
    ID_BITS_PER_PARTITION = 48

    # An upsert compacts the table first once this many deltas have accumulated.
    MAX_DELTAS = 8

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = shiftright("tweetid", self.ID_BITS_PER_PARTITION)
        self._table = UpdatableTable(
            spark, f"{folder}/tweets", self.SCHEMA, partition_expr
        )
        self._deltas = UpdatableTable(
            spark, f"{folder}/deltas", f"{self.SCHEMA}, delta int", col("delta")
        )
        self._erased = UpdatableTable(
            spark, f"{folder}/erased", "tweetid bigint", partition_expr
        )
        self.set_aside = f"{folder}/without_id"
        self.notices_set_aside = f"{folder}/notices_without_id"

    def _winners(self, snapshots: DataFrame) -> DataFrame:
        latest = snapshots.groupBy("tweetid").agg(
            F.max(struct(*self.PRECEDENCE)).alias("latest")
        )
        return latest.select("tweetid", "latest.*")

    def _without_erased(self, tweets: DataFrame, partitions: set[int]) -> DataFrame:
        return tweets.join(self._erased.read(partitions), "tweetid", "anti")

    def _with_deltas(self, base_df: DataFrame, partitions: set[int]) -> DataFrame:
        return self._without_erased(
            self._winners(base_df.unionByName(self._deltas.read().drop("delta"))),
            partitions,
        )

    def _fold_in(self, tweets: DataFrame) -> None:
        """Merge the deltas into the partitions of ``tweets``, then drop the deltas. Merging a delta is idempotent."""
        partitions = self._table.parts_of(tweets)
        commit_id = uuid.uuid4().hex
        self._table.rewrite(
            partitions,
            lambda base_df: self._with_deltas(base_df, partitions),
            commit_id,
        )
        self._deltas.clear(commit_id)

    def compact(self) -> None:
        """Merge the deltas into the base table to avoid merging them at read time."""
        self._fold_in(self._deltas.read())

    def upsert(self, batch_id: int, raw_df: DataFrame) -> None:
        """Upsert a batch of snapshots. Rows with a null id are quarantined. Replaying a batch is a no-op."""
        if self._deltas.has_applied(str(batch_id)):
            return
        if len(self._deltas.parts()) >= self.MAX_DELTAS:
            self.compact()
        raw_df.filter(col("tweetid").isNull()).write.mode("overwrite").parquet(
            f"{self.set_aside}/batch={batch_id}"
        )
        snapshots = drop_nulls(raw_df, "tweetid").select("tweetid", *self.PRECEDENCE)
        delta_id = len(self._deltas.parts())
        delta = self._without_erased(
            snapshots, self._table.parts_of(snapshots)
        ).withColumn("delta", lit(delta_id))
        self._deltas.rewrite({delta_id}, lambda _: delta, str(batch_id))

    def erase(self, batch_id: int, notices: DataFrame) -> None:
        """Hard-delete the tweets listed in a batch of deletion notices from all files.

        Tombstones are written first, so a later upsert cannot restore a deleted tweet. If a deletion is interrupted,
        retry the batch to complete it. Notices with a null id are quarantined.
        """
        invalid_notices = notices.filter(col("tweetid").isNull())
        invalid_notices.write.mode("overwrite").parquet(
            f"{self.notices_set_aside}/batch={batch_id}"
        )
        deleted_ids = drop_nulls(notices, "tweetid").select("tweetid")
        partitions = self._erased.parts_of(deleted_ids)
        self._erased.rewrite(
            partitions,
            lambda tombstones: tombstones.union(deleted_ids).distinct(),
            str(batch_id),
        )
        matched_ids = (
            self._table.read(partitions)
            .select("tweetid")
            .join(deleted_ids, "tweetid", "semi")
        )
        self._fold_in(matched_ids.union(self._deltas.read().select("tweetid")))
        self._table.purge(partitions)
        self._deltas.purge(set(range(self.MAX_DELTAS)))

    def read(self) -> DataFrame:
        """Return one row per ``tweetid``. Partitions with no pending deltas are read without a shuffle."""
        dirty_partitions = self._table.parts_of(self._deltas.read())
        merged = self._with_deltas(self._table.read(dirty_partitions), dirty_partitions)
        return self._table.read(self._table.parts() - dirty_partitions).unionByName(
            merged
        )
