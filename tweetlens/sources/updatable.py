"""An incrementally updated Parquet table that rewrites only the partitions affected by each batch."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tweetlens.support.filesystem import CommitLog
from tweetlens.support.session import file_listing_conf, settings, create_small_df

UpdateFn = Callable[[DataFrame], DataFrame]


class UpdatableTable:
    """A table stored under ``<folder>/rows`` and partitioned by the integer expression ``part``.

    Each partition has two slots, and a manifest records which is active. An update writes its partitions once, to
    their inactive slots, and then commits a new manifest. Until that commit, readers and restarted jobs see the
    previous snapshot. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, part: Column):
        self._spark = spark
        self._schema = schema
        self._part = part.cast("long")
        self._rows = f"{folder}/rows"
        self._manifests = CommitLog(spark, f"{folder}/manifests")
        self._applied = CommitLog(spark, f"{folder}/applied")

    def _live_slots(self) -> dict[int, int]:
        manifest = self._manifests.latest()
        return dict(manifest["slots"]) if manifest else {}

    def _write(self, df: DataFrame) -> None:
        writer = df.write.partitionBy("slot", "part").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._rows)

    def _placeholders(self, partitions: Collection[int]) -> DataFrame:
        """Return one null row per partition, since dynamic overwrite only replaces partitions that receive rows."""
        markers = create_small_df(
            self._spark,
            [(part, True) for part in partitions],
            "part bigint, placeholder boolean",
        )
        return self.read(()).unionByName(markers, allowMissingColumns=True)

    @staticmethod
    def _spare_slot(active_slots: dict[int, int]) -> Column:
        return (
            col("part")
            .isin([part for part, slot in active_slots.items() if slot == 0])
            .cast("int")
        )

    def parts(self) -> set[int]:
        """Return the partitions written since the table was created or last cleared."""
        return set(self._live_slots())

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``."""
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the whole table by default."""
        slots = [
            (part, slot)
            for part, slot in self._live_slots().items()
            if partitions is None or part in partitions
        ]
        with settings(self._spark, file_listing_conf(self._spark)):
            reader = self._spark.read.schema(f"{self._schema}, placeholder boolean")
            df = reader.parquet(
                *(f"{self._rows}/slot={slot}/part={part}" for part, slot in slots)
            )
        return df.filter(col("placeholder").isNull()).drop("placeholder")

    def has_applied(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        manifest = self._manifests.latest()
        if manifest and manifest["batch"] not in self._applied:
            self._applied.record(manifest["batch"])
        return batch_id in self._applied

    def rewrite(self, partitions: set[int], update_fn: UpdateFn, batch_id: str) -> None:
        """Overwrite ``partitions`` with the result of applying ``update_fn`` to their rows.

        The updated rows must stay within ``partitions``. Idempotent per ``batch_id``.
        """
        if self.has_applied(batch_id) or not partitions:
            return
        active_slots = self._live_slots()
        updated_df = update_fn(self.read(partitions)).withColumn("part", self._part)
        output_df = self._placeholders(partitions).unionByName(
            updated_df, allowMissingColumns=True
        )
        self._write(
            output_df.hint("rebalance", "part").withColumn(
                "slot", self._spare_slot(active_slots)
            )
        )
        new_slots = active_slots | {
            part: 1 - active_slots.get(part, 1) for part in partitions
        }
        self._manifests.append({"batch": batch_id, "slots": sorted(new_slots.items())})

    def merge(self, changes_df: DataFrame, merge_fn: UpdateFn, batch_id: str) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes_df``."""
        changes_df = changes_df.persist()
        try:
            # Evaluate the changes even for a replayed batch, because a stateful stream must consume every batch.
            self.rewrite(
                self.parts_of(changes_df),
                lambda df: merge_fn(df.unionByName(changes_df)),
                batch_id,
            )
        finally:
            changes_df.unpersist()

    def clear(self, batch_id: str) -> None:
        """Logically truncate the table. Files remain until overwritten or purged. Idempotent per ``batch_id``."""
        if not self.has_applied(batch_id):
            self._manifests.append({"batch": batch_id, "slots": []})

    def purge(self, partitions: set[int]) -> None:
        """Overwrite the inactive slots of ``partitions`` to physically delete their superseded rows."""
        if partitions:
            self._write(
                self._placeholders(partitions).withColumn(
                    "slot", self._spare_slot(self._live_slots())
                )
            )
