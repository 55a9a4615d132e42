"""Manage warehouse tables in a database of the session catalog."""

import json
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tweetlens.sources.lake import Validator
from tweetlens.support.distribution import skew_rebalance_conf
from tweetlens.support.filesystem import FileSystemClient, CommitLog
from tweetlens.support.session import run_concurrently, settings

TWEETS_TABLE = "all_tweets_partitioned"

# Without this, partition recovery would also list every file in each partition.
_DISABLE_FILE_STATS_CONF = {"spark.sql.hive.gatherFastStats": "false"}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_specs(days: Iterable[date]) -> list[str]:
    return [f"PARTITION (date = '{day.isoformat()}')" for day in days]


class Dataset:
    """A database, created on first use at ``location`` or in the catalog's default warehouse directory.

    Each table is fully written to a new directory before the catalog is updated, so a failed write leaves the previous
    version intact. These directories are tracked in a commit log, which lets a later application re-register them as
    managed tables if they are missing from the catalog. The catalog therefore always handles deleting the files of
    replaced tables and dropped partitions, and never deletes those of external tables.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self._files = FileSystemClient(spark)
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )
        self._location = spark.catalog.getDatabase(_quote_identifier(name)).locationUri

    def _versions(self, table: str) -> CommitLog:
        return CommitLog(self.spark, f"{self._location}/_tables/{table.lower()}")

    def _enter(
        self, table: str, folder: str, columns: str, partition_by: str | None
    ) -> None:
        """Register a directory written by this dataset in the catalog as ``table``."""
        name = self.qualified(table)
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_by)})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause}"
        )
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_quote_literal(f'{self._location}/{folder}')}"
        )
        if partition_by:
            with settings(self.spark, _DISABLE_FILE_STATS_CONF):
                self.spark.catalog.recoverPartitions(name)

    def _reopen(self, table: str) -> None:
        if not self.has(table) and (version := self._versions(table).latest()):
            self._enter(table, **version)

    def reopen(self) -> list[str]:
        """Ensure all stored tables are registered in the catalog and return their names. Reads and writes no rows."""
        tables = self._files.names_in(f"{self._location}/_tables")
        for table in tables:
            self._reopen(table)
        return tables

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified SQL name of ``table``."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def folder(self, table: str) -> str:
        """Return the storage location of ``table``."""
        self._reopen(table)
        (description,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
        ).first()
        return json.loads(description)["location"]

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""
        self._reopen(table)
        return self.spark.read.table(self.qualified(table))

    def read_days(
        self, table: str, start_date: date, end_date: date, language: str | None = None
    ) -> DataFrame:
        """Read an inclusive date range using partition pruning, optionally filtered by ``language``."""
        df = self.read(table).filter(col("date").between(start_date, end_date))
        return df if language is None else df.filter(col("language") == language)

    def days(self, table: str) -> list[date]:
        """Return the sorted partition dates of ``table``, using only catalog metadata."""
        self._reopen(table)
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}")
        dates_df = partitions_df.select(
            substring_index("partition", "=", -1).try_cast("date").alias("day")
        )
        return sorted(row.day for row in dates_df.dropna().collect())

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        validator: Validator | None = None,
        unlisted: Sequence[str] = (),
    ) -> None:
        """Replace the data and schema of ``table`` with ``df``.

        Columns in ``unlisted`` are written to the data files but omitted from the catalog schema.
        """
        versions = self._versions(table)
        folder = f"{table.lower()}-v{len(versions) + 1}"
        # Safe to overwrite: any existing files come from a failed attempt to write the same version.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self._location}/{folder}", partitionBy=partition_by)
        if validator:
            validator(
                self.spark.read.schema(df.schema).parquet(f"{self._location}/{folder}")
            )

        self._reopen(table)
        columns = df.drop(*unlisted).schema.toNullable().toDDL()
        versions.append(
            {"folder": folder, "columns": columns, "partition_by": partition_by}
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        self._enter(table, folder, columns, partition_by)

    def replace_by_day(self, table: str, df: DataFrame) -> None:
        """Replace ``table``, partitioned by ``date``. Small partitions get one file; skewed ones span several tasks."""
        with settings(self.spark, skew_rebalance_conf(df)):
            self.replace(table, df.hint("rebalance", "date"), partition_by="date")

    def move_in_days(self, table: str, staging_dir: str) -> None:
        """Append to ``table`` by moving in the Parquet files from ``staging_dir``, which is partitioned by ``date``.

        Safe to retry after a partial failure, because moved files are no longer in the staging directory.
        """
        days = self._files.names_in(staging_dir)
        table_dir = self.folder(table)
        paths = [
            f"{day}/{name}"
            for day in days
            for name in self._files.names_in(f"{staging_dir}/{day}")
        ]
        run_concurrently(
            self.spark,
            lambda path: self._files.move(
                f"{staging_dir}/{path}", f"{table_dir}/{path}"
            ),
            paths,
        )
        if specs := _partition_specs(
            date.fromisoformat(day.removeprefix("date=")) for day in days
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {' '.join(specs)}"
            )
            self.spark.catalog.refreshTable(self.qualified(table))

    def drop_days(self, table: str, days: Iterable[date]) -> None:
        """Drop the given date partitions and delete their files. Other partitions are unaffected."""
        self._reopen(table)
        if self.spark.catalog.getTable(self.qualified(table)).tableType != "MANAGED":
            raise ValueError(
                f"{self.name}.{table} is not a managed table, so its storage is not ours to free."
            )
        if specs := _partition_specs(days):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {', '.join(specs)}"
            )
