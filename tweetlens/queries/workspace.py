"""Isolated scratch storage for queries that write data."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tweetlens.operators.lookup import Lookups
from tweetlens.plans.ingest import load
from tweetlens.sources.exports import extract_exports
from tweetlens.sources.tables import read_lookups, read_table, table_path
from tweetlens.sources.warehouse import Dataset
from tweetlens.support.scratch import create_workspace


class Workspace:
    """A per-query directory and dataset on shared storage. The input tables in ``data_dir`` are never modified."""

    def __init__(self, spark: SparkSession, data_dir: str, label: str):
        self._spark = spark
        self._data_dir = data_dir
        self._label = label
        self.root = create_workspace(spark, label)

    def path(self, name: str) -> str:
        """Return the path of a workspace subdirectory."""
        return f"{self.root}/{name}"

    def table(self, name: str, *, spread: bool = False) -> DataFrame:
        """Read an input table."""
        return read_table(self._spark, self._data_dir, name, spread=spread)

    @cached_property
    def lookups(self) -> Lookups:
        return read_lookups(self._spark, self._data_dir)

    @cached_property
    def dataset(self) -> Dataset:
        return Dataset(
            self._spark,
            f"{self._label}_{uuid.uuid4().hex[:12]}",
            self.path("warehouse"),
        )

    def landed_exports(self) -> str:
        """Extract the original CSV files from ``export_files`` and return their directory."""
        extract_exports(self.table("export_files"), self.path("exports"))
        return self.path("exports")

    def loaded_dataset(self) -> Dataset:
        """Load ``tweet_lake`` into the warehouse table, and return the dataset that holds it."""
        load(table_path(self._data_dir, "tweet_lake"), self.dataset)
        return self.dataset
