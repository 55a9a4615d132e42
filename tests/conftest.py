"""Shared test fixtures: a local Spark session, the sample tables and small lookup tables."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_lookups
from tweetlens.operators.lookup import Lookups
from tweetlens.sources.warehouse import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest sample dataset with more than one export."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def lookups(spark: SparkSession) -> Lookups:
    return make_lookups(spark)


@pytest.fixture
def dataset(spark: SparkSession, tmp_path: Path) -> Dataset:
    """Return an empty dataset in the test's temporary ``warehouse`` directory."""
    return Dataset(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "warehouse"))
