"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tweetlens.support.filesystem import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tweetlens-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, label: str) -> str:
    """Create a scratch folder under the shared folder. The scratch folder is deleted on application exit."""
    return FileSystemClient(spark).make_scratch_folder(
        f"{get_shared_folder(spark)}/tweetlens/{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also replaces the
    optimiser's size estimate, which compounds across iterative joins, with the actual size. The output folder is
    deleted by :func:`release`, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = create_workspace(spark, "steps")
    rows.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _FOLDER_BY_DF[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. They must not be read afterwards."""
    for df in materialized_dfs:
        FileSystemClient(df.sparkSession).remove_scratch_folder(_FOLDER_BY_DF.pop(df))


def materialize_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and the aggregate ``measure``, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]
