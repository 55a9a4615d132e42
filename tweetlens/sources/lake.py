"""Read and write the lake, a versioned Parquet directory of cleaned, labelled and dated tweets."""

import re
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tweetlens.support.filesystem import FileSystemClient

DEFAULT_NUM_FILES = 24

# Validates staged rows and raises an exception to prevent them from being published.
Validator = Callable[[DataFrame], None]

_LAKE_ENTRY_PATTERN = r"part-.*\.parquet|date=.*"
_VERSION_FILE = "_version"


class Lake:
    """A plain Parquet directory at ``path``, with previous versions retained in ``<path>.versions/<number>``.

    A new version is fully written to a staging directory and published by a single rename, so a failed write changes
    nothing. It is then swapped with the lake directory. If the swap is interrupted, it is read from the versions
    directory. Versions start at 1; pre-existing files are version 0. This class never modifies or deletes a version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._path = path.rstrip("/")
        self._kept = f"{self._path}.versions"

    def _number_in_place(self) -> int:
        metadata = self._files.read_note(f"{self._path}/{_VERSION_FILE}")
        return metadata["version"] if metadata else 0

    def _folders(self) -> dict[int, str]:
        version_dirs = {
            int(name): f"{self._kept}/{name}"
            for name in self._files.names_in(self._kept)
        }
        return (
            version_dirs | {self._number_in_place(): self._path}
            if self._files.exists(self._path)
            else version_dirs
        )

    def history(self) -> list[dict]:
        """Return the ``version``, ``reason`` and ``published_at`` of each retained version, oldest first."""
        version_dirs = sorted(self._folders().items())
        return [
            self._files.read_note(f"{path}/{_VERSION_FILE}") or {"version": version}
            for version, path in version_dirs
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        version_dirs = self._folders() or {0: self._path}
        version = max(version_dirs) if version is None else version
        if version not in version_dirs:
            raise ValueError(f"{self._path} has no version {version}.")
        return self._spark.read.parquet(version_dirs[version])

    def replace(
        self, df: DataFrame, reason: str = "written", validator: Validator | None = None
    ) -> int:
        """Publish ``df`` as the next version, one file per partition. Raise if the directory has non-lake entries."""
        if unexpected := [
            name
            for name in self._files.names_in(self._path)
            if not re.fullmatch(_LAKE_ENTRY_PATTERN, name)
        ]:
            raise ValueError(
                f"{self._path} holds {unexpected[0]}, so it is no lake and will not be replaced."
            )
        version = max(self._folders(), default=0) + 1
        staging_dir = self._files.make_scratch_folder(f"{self._kept}/_drafts")
        df.write.mode("append").parquet(staging_dir)
        if validator:
            validator(self._spark.read.parquet(staging_dir))
        metadata = {
            "version": version,
            "reason": reason,
            "published_at": datetime.now(timezone.utc).isoformat(),
        }
        self._files.write_note(f"{staging_dir}/{_VERSION_FILE}", metadata)
        self._files.move(staging_dir, f"{self._kept}/{version}")
        if self._files.exists(self._path):
            self._files.move(self._path, f"{self._kept}/{self._number_in_place()}")
        self._files.move(f"{self._kept}/{version}", self._path)
        return version

    def restore(self, version: int, num_files: int = DEFAULT_NUM_FILES) -> int:
        """Republish an earlier ``version`` as a new version and return the new version number."""
        return self.replace(
            self.read(version).repartition(num_files), f"restored version {version}"
        )


def write_lake(df: DataFrame, path: str) -> None:
    """Replace the lake at ``path`` with ``df``."""
    Lake(df.sparkSession, path).replace(df)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a lake, or the files matching a glob pattern, using the stored schema."""
    return Lake(spark, path).read()
