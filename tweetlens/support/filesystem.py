"""File system utilities for any storage accessible through the cluster's Hadoop configuration."""

import json
import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

# Streaming file source options. The default maxFileAge would skip files over a week older than the newest one.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# Scratch folders created by this process. Only these may be deleted.
_SCRATCH_FOLDERS: set[str] = set()


class FileSystemClient:
    """Driver-side wrapper around the Hadoop FileSystem API. Operates on paths, not DataFrame rows."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including the scheme Spark would resolve it to."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if ``folder`` is missing."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        )

    def count_in(self, folder: str, prefix: str) -> int:
        """Count the entries in ``folder`` that start with ``prefix``, without fetching their names from the JVM."""
        fs, hadoop_path = self._resolve(folder)
        return (
            len(fs.listStatus(hadoop_path, self._name_filter(f"{prefix}*")))
            if fs.exists(hadoop_path)
            else 0
        )

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if ``target`` already exists."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def make_scratch_folder(self, parent: str) -> str:
        """Create a uniquely named folder in ``parent``. Only the new folder is deleted on application exit."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _SCRATCH_FOLDERS.add(folder)
        return folder

    def remove_scratch_folder(self, folder: str) -> None:
        """Delete a folder created by :meth:`make_scratch_folder`. Raise ``ValueError`` for any other path."""
        if folder not in _SCRATCH_FOLDERS:
            raise ValueError(f"{folder} is not a scratch folder of this application.")
        _SCRATCH_FOLDERS.remove(folder)
        fs, hadoop_path = self._resolve(folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def write_note(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_note(self, path: str) -> Any:
        """Read a JSON file written by :meth:`write_note`. Return ``None`` if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class CommitLog:
    """A durable log of completed work, stored in a folder as one small JSON file per entry."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystemClient(spark)
        self._folder = folder

    def _path(self, name: str) -> str:
        return f"{self._folder}/entry-{quote(name, safe='')}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def __getitem__(self, name: str) -> Any:
        return self._files.read_note(self._path(name))

    def __len__(self) -> int:
        return self._files.count_in(self._folder, "entry-")

    def record(self, name: str, metadata: Any = None) -> None:
        """Add an entry. Raise ``FileExistsError`` if ``name`` is already recorded."""
        self._files.write_note(self._path(name), metadata)

    def append(self, metadata: Any) -> None:
        """Add an entry with the next sequence number as its name."""
        self.record(str(len(self) + 1), metadata)

    def latest(self) -> Any:
        """Return the metadata of the last appended entry, or ``None`` if there is none."""
        return self[str(len(self))]
