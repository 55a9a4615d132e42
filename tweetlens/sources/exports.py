"""Read and extract CSV exports: files with a header and the 18 raw fields, mapped by position.

Malformed records are kept: invalid or missing fields become null and extra fields are dropped. Quoted fields may
span lines, so each file is parsed by a single task.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import cache

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    greatest,
    regexp_extract,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from tweetlens.schema import RAW_SCHEMA
from tweetlens.sources.fields import raw_schema_with_strings, safe_cast
from tweetlens.support.filesystem import FILE_STREAM_OPTIONS, FileSystemClient
from tweetlens.support.session import settings

# The dialect of the exports: quotes are escaped by doubling, and a backslash is an ordinary character.
CSV_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}

_READ_OPTIONS = {**CSV_OPTIONS, "recursiveFileLookup": True}
_STRING_SCHEMA = raw_schema_with_strings(DataType)

# In a table of archived exports each row is a whole file, so the default batch of 4,096 rows would not fit in memory.
ARCHIVE_SCAN_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "16"}


@cache
def _cast_columns() -> list[Column]:
    return [
        safe_cast(col(field.name), field.dataType).alias(field.name)
        for field in RAW_SCHEMA
    ]


def read_exports(spark: SparkSession, source_path: str) -> DataFrame:
    """Read all export files in a directory or matching a glob pattern. Compressed files are decompressed on read."""
    return (
        spark.read.schema(_STRING_SCHEMA)
        .options(**_READ_OPTIONS)
        .csv(source_path)
        .select(_cast_columns())
    )


def get_exports_size(spark: SparkSession, source_path: str, larger_than: int) -> int:
    """Return the total size of the export files that exceed ``larger_than`` bytes, without opening any file."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source_path)
    )
    return (
        files_df.filter(col("length") > larger_than).agg(F.sum("length")).first()[0]
        or 0
    )


def stream_exports(
    spark: SparkSession, input_dir: str, **options: int | str
) -> DataFrame:
    """Stream records from files as they arrive in ``input_dir``. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.schema(_STRING_SCHEMA).options(
        **CSV_OPTIONS, **FILE_STREAM_OPTIONS, **options
    )
    return reader.csv(input_dir).select(_cast_columns())


def read_exports_for_audit(spark: SparkSession, source_path: str) -> DataFrame:
    """Read like :func:`read_exports`, adding the source file ``path`` and, for malformed records, ``raw_record``.

    A record with the wrong number of fields is returned verbatim. One with an invalid field is re-serialized as CSV.
    """
    schema = StructType(list(_STRING_SCHEMA)).add("raw_record", StringType())
    df = (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, columnNameOfCorruptRecord="raw_record")
        .csv(source_path)
    )
    cast_failed = (
        col(name).isNotNull() & value.isNull()
        for name, value in zip(RAW_SCHEMA.names, _cast_columns())
    )
    dialect = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    raw_record = coalesce(
        "raw_record",
        when(greatest(*cast_failed), to_csv(struct(*RAW_SCHEMA.names), dialect)),
    )
    return df.select(
        *_cast_columns(),
        raw_record.alias("raw_record"),
        col("_metadata.file_path").alias("path"),
    )


def extract_exports(
    archive_df: DataFrame, output_dir: str, subdir: Column | None = None
) -> None:
    """Write the ``content`` of each archived export, byte for byte, to ``output_dir/[subdir/]export_<file_id>.csv``.

    Spark's own writers choose their file names and add line feeds, so the tasks write through Arrow, which supports
    mounted filesystems, HDFS and the common object stores. Each file is published atomically, so a stream can safely
    watch the directory and a failed task can be retried.
    """
    fs = FileSystemClient(archive_df.sparkSession)
    fs.make_folder(output_dir)
    output_uri = fs.uri(output_dir).replace("s3a://", "s3://", 1)

    def write_partition(rows: Iterator[Row]) -> None:
        arrow_fs, root = FileSystem.from_uri(output_uri)
        for name, content in rows:
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            final_path = f"{root}/{name}"
            with arrow_fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            arrow_fs.create_dir(posixpath.dirname(final_path))
            arrow_fs.move(temp_path, final_path)

    file_name = format_string("export_%d.csv", "file_id")
    relative_path = file_name if subdir is None else concat_ws("/", subdir, file_name)
    with settings(archive_df.sparkSession, ARCHIVE_SCAN_CONF):
        archive_df.select(
            relative_path.alias("name"), col("content").cast("binary")
        ).foreachPartition(write_partition)


def parse_file_id(path: Column) -> Column:
    """Parse the file ID from a ``path`` written by :func:`extract_exports`; null for any other file."""
    return regexp_extract(path, r"/export_(-?\d+)\.csv\z", 1).try_cast("long")
