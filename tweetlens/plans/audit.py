"""Audit delivered exports for records that ingest would silently corrupt, drop or double-count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tweetlens.functions.expressions import digest
from tweetlens.schema import RAW_SCHEMA
from tweetlens.sources.exports import (
    ARCHIVE_SCAN_CONF,
    parse_file_id,
    read_exports_for_audit,
)
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize
from tweetlens.support.session import settings


def audit_exports(spark: SparkSession, source: str, quarantine_path: str) -> DataFrame:
    """Write malformed and undated records to the new directory ``quarantine_path`` and return per-file counts.

    A record is malformed if it has the wrong number of fields or an unparseable number or timestamp. Ingest loads it
    with nulls unless it is also undated. Files with no records are omitted from the result.
    """
    is_malformed = col("malformed")
    is_undated = col("undated")
    records = read_exports_for_audit(spark, source).withColumns(
        {
            "malformed": col("raw_record").isNotNull(),
            "undated": col("tweetcreatedts").isNull(),
        }
    )
    # Aggregate each file's valid records into one row, so files are parsed once and little data is materialized.
    invalid_record = when(
        is_malformed | is_undated, struct("raw_record", *RAW_SCHEMA.names)
    ).alias("record")
    record_counts = materialize(
        records.groupBy("path", "malformed", "undated", invalid_record).count()
    )
    record_counts = record_counts.withColumn("file_id", parse_file_id(col("path")))

    reason = concat_ws(
        ", ", when(is_malformed, "malformed"), when(is_undated, "undated")
    ).alias("reason")
    invalid_df = record_counts.filter(is_malformed | is_undated).withColumn(
        "copy", explode(sequence(lit(1), "count"))
    )
    invalid_df.select("file_id", "path", reason, "record.*").write.parquet(
        quarantine_path
    )

    def count_where(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0)).alias(name)

    return record_counts.groupBy("file_id", "path").agg(
        F.sum("count").alias("records"),
        count_where("malformed", is_malformed),
        count_where("undated", is_undated),
        count_where("quarantined", is_malformed | is_undated),
        count_where("loadable", ~is_undated),
    )


def find_duplicate_exports(archive: DataFrame) -> DataFrame:
    """Return exports that are byte-identical to an earlier one (``original_id``). Ingest does not deduplicate them."""
    with settings(archive.sparkSession, ARCHIVE_SCAN_CONF):
        deliveries = materialize(
            archive.select(
                "file_id", "delivered_at", digest(col("content")).alias("digest")
            )
        )
    original_id = min_by("file_id", struct("delivered_at", "file_id")).alias(
        "original_id"
    )
    originals = (
        deliveries.groupBy("digest")
        .agg(original_id, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_aggregate(deliveries, originals, ["digest"]).filter(
        col("file_id") != col("original_id")
    )
    return duplicates.select("file_id", "delivered_at", "original_id")
