"""Tests for idempotency and failure recovery across the three refresh stages."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tests.builders import (
    Outage,
    at,
    count_rows,
    day,
    fail,
    get_parquet_mtimes,
    lake_rows,
    listed,
    serialize_hashtags,
    write_export,
)
from tweetlens.plans import dashboard, refresh
from tweetlens.plans.ingest import ingest, load
from tweetlens.plans.maintenance import describe_lake, expire_old_days
from tweetlens.schema import LAKE_SCHEMA
from tweetlens.sources.lake import read_lake, write_lake
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.session import settings

POSITIVE_TWEET = {
    "username": "ann",
    "text": "love",
    "hashtags": serialize_hashtags("Café"),
    "language": "en",
    "tweetcreatedts": at(),
}
RECORDS = [
    POSITIVE_TWEET,
    POSITIVE_TWEET,
    {"tweetcreatedts": at(days=1, hours=23)},
    {"text": "undated"},
]

EXPECTED_INSIGHTS = {
    (dashboard.OVERALL_SENTIMENT, None, "POSITIVE", None, 2): 1,
    (dashboard.OVERALL_SENTIMENT, None, "NEUTRAL", None, 1): 1,
    (dashboard.DAILY_SENTIMENT, day(0), "POSITIVE", None, 2): 1,
    (dashboard.DAILY_SENTIMENT, day(1), "NEUTRAL", None, 1): 1,
    (dashboard.DAILY_VOLUME, day(0), None, None, 2): 1,
    (dashboard.DAILY_VOLUME, day(1), None, None, 1): 1,
    (dashboard.TOP_HASHTAGS, None, None, "cafe", 2): 1,
}


@pytest.fixture
def source(tmp_path):
    write_export(tmp_path / "exports" / "first.csv", RECORDS)
    return str(tmp_path / "exports")


def test_ingest_overwrites_lake_and_derives_dates_in_given_timezone(
    spark, lookups, source, tmp_path
):
    lake_path = str(tmp_path / "lake")
    write_lake(lake_rows(spark, [{"text": "stale"}]), lake_path)
    ingest(spark, source, lake_path, lookups, zone="Asia/Kolkata")
    assert read_lake(spark, lake_path).schema == LAKE_SCHEMA
    row_counts = count_rows(read_lake(spark, lake_path), "text", "sentiment", "date")
    assert row_counts == {
        ("love", "POSITIVE", day(0)): 2,
        ("None", "NEUTRAL", day(2)): 1,
    }


def test_ingest_does_not_overwrite_non_lake_directory(spark, lookups, source, tmp_path):
    with pytest.raises(ValueError, match="no lake"):
        ingest(spark, source, str(tmp_path), lookups)
    assert (tmp_path / "exports" / "first.csv").exists()


def test_ingest_distributes_identical_records_evenly(spark, lookups, tmp_path):
    write_export(tmp_path / "only.csv", [POSITIVE_TWEET] * 2400)
    ingest(spark, str(tmp_path / "only.csv"), str(tmp_path / "lake"), lookups)
    assert listed(describe_lake(spark, str(tmp_path / "lake"))) == [
        (2400, 1, 24, 100, 100)
    ]


@pytest.mark.parametrize(
    "largest", [100, 4000], ids=["modest exports", "one huge export"]
)
def test_skewed_exports_produce_24_balanced_files_without_limiting_parallelism(
    spark, lookups, tmp_path, largest
):
    def label_with_partition_id(raw_df, _):
        return raw_df.withColumn("sentiment", spark_partition_id())

    sizes = [largest] + list(range(40, 100)) * 4
    lake_path = str(tmp_path / "lake")
    for i, size in enumerate(sizes):
        write_export(tmp_path / "exports" / f"{i}.csv", [POSITIVE_TWEET] * size)
    ingest(
        spark,
        str(tmp_path / "exports"),
        lake_path,
        lookups,
        task_bytes=50_000,
        labeller=label_with_partition_id,
    )
    layout = describe_lake(spark, lake_path).first()
    avg_rows_per_file = sum(sizes) / 24
    assert (layout.row_count, layout.files) == (sum(sizes), 24)
    assert (
        0.95 * avg_rows_per_file
        < layout.smallest
        <= layout.largest
        < 1.05 * avg_rows_per_file
    )
    rows_per_task = count_rows(read_lake(spark, lake_path), "sentiment")
    assert len(rows_per_task) > 24 and max(rows_per_task.values()) < 1000


def test_failed_ingest_or_load_preserves_existing_rows(
    spark, lookups, dataset, source, tmp_path
):
    def inject_failure(df, _=None):
        return df.withColumn(
            "sentiment",
            when(col("text") == "love", raise_error("broken")).otherwise(""),
        )

    lake_path = str(tmp_path / "lake")
    refresh.full_refresh(source, str(tmp_path), dataset, lookups)
    counts_before = count_rows(read_lake(spark, lake_path))
    with pytest.raises(Exception, match="broken"):
        ingest(spark, source, lake_path, lookups, labeller=inject_failure)
    with pytest.raises(Exception, match="broken"):
        dataset.replace(
            TWEETS_TABLE, inject_failure(read_lake(spark, lake_path)), "date"
        )
    assert (
        count_rows(spark.read.parquet(lake_path))
        == count_rows(dataset.read(TWEETS_TABLE))
        == counts_before
    )


def test_load_preserves_values_and_drops_partitions_missing_from_lake(
    spark, dataset, tmp_path
):
    lake_df = lake_rows(
        spark,
        [
            {"location": ""},
            {"location": ""},
            {"followers": -1, "language": None, "date": day(1)},
        ],
    )
    write_lake(lake_df, str(tmp_path / "lake"))
    dataset.replace_by_day(TWEETS_TABLE, lake_rows(spark, [{"date": day(9)}]))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        load(str(tmp_path / "lake"), dataset)
    assert count_rows(dataset.read(TWEETS_TABLE)) == count_rows(lake_df)


def test_table_missing_from_catalog_is_recovered_and_replaced(spark, dataset, tmp_path):
    dataset.replace_by_day(
        TWEETS_TABLE, lake_rows(spark, [{"date": day(1)}, {"date": day(2)}])
    )
    reopened_dataset = Dataset(
        spark, f"{dataset.name}_later", str(tmp_path / "warehouse")
    )
    assert reopened_dataset.days(TWEETS_TABLE) == [day(1), day(2)]
    reopened_dataset.replace_by_day(TWEETS_TABLE, lake_rows(spark, [{"date": day(3)}]))
    assert listed(reopened_dataset.read(TWEETS_TABLE), "date") == [(day(3),)]


def test_full_refresh_is_idempotent(lookups, dataset, source, tmp_path):
    for _ in range(2):
        refresh.full_refresh(source, str(tmp_path), dataset, lookups)
        assert count_rows(dashboard.read_insights(dataset)) == EXPECTED_INSIGHTS
    assert dataset.read(dashboard.TOP_HASHTAGS).columns == ["hashtags", "count"]


def test_interrupted_refresh_resumes_after_ingest_and_reconciles(
    spark, lookups, dataset, source, tmp_path
):
    root = str(tmp_path)
    with patch.object(refresh, "load", fail), pytest.raises(Outage):
        refresh.full_refresh(source, root, dataset, lookups, "nightly")
    assert not dataset.has(dashboard.DAILY_VOLUME)
    mtimes_before = get_parquet_mtimes(tmp_path / "lake")

    refresh.full_refresh(source, root, dataset, lookups, "nightly")
    assert get_parquet_mtimes(tmp_path / "lake") == mtimes_before
    assert count_rows(dashboard.read_insights(dataset)) == EXPECTED_INSIGHTS
    attempts = dict(
        listed(refresh.reconcile(root, dataset, "nightly"), "dataset", "attempt")
    )
    assert attempts == {
        "lake": 1,
        **dict.fromkeys([TWEETS_TABLE, *dashboard.INSIGHT_TABLES], 2),
    }

    assert expire_old_days(dataset, keep_days=1) == [day(0)]
    with pytest.raises(refresh.ReconciliationError):
        refresh.reconcile(root, dataset, "nightly")
