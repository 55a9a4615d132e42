"""Tests for the query plan properties required to run at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import count_rows, day, lake_rows, listed, get_physical_plan
from tweetlens.operators import insights
from tweetlens.operators.hashtag_stats import daily_top_hashtags
from tweetlens.operators.prepare import enrich
from tweetlens.queries.rows import rebalance
from tweetlens.sources.tables import read_table
from tweetlens.sources.warehouse import TWEETS_TABLE
from tweetlens.support.distribution import join_aggregate, repartition_small_scan
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.scratch import materialize, release, get_shared_folder
from tweetlens.support.session import settings


def test_enrich_uses_no_shuffle_join_or_python_udf(spark, lookups, data_dir):
    plan = get_physical_plan(enrich(read_table(spark, data_dir, "tweets"), lookups))
    assert not re.search("Exchange|Join |Python|Arrow", plan)
    assert "PushedFilters: [IsNotNull(tweetcreatedts)]" in plan
    assert "username" not in plan


def test_sentiment_filter_does_not_recompute_scores(spark, lookups, data_dir):
    labelled_df = enrich(read_table(spark, data_dir, "tweets"), lookups)
    assert (
        get_physical_plan(labelled_df.filter(col("sentiment") == "POSITIVE")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_dashboard_batch_is_scanned_and_shuffled_once(spark, lookups, data_dir):
    labelled_df = enrich(read_table(spark, data_dir, "tweets"), lookups)
    plan = get_physical_plan(insights.day_and_hashtag_counts(labelled_df, lookups))
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_rebalance_distributes_rows_evenly(spark, data_dir):
    sizes = count_rows(
        rebalance(spark, data_dir, files=7).select(spark_partition_id())
    ).values()
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_top_hashtags_prunes_columns_and_shuffles_partial_counts_once(
    spark, lookups, data_dir
):
    plan = get_physical_plan(
        insights.top_hashtags(
            insights.hashtag_counts(read_table(spark, data_dir, "tweet_lake"), lookups)
        )
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "partial_count" in plan
        and plan.count("Exchange") == 1
    )
    assert "EqualTo(language,en)" in plan
    assert "ReadSchema: struct<hashtags:string,language:string>" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, lookups, data_dir):
    plan = get_physical_plan(
        daily_top_hashtags(read_table(spark, data_dir, "tweet_lake"), lookups)
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_date_range_read_prunes_partitions(spark, dataset, tmp_path):
    dataset.replace_by_day(
        TWEETS_TABLE, lake_rows(spark, [{"date": day(offset)} for offset in range(3)])
    )
    (out_of_range_file,) = tmp_path.rglob(f"date={day(0)}/*.parquet")
    # Corrupt the file so the scan fails if its partition is not pruned.
    out_of_range_file.write_text("no longer Parquet")
    assert sorted(
        listed(dataset.read_days(TWEETS_TABLE, day(1), day(2), "en"), "date")
    ) == [(day(1),), (day(2),)]


def test_only_scans_with_too_few_splits_are_repartitioned(spark, data_dir, tmp_path):
    single_file_df = read_table(spark, data_dir, "tweets")
    single_file_df.repartition(8).write.parquet(str(tmp_path / "many"))
    assert "Exchange" in get_physical_plan(repartition_small_scan(single_file_df))
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.read.parquet(str(tmp_path / "many")))
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    skewed_df = spark.range(90_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"), "id"
    )
    with settings(spark, skew_join_conf):
        joined_df = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_materialize_truncates_lineage_using_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert "Range" not in get_physical_plan(materialized_df)
    assert all(
        Path(get_shared_folder(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_only_scratch_folders_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    paths = materialized_df.inputFiles()
    release(materialized_df)
    assert not any(map(FileSystemClient(spark).exists, paths))
    with pytest.raises(ValueError, match="not a scratch folder"):
        FileSystemClient(spark).remove_scratch_folder(str(tmp_path))
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
