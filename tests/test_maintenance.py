"""Compaction, relabelling and retention cause no unintended data loss."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    Outage,
    count_rows,
    day,
    fail,
    get_parquet_mtimes,
    lake_rows,
    listed,
    make_lookups,
)
from tweetlens.plans import maintenance
from tweetlens.sources.lake import Lake, read_lake, write_lake
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.support.filesystem import FileSystemClient, CommitLog


@pytest.fixture
def lake(spark, tmp_path):
    df = lake_rows(
        spark,
        [{"text": "viral"}] * 390 + [{"date": day(offset)} for offset in range(10)],
    )
    write_lake(df.repartition("date"), str(tmp_path / "lake"))
    return str(tmp_path / "lake")


def test_compaction_aborts_when_rewrite_loses_rows(spark, lake):
    mtimes_before = get_parquet_mtimes(Path(lake))
    with patch.object(
        maintenance, "rebalance", lambda df, _: df.limit(1)
    ), pytest.raises(RuntimeError):
        maintenance.compact_lake(spark, lake)
    assert get_parquet_mtimes(Path(lake)) == mtimes_before


def test_compaction_recovers_from_failure_between_renames(spark, lake):
    counts_before = count_rows(read_lake(spark, lake))
    original_move = FileSystemClient.move

    def fail_on_move_to_lake(fs, source, target):
        return fail() if target == lake else original_move(fs, source, target)

    with patch.object(FileSystemClient, "move", fail_on_move_to_lake), pytest.raises(
        Outage
    ):
        maintenance.compact_lake(spark, lake, files=4)
    assert count_rows(read_lake(spark, lake)) == counts_before
    assert maintenance.compact_lake(spark, lake, files=4) == 3
    assert (
        count_rows(spark.read.parquet(lake))
        == count_rows(Lake(spark, lake).read(1))
        == counts_before
    )
    layout = maintenance.describe_lake(spark, lake).first()
    assert layout.files == 4 and layout.largest - layout.smallest <= 4


@pytest.mark.parametrize("options, files", [({}, 24), ({"files": 40}, 40)])
def test_compaction_balances_skewed_file_sizes(spark, tmp_path, options, files):
    lake_path = str(tmp_path / "lake")
    for start, num_partitions in (0, 1), (60_000, 120):
        df = spark.range(
            start, start + 60_000, numPartitions=num_partitions
        ).selectExpr("sha2(string(id), 256) AS text")
        df.write.mode("append").parquet(lake_path)
    maintenance.compact_lake(spark, lake_path, **options)
    layout = maintenance.describe_lake(spark, lake_path).first()
    assert layout.row_count == layout.distinct_rows == 120_000
    assert layout.files == files and layout.largest - layout.smallest <= 10
    assert Lake(spark, lake_path).read(0).count() == 120_000


def test_lake_restores_previous_version(spark, lake):
    versioned_lake = Lake(spark, lake)
    counts_before = count_rows(read_lake(spark, lake))
    versioned_lake.replace(lake_rows(spark, [{"text": "mistake"}]))
    assert versioned_lake.restore(1) == 3
    assert (
        count_rows(versioned_lake.read())
        == count_rows(versioned_lake.read(1))
        == counts_before
    )
    assert listed(versioned_lake.read(2), "text") == [("mistake",)]
    assert [entry["reason"] for entry in versioned_lake.history()] == [
        "written",
        "written",
        "restored version 1",
    ]
    with pytest.raises(ValueError, match="no version 9"):
        versioned_lake.restore(9)


def test_relabel_changes_only_labels_and_recovers_from_failure(
    spark, dataset, tmp_path
):
    original_df = lake_rows(
        spark,
        [{"text": "lit", "followers": 7}] * 2 + [{"text": "plain", "date": day(1)}],
    )
    dataset.replace_by_day(TWEETS_TABLE, original_df)
    revised_lookups = make_lookups(spark, lit=3.0)
    with patch.object(CommitLog, "record", fail), pytest.raises(Outage):
        maintenance.relabel(dataset, revised_lookups)
    assert count_rows(dataset.read(TWEETS_TABLE)) == count_rows(original_df)

    changes_df = maintenance.relabel(dataset, revised_lookups)
    assert sorted(listed(changes_df)) == [
        (day(0), "NEUTRAL", "POSITIVE", 2),
        (day(1), "NEUTRAL", "NEUTRAL", 1),
    ]
    stored_df = dataset.read(TWEETS_TABLE)
    assert stored_df.columns == original_df.columns
    assert count_rows(stored_df.drop("sentiment")) == count_rows(
        original_df.drop("sentiment")
    )
    assert dict(listed(stored_df, "text", "sentiment")) == {
        "lit": "POSITIVE",
        "plain": "NEUTRAL",
    }
    assert len(get_parquet_mtimes(tmp_path)) == 2
    expected = count_rows(original_df, "text", "sentiment")
    assert (
        count_rows(
            spark.read.parquet(dataset.folder(TWEETS_TABLE)), "text", "old_sentiment"
        )
        == expected
    )


def test_maintenance_handles_table_missing_from_catalog(spark, dataset, tmp_path):
    def reopen_dataset(run_id):
        return Dataset(spark, f"{dataset.name}_{run_id}", str(tmp_path / "warehouse"))

    dataset.replace_by_day(
        TWEETS_TABLE,
        lake_rows(spark, [{"text": "lit", "date": day(offset)} for offset in (0, 90)]),
    )
    assert maintenance.expire_old_days(reopen_dataset(2)) == [day(0)]
    expected = [(day(90), "NEUTRAL", "POSITIVE", 1)]
    assert (
        listed(maintenance.relabel(reopen_dataset(3), make_lookups(spark, lit=3.0)))
        == expected
    )
    assert reopen_dataset(4).reopen() == [TWEETS_TABLE]
    assert listed(
        spark.table(reopen_dataset(4).qualified(TWEETS_TABLE)), "sentiment", "date"
    ) == [("POSITIVE", day(90))]
    assert len(get_parquet_mtimes(tmp_path)) == 1


def test_retention_deletes_only_expired_partitions(spark, dataset, tmp_path):
    dataset.replace_by_day(
        TWEETS_TABLE, lake_rows(spark, [{"date": day(offset)} for offset in (0, 1, 90)])
    )
    retained_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(tmp_path).items()
        if f"date={day(0)}" not in path.parts
    }
    assert maintenance.expire_old_days(dataset) == [day(0)]
    assert maintenance.expire_old_days(dataset) == []
    assert get_parquet_mtimes(tmp_path) == retained_mtimes
    assert sorted(listed(dataset.read(TWEETS_TABLE), "date")) == [(day(1),), (day(90),)]


def test_retention_rejects_external_table(spark, dataset, tmp_path):
    df = lake_rows(spark, [{"date": day(0)}, {"date": day(200)}])
    df.write.saveAsTable(
        dataset.qualified(TWEETS_TABLE),
        partitionBy="date",
        path=str(tmp_path / "elsewhere"),
    )
    with pytest.raises(ValueError, match="not a managed table"):
        maintenance.expire_old_days(dataset)
    assert dataset.read(TWEETS_TABLE).count() == 2
