"""End-to-end CLI tests, from a lexicon file and CSV exports to the dashboard tables."""

import pytest

from tests.builders import (
    at,
    count_rows,
    day,
    lake_rows,
    listed,
    serialize_hashtags,
    write_export,
)
from tweetlens.cli import STREAM_JOBS, main
from tweetlens.plans.dashboard import DAILY_SENTIMENT
from tweetlens.sources.warehouse import TWEETS_TABLE

MILDLY_POSITIVE_TWEET = {"text": "nice" + " word" * 17, "tweetcreatedts": at(hours=23)}


@pytest.fixture
def run(dataset, tmp_path):
    """Create lookups and an export, then return a CLI runner that expands ``{0}`` to ``tmp_path`` and ``{1}`` to the dataset name."""

    def run_command(command):
        main([arg.format(tmp_path, dataset.name) for arg in command.split()])

    (tmp_path / "lexicon.txt").write_text("nice\t2.0\t0.4\n")
    write_export(tmp_path / "exports" / "1.csv", [MILDLY_POSITIVE_TWEET])
    run_command("lookups {0}/lexicon.txt --lookups {0}/lookups")
    return run_command


def test_refresh_forwards_options(run, dataset, capsys):
    run(
        "refresh {0}/exports {0} {1} --lookups {0}/lookups --rule compound --zone Europe/Berlin --files 2"
    )
    assert listed(dataset.read(DAILY_SENTIMENT)) == [(day(1), "POSITIVE", 1)]
    assert TWEETS_TABLE in capsys.readouterr().out


def test_pipeline_and_maintenance_commands_run_individually(
    spark, run, dataset, tmp_path
):
    run("audit {0}/exports {0}/quarantine --output {0}/audit")
    assert listed(spark.read.parquet(str(tmp_path / "audit")), "loadable") == [(1,)]
    run("ingest {0}/exports {0}/lake --lookups {0}/lookups --rule compound")
    run("compact {0}/lake --files 1")
    run("restore {0}/lake 1")
    run("versions {0}/lake")
    run("index {0}/lake {0}/index")
    run("search {0}/index nice --output {0}/found")
    assert listed(spark.read.parquet(str(tmp_path / "found")), "positive") == [(1,)]
    run("load {0}/lake {1}")
    write_export(
        tmp_path / "later" / "2.csv",
        [
            MILDLY_POSITIVE_TWEET | {"tweetcreatedts": at(days=days)}
            for days in (-30, 5)
        ],
    )
    run("append {0}/later {0}/state {1} --lookups {0}/lookups")
    run("expire {1} --keep-days 7")
    run("relabel {1} --lookups {0}/lookups")
    run("insights {1} --lookups {0}/lookups")
    assert sorted(listed(dataset.read(DAILY_SENTIMENT))) == [
        (day(0), "NEGATIVE", 1),
        (day(5), "NEGATIVE", 1),
    ]


def test_future_dated_row_does_not_expire_recent_partitions(spark, dataset):
    dataset.replace_by_day(
        TWEETS_TABLE,
        lake_rows(spark, [{"date": day(offset)} for offset in (-90, 0, 10**6)]),
    )
    main(["expire", dataset.name])
    assert dataset.days(TWEETS_TABLE) == [day(0), day(10**6)]


def test_lexicon_revision_and_batch_ids(spark, run, dataset, tmp_path):
    (tmp_path / "revision.txt").write_text("grim\t-3\n")
    write_export(
        tmp_path / "exports" / "2.csv",
        [
            MILDLY_POSITIVE_TWEET | {"text": text, "tweetid": 1}
            for text in ("grim", "nice")
        ],
    )
    run("lookups {0}/revision.txt --base {0}/lookups --lookups {0}/revised")
    run("ingest {0}/exports {0}/lake --lookups {0}/revised")
    for batch_id in "122":
        run("merge {0}/lake/* {0}/totals {1} --lookups {0}/revised --batch " + batch_id)
    assert sorted(listed(dataset.read(DAILY_SENTIMENT))) == [
        (day(0), "NEGATIVE", 4),
        (day(0), "POSITIVE", 2),
    ]
    run("upsert {0}/exports {0}/latest --batch 1 --output {0}/result")
    assert listed(spark.read.parquet(str(tmp_path / "result")), "text") == [("nice",)]
    run("erase {0}/result {0}/latest --batch 1")
    run("upsert {0}/exports {0}/latest --batch 2 --output {0}/erased")
    assert spark.read.parquet(str(tmp_path / "erased")).isEmpty()


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_streaming_job_runs_on_exports(spark, run, tmp_path, job):
    post = {
        "userid": 1,
        "tweetid": 1,
        "hashtags": serialize_hashtags("a"),
        "language": "en",
    }
    write_export(tmp_path / "exports" / "2.csv", [MILDLY_POSITIVE_TWEET | post])
    run(
        "watch "
        + job
        + " {0}/exports {0}/state --lookups {0}/lookups --output {0}/result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == (
        4 if job == "hashtag-windows" else 1
    )


def test_trained_model_overrides_rule_based_labels(spark, run, tmp_path):
    write_export(
        tmp_path / "exports" / "2.csv",
        [MILDLY_POSITIVE_TWEET | {"tweetid": tweet_id} for tweet_id in range(30)],
    )
    spark.range(30).selectExpr("id AS tweetid", "'POSITIVE' AS label").write.parquet(
        str(tmp_path / "labels")
    )
    run("train {0}/exports {0}/labels {0}/model --lookups {0}/lookups")
    run("ingest {0}/exports {0}/lake --lookups {0}/lookups --model {0}/model")
    assert count_rows(spark.read.parquet(str(tmp_path / "lake")), "sentiment") == {
        ("POSITIVE",): 31
    }


def test_runs_predefined_query(spark, data_dir, capsys):
    main(["query", "sentiment_counts", data_dir])
    assert "NEUTRAL" in capsys.readouterr().out
