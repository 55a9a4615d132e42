"""Run jobs and built-in queries from a shell or a scheduler."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tweetlens.functions.dates import UTC
from tweetlens.functions.sentiment import compound_label, threshold_label
from tweetlens.learning.classifier import SentimentModel, train
from tweetlens.operators.evaluation import labelled_examples, precision_and_recall
from tweetlens.operators.lookup import Lookup
from tweetlens.operators.scoring import classify
from tweetlens.plans import dashboard, maintenance
from tweetlens.plans.audit import audit_exports
from tweetlens.plans.incremental import LatestTweets, append_new_exports
from tweetlens.plans.ingest import ingest, load
from tweetlens.plans.lexicon import validate_lexicon_lines, merge_lexicons
from tweetlens.plans.refresh import full_refresh, reconcile
from tweetlens.plans.word_index import WordIndex
from tweetlens.queries import all_queries
from tweetlens.sources.exports import read_exports, stream_exports
from tweetlens.sources.lake import DEFAULT_NUM_FILES, Lake, read_lake
from tweetlens.sources.lexicon_files import read_lexicon_lines
from tweetlens.sources.standard_lookups import build_standard_lookups
from tweetlens.sources.tables import read_lookups, write_lookups
from tweetlens.sources.warehouse import TWEETS_TABLE, Dataset
from tweetlens.streaming.counts import (
    DailySentiment,
    DailyVolume,
    HashtagWindows,
    HourlyCounts,
    TopHashtags,
)
from tweetlens.streaming.dedupe import PostDeduplicator
from tweetlens.streaming.sessions import AuthorSessions
from tweetlens.support.session import build_session

LABEL_RULES = {"threshold": threshold_label, "compound": compound_label}

STREAM_JOBS = {
    "daily-volume": lambda spark, state_dir, _: DailyVolume(spark, state_dir),
    "hourly-volume": lambda spark, state_dir, _: HourlyCounts(spark, state_dir),
    "first-arrivals": lambda spark, state_dir, _: PostDeduplicator(spark, state_dir),
    "sessions": lambda spark, state_dir, _: AuthorSessions(spark, state_dir),
    "daily-sentiment": DailySentiment,
    "top-hashtags": TopHashtags,
    "hashtag-windows": HashtagWindows,
}


def _get_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    return Dataset(spark, args.dataset, args.location)


def _labelling_options(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """Return the time zone and labeller used to derive each new row's date and sentiment."""
    if args.model:
        model = SentimentModel.load(spark, args.model)
        return {"zone": args.zone, "labeller": lambda raw_df, _: model.classify(raw_df)}
    return {
        "zone": args.zone,
        "labeller": partial(classify, rule=LABEL_RULES[args.rule]),
    }


def _lookups(spark: SparkSession, args: Namespace) -> None:
    """Build the lookup tables from a tab-separated lexicon file, or merge it into existing ones."""
    lexicon_df = validate_lexicon_lines(
        read_lexicon_lines(spark, args.lexicon), f"{args.lookups}/rejected_lines"
    )
    if args.base:
        base = read_lookups(spark, args.base)
        lookups = replace(
            base,
            lexicon=Lookup(
                merge_lexicons(base.lexicon.table, lexicon_df), "token", "valence"
            ),
        )
    else:
        lookups = build_standard_lookups(lexicon_df)
    write_lookups(lookups, args.lookups)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the lake with cleaned, labelled and dated records from CSV exports."""
    lookups = read_lookups(spark, args.lookups)
    ingest(
        spark,
        args.source,
        args.lake,
        lookups,
        files=args.files,
        **_labelling_options(spark, args),
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the warehouse table with the lake data, partitioned by date."""
    load(args.lake, _get_dataset(spark, args), args.table)


def _insights(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four dashboard tables with counts aggregated from the warehouse table."""
    dashboard.publish_insights(
        _get_dataset(spark, args), read_lookups(spark, args.lookups), args.table
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ingest, load and insights in order, then reconcile their outputs."""
    dataset = _get_dataset(spark, args)
    lookups = read_lookups(spark, args.lookups)
    run = full_refresh(
        args.source,
        args.root,
        dataset,
        lookups,
        args.run,
        files=args.files,
        **_labelling_options(spark, args),
    )
    return reconcile(args.root, dataset, run)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append exports that have not been loaded yet to the warehouse table."""
    dataset = _get_dataset(spark, args)
    lookups = read_lookups(spark, args.lookups)
    append_new_exports(
        args.source,
        args.state,
        dataset,
        lookups,
        args.table,
        **_labelling_options(spark, args),
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of lake rows into the dashboard tables. The first batch is the historical load."""
    batch_df = read_lake(spark, args.lake)
    lookups = read_lookups(spark, args.lookups)
    dashboard.merge_into_insights(
        _get_dataset(spark, args), args.state, str(args.batch), batch_df, lookups
    )


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a batch of exports into a table holding the latest fetch of each tweet."""
    latest_tweets = LatestTweets(spark, args.state)
    latest_tweets.upsert(args.batch, read_exports(spark, args.source))
    return latest_tweets.read()


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently remove tweets deleted by their authors from the latest-tweets table."""
    LatestTweets(spark, args.state).erase(args.batch, spark.read.parquet(args.notices))


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count and quarantine the records that ingest would corrupt or drop."""
    return audit_exports(spark, args.source, args.quarantine)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the lake into evenly sized files."""
    print(f"Published version {maintenance.compact_lake(spark, args.lake, args.files)}")


def _versions(spark: SparkSession, args: Namespace) -> None:
    """List the retained versions of the lake."""
    for version_info in Lake(spark, args.lake).history():
        print(*version_info.values(), sep="\t")


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the lake's rows from an earlier version."""
    print(
        f"Published version {Lake(spark, args.lake).restore(args.version, args.files)}"
    )


def _relabel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the warehouse table's sentiment labels and count the changes."""
    dataset = _get_dataset(spark, args)
    lookups = read_lookups(spark, args.lookups)
    return maintenance.relabel(dataset, lookups, args.table, LABEL_RULES[args.rule])


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Drop warehouse table partitions older than the retention period."""
    dataset = _get_dataset(spark, args)
    today = date.today()
    # Ignore future dates so that one misdated record cannot cause all other partitions to expire.
    latest_date = max(
        (day for day in dataset.days(args.table) if day <= today), default=today
    )
    print(
        f"Dropped {len(maintenance.expire_old_days(dataset, args.table, args.keep_days, latest_date))} days"
    )


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build an index of all words in the lake."""
    WordIndex(spark, args.index).build(read_lake(spark, args.lake))


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the tweets that match word and phrase searches, by day and label."""
    return WordIndex(spark, args.index).daily_sentiment(args.searches)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates its stored result as exports arrive in a directory."""
    job = STREAM_JOBS[args.job](spark, args.state, read_lookups(spark, args.lookups))
    job.start(stream_exports(spark, args.source), every=args.every).awaitTermination()
    return job.result()


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a model on human labels, and report its precision and recall on held-out tweets."""
    examples_df = labelled_examples(
        read_exports(spark, args.source), spark.read.parquet(args.labels)
    )
    return precision_and_recall(
        train(examples_df, read_lookups(spark, args.lookups), args.model), "predicted"
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query over a directory of input tables."""
    return all_queries()[args.name](spark, args.tables)


_LABELLING_ARGS = ("--lookups", "--zone", "--rule", "--model")
_TABLE_ARGS = ("dataset", "--location", "--table")

_COMMANDS = {
    "lookups": (_lookups, "lexicon", "--lookups", "--base"),
    "ingest": (_ingest, "source", "lake", "--files", *_LABELLING_ARGS),
    "load": (_load, "lake", *_TABLE_ARGS),
    "insights": (_insights, *_TABLE_ARGS, "--lookups"),
    "refresh": (
        _refresh,
        "source",
        "root",
        "dataset",
        "--location",
        "--run",
        "--files",
        *_LABELLING_ARGS,
        "--output",
    ),
    "append": (_append, "source", "state", *_TABLE_ARGS, *_LABELLING_ARGS),
    "merge": (_merge, "lake", "state", "dataset", "--location", "--batch", "--lookups"),
    "upsert": (_upsert, "source", "state", "--batch", "--output"),
    "erase": (_erase, "notices", "state", "--batch"),
    "audit": (_audit, "source", "quarantine", "--output"),
    "compact": (_compact, "lake", "--files"),
    "versions": (_versions, "lake"),
    "restore": (_restore, "lake", "version", "--files"),
    "relabel": (_relabel, *_TABLE_ARGS, "--lookups", "--rule", "--output"),
    "expire": (_expire, *_TABLE_ARGS, "--keep-days"),
    "index": (_index, "lake", "index"),
    "search": (_search, "index", "searches", "--output"),
    "watch": (_watch, "job", "source", "state", "--lookups", "--every", "--output"),
    "train": (_train, "source", "labels", "model", "--lookups", "--output"),
    "query": (_query, "name", "tables", "--output"),
}

_ARGUMENTS = {
    "source": {"help": "folder or path pattern of the CSV exports"},
    "lake": {"help": "folder of the Parquet lake"},
    "root": {"help": "folder for the lake and the record of finished stages"},
    "state": {"help": "folder in which the job keeps what it has done so far"},
    "quarantine": {"help": "new folder for the faulty records"},
    "dataset": {"help": "database in the session's catalog"},
    "lexicon": {"help": "file with a token, a tab and a valence on each line"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "job": {"choices": STREAM_JOBS, "metavar": "job", "help": "one of: %(choices)s"},
    "labels": {"help": "Parquet table of tweetid and label"},
    "index": {"help": "folder of the word index"},
    "searches": {"nargs": "+", "help": 'searches such as: flood "river bank" -drill'},
    "notices": {"help": "Parquet table of deletion notices with a tweetid"},
    "version": {"type": int, "help": "number of a version of the lake"},
    "model": {"help": "new folder for the model"},
    "tables": {"help": "folder that holds each input table as <name>.parquet"},
    "--lookups": {"required": True, "help": "folder of the lookup tables"},
    "--base": {"help": "folder of the lookup tables to revise"},
    "--batch": {
        "type": int,
        "required": True,
        "help": "number of the batch; one that was merged before is ignored",
    },
    "--location": {
        "help": "where the dataset is stored, unless in the catalog's warehouse folder"
    },
    "--table": {
        "default": TWEETS_TABLE,
        "help": "the warehouse table (default: %(default)s)",
    },
    "--files": {
        "type": int,
        "default": DEFAULT_NUM_FILES,
        "help": "number of lake files (default: %(default)s)",
    },
    "--zone": {
        "default": UTC,
        "help": "time zone in which days are counted (default: %(default)s)",
    },
    "--rule": {
        "choices": LABEL_RULES,
        "default": "threshold",
        "help": "label rule (default: %(default)s)",
    },
    "--model": {"help": "folder of a trained model that labels in place of the rule"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; without it, catch up and stop"
    },
    "--run": {
        "help": "name of this run; give it again to resume at the stage that failed"
    },
    "--keep-days": {
        "type": int,
        "default": maintenance.RETENTION_DAYS,
        "help": "(default: %(default)s)",
    },
    "--output": {
        "help": "new folder for the whole report as Parquet; without it, the first rows are printed"
    },
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="tweetlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write or print its report, if any."""
    args = build_parser().parse_args(argv)
    report_df = args.action(build_session(), args)
    if report_df is None:
        return
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=False)
