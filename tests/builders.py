"""Helpers for building test inputs and inspecting results. All accounts, texts and valences are synthetic."""

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tweetlens.operators.lookup import MAX_INLINE_ROWS, Lookup, Lookups
from tweetlens.schema import LAKE_SCHEMA, RAW_SCHEMA
from tweetlens.sources.tables import SCHEMAS
from tweetlens.support.session import settings, create_small_df

START = datetime(2024, 3, 1, tzinfo=timezone.utc)

VALENCES = {
    "good": 2.0,
    "great": 3.0,
    "love": 3.0,
    "meh": 0.0,
    "bad": -2.5,
    "terrible": -2.0,
    "war": -3.0,
}
MODIFIERS = {
    "very": "booster",
    "barely": "dampener",
    "not": "negator",
    "never": "negator",
}
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "eacute": "é"}
LETTERS = {
    "é": "e",
    "É": "E",
    "ß": "ss",
    "М": "M",
    "и": "i",
    "р": "r",
    "ь": "",
    "́": "",
}

# Disable automatic broadcast joins so small tables use the same join strategy as large ones.
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class Outage(Exception):
    """Simulated failure used to interrupt a running job."""


def fail(*_: Any, **__: Any) -> None:
    raise Outage


def make_lookups(
    spark: SparkSession, max_inline_rows: int = MAX_INLINE_ROWS, **valences: float
) -> Lookups:
    def make_lookup(name: str, entries: Mapping[str, Any]) -> Lookup:
        df = create_small_df(spark, list(entries.items()), SCHEMAS[name])
        return Lookup(df, *df.columns, max_inline_rows)

    return Lookups(
        entities=make_lookup("html_entities", ENTITIES),
        lexicon=make_lookup("lexicon", VALENCES | valences),
        modifiers=make_lookup("modifier_words", MODIFIERS),
        letters=make_lookup("translit_map", LETTERS),
    )


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return START + timedelta(**offset)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-03-01 (day 0)."""
    return at(days=offset).date()


def serialize_hashtags(*tags: str) -> str:
    """Serialize ``tags`` in the crawler's format."""
    return repr([{"text": tag, "indices": [0, 1]} for tag in tags])


def _table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    return create_small_df(
        spark,
        [tuple(map(record.get, schema.names)) for record in records],
        schema.toDDL(),
    )


def make_raw_tweets(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with the raw schema. Missing fields default to null."""
    return _table(spark, records, RAW_SCHEMA)


def lake_rows(spark: SparkSession, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a DataFrame with the lake schema. Rows default to empty text, neutral sentiment, English and day 0."""
    defaults = {"text": "", "sentiment": "NEUTRAL", "language": "en", "date": day(0)}
    return _table(spark, (defaults | dict(record) for record in records), LAKE_SCHEMA)


def make_export_csv(records: Iterable[Mapping[str, Any]]) -> str:
    """Return the contents of a CSV export, including the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, RAW_SCHEMA.names, lineterminator="\n")
    writer.writeheader()
    for record in records:
        writer.writerow(
            {
                k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
                for k, v in record.items()
            }
        )
    return buffer.getvalue()


def write_export(path: Path, records: Iterable[Mapping[str, Any]]) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(make_export_csv(records), encoding="utf-8")


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    table = df.select(*columns or "*").toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(listed(df, *columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def collect_with_metric(
    spark: SparkSession, metric: str, query: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Build and run ``query``, returning its rows and the resulting increase in the local executor's task ``metric``."""
    source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counter = source.metricRegistry().counter(metric)
    before = counter.getCount()
    return listed(query()), counter.getCount() - before


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
