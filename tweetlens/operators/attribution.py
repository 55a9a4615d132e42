"""Match retweets from a second crawl to their original posts, allowing for truncated text and changed handles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    left,
    lit,
    lower,
    struct,
    when,
    xxhash64,
)

from tweetlens.functions.dates import HOUR, seconds_between, time_bucket
from tweetlens.functions.expressions import digest, record
from tweetlens.functions.text import retweeted_handle, extract_retweeted_text
from tweetlens.operators.prepare import drop_nulls
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize

ELLIPSIS = "…"

# Sentinel ``cut_at`` value for text that is not truncated.
_NOT_TRUNCATED = -1

_JOIN_KEY = ["author", "cut_at", "digest"]


def _prefix_hash(text: Column) -> Column:
    """Hash the first ``stem_length`` characters. This is only a blocking key, so collisions are harmless."""
    return xxhash64(left(text, "stem_length"))


def _retweet_references(retweets: DataFrame, handles: DataFrame) -> DataFrame:
    """Parse each retweet's reference to its original, with one row per ``author`` that ever used the handle.

    Truncated text also gets a prefix hash (``stem``), taken over its length rounded down to a power of two.
    """
    retweeted_text = extract_retweeted_text(col("text"))
    cut_at = when(retweeted_text.endswith(ELLIPSIS), F.length(retweeted_text) - 1)
    text_digest = digest(coalesce(left(retweeted_text, cut_at), retweeted_text)).alias(
        "digest"
    )
    handle = lower(retweeted_handle(col("text"))).alias("handle")
    prefix_length = least(cut_at, F.pow(2, F.length(F.bin(cut_at)) - 1).cast("int"))
    with_prefix = retweets.withColumn("stem_length", prefix_length).withColumn(
        "stem", _prefix_hash(retweeted_text)
    )
    length = coalesce(cut_at, lit(_NOT_TRUNCATED)).alias("cut_at")
    parsed = with_prefix.select(
        "tweetid", "at", handle, length, text_digest, "stem_length", "stem"
    )
    return join_aggregate(drop_nulls(parsed, "digest"), handles, ["handle"]).drop(
        "handle"
    )


def _truncated_posts(posts: DataFrame, references: DataFrame) -> DataFrame:
    """Truncate each post's ``text`` to the ``cut_at`` lengths of the references with the same author and prefix hash.

    Retweets of a prolific author are truncated at nearly every length. Joining on a post's few prefix hashes first
    avoids generating a variant for each of those lengths.
    """
    truncated_refs = drop_nulls(references, "stem_length")
    # Materialize so the planner knows how small this table is before it shuffles the posts.
    prefix_lengths = materialize(
        truncated_refs.groupBy("author").agg(
            collect_set("stem_length").alias("stem_lengths")
        )
    )
    exploded = posts.join(prefix_lengths, "author").withColumn(
        "stem_length", explode("stem_lengths")
    )
    # Keep one character past the longest truncation for this prefix, to detect whether the post continues beyond it.
    leading_text = left("text", greatest(2 * col("stem_length"), lit(1))).alias("text")
    eligible = exploded.filter(col("stem_length") < F.length("text"))
    prefixes = eligible.select(
        "author", _prefix_hash(col("text")).alias("stem"), leading_text, "original"
    )

    lengths = truncated_refs.groupBy("author", "stem").agg(
        collect_set("cut_at").alias("lengths")
    )
    variants = join_aggregate(prefixes, lengths, ["author", "stem"]).withColumn(
        "cut_at", explode("lengths")
    )
    truncated_text = left("text", "cut_at").alias("text")
    return variants.filter(col("cut_at") < F.length("text")).select(
        "author", "cut_at", truncated_text, "original"
    )


def _candidate_originals(raw: DataFrame, references: DataFrame) -> DataFrame:
    """Return the posts whose full or truncated text matches a retweet reference."""
    original = record(
        posted_at=col("tweetcreatedts"), original_id=col("tweetid")
    ).alias("original")
    posts = drop_nulls(raw, "tweetid", "tweetcreatedts", "text").select(
        col("userid").alias("author"), "text", original
    )
    variants = posts.withColumn("cut_at", lit(_NOT_TRUNCATED)).unionByName(
        _truncated_posts(posts, references)
    )
    candidates = variants.withColumn("digest", digest(col("text"))).select(
        *_JOIN_KEY, "original"
    )
    return join_aggregate(
        candidates, references.select(_JOIN_KEY).distinct(), _JOIN_KEY
    )


def _asof_join(references: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the latest matching ``original`` posted at or before each retweet.

    A viral text has too many rows for one task, so the window is partitioned by hour and the latest original is
    forward-filled from earlier hours.
    """
    post_events = candidates.withColumn("at", col("original.posted_at"))
    events = references.select(*_JOIN_KEY, "tweetid", "at").unionByName(
        post_events, allowMissingColumns=True
    )
    events = materialize(events.withColumn("hour", time_bucket(col("at"), HOUR)))
    earlier_hours = (
        Window.partitionBy(_JOIN_KEY)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_latest = events.groupBy(*_JOIN_KEY, "hour").agg(
        F.max("original").alias("last")
    )
    forward_filled = hourly_latest.select(
        *_JOIN_KEY, "hour", F.max("last").over(earlier_hours).alias("inherited")
    )
    within_hour = events.withColumn(
        "original",
        F.max("original").over(Window.partitionBy(*_JOIN_KEY, "hour").orderBy("at")),
    )
    resolved = drop_nulls(within_hour, "tweetid").join(
        forward_filled, [*_JOIN_KEY, "hour"]
    )
    return resolved.groupBy("tweetid").agg(
        F.max(coalesce("original", "inherited")).alias("original")
    )


def retweet_originals(retweets: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row per retweet with an id, timestamp and text, with ``original_id`` (from ``raw``) and ``delay_seconds``.

    The original is the latest matching post at or before the retweet, by any account that ever used the retweeted
    handle. The text must match exactly, or as a proper prefix if the retweet ends in an ellipsis. Both columns are
    null if there is no match.
    """
    valid_retweets = drop_nulls(
        retweets, "tweetid", "tweetcreatedts", "text"
    ).withColumnRenamed("tweetcreatedts", "at")
    deduplicated = (
        valid_retweets.groupBy("tweetid")
        .agg(F.min(struct("at", "text")).alias("first"))
        .select("tweetid", "first.*")
    )
    deduplicated = materialize(deduplicated)
    accounts = raw.select("userid", "username").union(
        retweets.select("userid", "username")
    )
    handles = accounts.select(
        lower("username").alias("handle"), col("userid").alias("author")
    ).distinct()

    references = materialize(
        _retweet_references(deduplicated, drop_nulls(handles, "author"))
    )
    delay = seconds_between(col("original.posted_at"), col("at")).alias("delay_seconds")
    attributed = deduplicated.join(
        _asof_join(references, _candidate_originals(raw, references)), "tweetid", "left"
    )
    return attributed.select(
        "tweetid",
        col("text").endswith(ELLIPSIS).alias("cut"),
        "original.original_id",
        delay,
    )
