"""Find accounts that repeatedly post the same text at nearly the same time.

A self-join on text is quadratic, and one text may be posted by a third of all accounts. Since a pair must share two
texts, candidate generation can skip each account's top text, the one with the most nearby postings. That text is then
checked only for the candidate pairs. This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006), and it has
no false negatives. Any remaining skewed join keys are salted into blocks, which are joined in separate tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tweetlens.functions.dates import MICROS_PER_SECOND, time_bucket
from tweetlens.functions.expressions import digest
from tweetlens.operators.prepare import drop_nulls
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize

ACCOUNTS_PER_BLOCK = 256


def _eligible_posts(raw: DataFrame, seconds: int, min_length: int) -> DataFrame:
    """Return each eligible post's text ``digest``, account, time bucket (``slot``) and epoch microseconds (``at``)."""
    is_eligible = (length("text") >= min_length) & ~col("text").startswith("RT @")
    return (
        drop_nulls(raw, "userid", "tweetcreatedts")
        .filter(is_eligible)
        .select(
            digest(col("text")).alias("digest"),
            "userid",
            time_bucket(col("tweetcreatedts"), seconds).alias("slot"),
            unix_micros("tweetcreatedts").alias("at"),
        )
    )


def _postings(posts: DataFrame) -> DataFrame:
    """Aggregate by ``text``, account and slot, with ``first`` and ``last`` timestamps and the account's ``top`` text.

    The top text is the one with the most postings in the same or adjacent slots. Postings with no other account
    nearby are dropped, as are accounts left with a single text.
    """
    by_slot = posts.groupBy(col("digest").alias("text"), "userid", "slot")
    time_ranges = materialize(
        by_slot.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    has_multiple_accounts = (F.min("userid") < F.max("userid")).alias("others")
    nearby_counts = (
        _expand_to_adjacent_slots(time_ranges)
        .groupBy("text", "slot")
        .agg(count("*").alias("nearby"), has_multiple_accounts)
    )
    with_neighbours = materialize(
        join_aggregate(time_ranges, nearby_counts.filter("others"), ["text", "slot"])
    )
    text_frequencies = with_neighbours.groupBy("userid", "text").agg(
        F.sum("nearby").alias("exposure")
    )
    top_text = max_by("text", struct("exposure", "text")).alias("top")
    accounts = (
        text_frequencies.groupBy("userid")
        .agg(top_text, count("*").alias("texts"))
        .filter(col("texts") > 1)
    )
    postings = join_aggregate(with_neighbours, accounts, ["userid"])
    return materialize(
        postings.select("text", "userid", "slot", "first", "last", "top")
    )


def _alias_join_side(postings: DataFrame, name: str) -> DataFrame:
    posting = struct("first", "last", "userid", "slot", "top").alias(name)
    return postings.select(
        "text", "slot", col("userid").alias(f"userid_{name}"), posting
    )


def _expand_to_adjacent_slots(postings: DataFrame) -> DataFrame:
    """Replicate each posting to the previous and next slots, the only other slots that can contain a match."""
    return postings.withColumn(
        "slot", explode(sequence(col("slot") - 1, col("slot") + 1))
    )


def _candidates_on_non_top_texts(postings: DataFrame, block_size: int) -> DataFrame:
    """Join each posting ``a``, except those of its account's top text, to nearby postings ``b`` with a higher user ID."""
    block_counts = postings.groupBy("text", "slot").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    left = join_aggregate(
        _expand_to_adjacent_slots(
            _alias_join_side(postings.filter(col("text") != col("top")), "a")
        ),
        block_counts,
        ["text", "slot"],
    )
    left = left.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    right = join_aggregate(
        _alias_join_side(postings, "b"), block_counts, ["text", "slot"]
    )
    right = right.withColumn("block", pmod(F.hash("userid_b"), "blocks"))
    # The join's input is much smaller than its output. An explicit partition count stops AQE from coalescing to one task.
    num_partitions = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["text", "slot", "block"]
    neighbours = left.repartition(num_partitions, *join_keys).join(
        right.hint("merge"), join_keys
    )
    return neighbours.filter(col("userid_a") < col("userid_b"))


def _meetings(neighbours: DataFrame, seconds: int) -> DataFrame:
    """Keep postings ``a`` and ``b`` at most ``seconds`` apart. The ``earlier`` one matches from ``not_before`` onward."""
    not_before = greatest("a.first", "b.first") - seconds * MICROS_PER_SECOND
    return neighbours.filter(least("a.last", "b.last") >= not_before).select(
        least("userid_a", "userid_b").alias("userid_a"),
        greatest("userid_a", "userid_b").alias("userid_b"),
        col("text").alias("digest"),
        least("a", "b").dropFields("last", "top").alias("earlier"),
        not_before.alias("not_before"),
        col("a.top").alias("left_out"),
    )


def _candidates_on_top_texts(matches: DataFrame, postings: DataFrame) -> DataFrame:
    """For each matched pair, return its postings of the skipped top text that fall in the same or adjacent slots.

    The join is driven by the account with fewer postings of that text. A bot that posts it all day is then only
    looked up by key, instead of having all its postings scanned once per paired account.
    """
    probes = matches.select(
        "userid_a", "userid_b", col("left_out").alias("text")
    ).distinct()
    posting_counts = (
        postings.groupBy("text", "userid")
        .count()
        .select("text", "userid", struct("count", "userid"))
    )
    for side in "ab":
        probes = join_aggregate(
            probes,
            posting_counts.toDF("text", f"userid_{side}", f"load_{side}"),
            ["text", f"userid_{side}"],
        )
    smaller_side = least("load_a", "load_b")["userid"]
    larger_side = greatest("load_a", "load_b")["userid"]
    oriented_pairs = probes.select(
        "text", smaller_side.alias("userid_a"), larger_side.alias("userid_b")
    )
    expanded = _expand_to_adjacent_slots(
        oriented_pairs.join(_alias_join_side(postings, "a"), ["text", "userid_a"])
    )
    return expanded.join(_alias_join_side(postings, "b"), ["text", "userid_b", "slot"])


def _with_first_match(matches: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one or more rows per match, whose minimum ``at`` is the time of its first matching post.

    This is usually the earlier side's first post. Its other posts are joined only if that one precedes ``not_before``.
    """
    flattened = matches.select(
        "userid_a", "userid_b", "digest", "not_before", "earlier.*"
    )
    is_too_early = col("first") < col("not_before")
    later_matches = (
        flattened.filter(is_too_early)
        .join(posts, ["digest", "userid", "slot"])
        .filter(col("at") >= col("not_before"))
    )
    return (
        flattened.filter(~is_too_early)
        .withColumn("at", col("first"))
        .unionByName(later_matches)
    )


def coordinated_pairs(
    raw: DataFrame,
    seconds: int = 60,
    min_length: int = 20,
    block_size: int = ACCOUNTS_PER_BLOCK,
) -> DataFrame:
    """Return pairs of accounts that posted at least two of the same texts within ``seconds`` of each other.

    Retweets and texts shorter than ``min_length`` are excluded because they match by chance.
    """
    posts = _eligible_posts(raw, seconds, min_length)
    postings = _postings(posts)

    non_top_matches = materialize(
        _meetings(_candidates_on_non_top_texts(postings, block_size), seconds)
    )
    top_matches = materialize(
        _meetings(_candidates_on_top_texts(non_top_matches, postings), seconds)
    )

    matches = _with_first_match(non_top_matches.unionByName(top_matches), posts)
    pairs = matches.groupBy("userid_a", "userid_b").agg(
        count_distinct("digest").alias("shared_texts"),
        timestamp_micros(F.min("at")).alias("first_at"),
    )
    return pairs.filter(col("shared_texts") > 1)
