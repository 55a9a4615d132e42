"""Trace how hashtags spread between accounts through mentions and retweets."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tweetlens.functions.text import mentioned_handles
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.prepare import drop_nulls
from tweetlens.operators.tagging import explode_tags
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize, materialize_and_measure, release

# Approximate upper bound on the adoptions that one task holds in memory.
ADOPTIONS_PER_BLOCK = 2_000_000

# Each account block's contacts are spread over this many partitions (tiles) to limit skew from hub accounts.
_TILES_PER_BLOCK = 4


def _first_mentions(posts: DataFrame) -> DataFrame:
    """Return the time each ``account`` first mentioned each ``contact``, excluding self-mentions."""
    handles = posts.filter(col("text").contains("@")).withColumn(
        "handle", explode(mentioned_handles(col("text")))
    )
    pairs = handles.groupBy("account", lower("handle").alias("contact")).agg(
        F.min("at").alias("mentioned_at")
    )
    return pairs.filter(col("account") != col("contact"))


def _orient_by_tag_count(mentions: DataFrame, adoptions: DataFrame) -> DataFrame:
    """Orient mentions between accounts with tags as pairs of ``light`` (fewer tags) and ``heavy`` (more tags)."""
    tag_counts = (
        adoptions.groupBy("account")
        .count()
        .select("account", struct("count", "account"))
    )
    for side in ("account", "contact"):
        mentions = join_aggregate(
            mentions, tag_counts.toDF(side, f"{side}_load"), [side]
        )
    return mentions.select(
        least("account_load", "contact_load")["account"].alias("light"),
        greatest("account_load", "contact_load")["account"].alias("heavy"),
        (col("account_load") < col("contact_load")).alias("by_light"),
        "mentioned_at",
    )


def _shared_tags(
    pairs: DataFrame, adoptions: DataFrame, adoption_count: int
) -> DataFrame:
    """Return one row per pair and ``tag`` that both accounts adopted, with adoption times ``light_at`` and ``heavy_at``.

    Highly active accounts have many tags and many contacts, and the cross product is too large to shuffle. Instead, pairs
    are partitioned into tiles, an account's tags are replicated to each tile it appears in, and both joins are co-partitioned.
    Only the light account's tags are enumerated. The heavy account, possibly a bot with many tags, is probed by key.
    """
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(2 * parallelism / _TILES_PER_BLOCK, adoption_count / ADOPTIONS_PER_BLOCK)
    )
    tile_id = pmod(F.hash("heavy"), num_blocks) * _TILES_PER_BLOCK + pmod(
        F.hash("light"), _TILES_PER_BLOCK
    )
    pairs = pairs.withColumn("tile", tile_id)

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks * _TILES_PER_BLOCK, "tile")

    def replicate_tags(side: str) -> DataFrame:
        account_tiles = pairs.groupBy(col(side).alias("account")).agg(
            collect_set("tile").alias("tiles")
        )
        replicated = join_aggregate(adoptions, account_tiles, ["account"]).select(
            explode("tiles"), "tag", "account", "adopted_at"
        )
        return partition_by_tile(replicated.toDF("tile", "tag", side, f"{side}_at"))

    with_light_tags = partition_by_tile(pairs).join(
        replicate_tags("light").hint("merge"), ["tile", "light"]
    )
    return with_light_tags.join(
        replicate_tags("heavy").hint("shuffle_hash"), ["tile", "heavy", "tag"]
    )


def _prior_adopters(shared_tags: DataFrame) -> DataFrame:
    """Per tag and account, count the ``contacts`` that adopted the tag earlier and select the latest as ``parent``."""
    source_columns = {
        "account": ("light", "heavy"),
        "own_at": ("light_at", "heavy_at"),
        "contact": ("heavy", "light"),
        "contact_at": ("heavy_at", "light_at"),
    }
    directed_columns = {
        name: when(col("by_light"), col(a)).otherwise(col(b))
        for name, (a, b) in source_columns.items()
    }
    own_at = col("own_at")
    contact_at = col("contact_at")
    prior_adoptions = shared_tags.withColumns(directed_columns).filter(
        (contact_at < own_at) & (col("mentioned_at") <= own_at)
    )
    parent = min_by("contact", struct(-unix_micros(contact_at), "contact")).alias(
        "parent"
    )
    return prior_adoptions.groupBy("tag", "account").agg(
        count("*").alias("contacts"), parent
    )


def _jump_pointers(df: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each row's ``seed`` to that account's seed in ``pointers``, inheriting its ``open`` (unresolved) flag."""
    ancestors = pointers.select("tag", "account", struct("seed", "depth", "open")).toDF(
        "tag", "seed", "onward"
    )
    updates = {
        "seed": coalesce("onward.seed", "seed"),
        "depth": col("depth") + zeroifnull("onward.depth"),
        "open": coalesce("onward.open", lit(False)),
    }
    # Use a sort-merge join: a broadcast would collect the pointers on the driver in every iteration.
    return (
        df.join(ancestors.hint("merge"), ["tag", "seed"], "left")
        .withColumns(updates)
        .select(df.columns)
    )


def _with_seeds(children: DataFrame) -> DataFrame:
    """Add each account's root ancestor (``seed``) and ``depth`` by pointer jumping, which doubles the hops each iteration.

    Only accounts that are themselves parents take part in the iterations. Leaves are resolved by one final join.
    """
    links = children.withColumns(
        {"seed": col("parent"), "depth": lit(1), "open": lit(True)}
    )
    parents = children.select("tag", col("parent").alias("account")).distinct()
    internal_nodes = links.drop("contacts", "parent").join(
        parents, ["tag", "account"], "semi"
    )
    pointers, unresolved_count = materialize_and_measure(internal_nodes, count("*"))
    while unresolved_count:
        previous_pointers = pointers
        pointers, unresolved_count = materialize_and_measure(
            _jump_pointers(pointers, pointers), count_if("open")
        )
        release(previous_pointers)
    return _jump_pointers(links, pointers).drop("open")


def hashtag_diffusion(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one row per ``tag`` and adopting ``account``, with its first use and its parent and root in the diffusion tree.

    An account's contacts are those it had mentioned by the time of adoption and that used the tag earlier. An account
    with no contacts is its own root (``seed``), at depth 0.
    """
    valid_posts = drop_nulls(raw, "tweetid", "username", "text", "tweetcreatedts")
    posts = valid_posts.withColumns(
        {"account": lower("username"), "at": col("tweetcreatedts")}
    )
    first_uses = (
        explode_tags(posts, lookups)
        .groupBy("tag", "account")
        .agg(F.min("at").alias("adopted_at"))
    )
    adoptions, adoption_count = materialize_and_measure(first_uses, count("*"))
    pairs = materialize(_orient_by_tag_count(_first_mentions(posts), adoptions))
    children = materialize(
        _prior_adopters(_shared_tags(pairs, adoptions, adoption_count))
    )
    release(pairs)
    with_ancestors = adoptions.join(_with_seeds(children), ["tag", "account"], "left")
    return with_ancestors.fillna(0, ["contacts", "depth"]).withColumn(
        "seed", coalesce("seed", "account")
    )
