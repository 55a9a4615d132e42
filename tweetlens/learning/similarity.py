"""Find semantically similar hashtags from the words they co-occur with.

Each tag's profile holds the words that co-occur with it unusually often. Profiles are hash-partitioned into blocks,
which are searched pairwise. The result is exact: blocks bound memory use per task without restricting which tags are
compared. Runtime is quadratic in the number of tags, but each task emits only its top k neighbours per tag.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tweetlens.functions.text import extract_ascii_words
from tweetlens.learning.neighbours import NEIGHBOURS_SCHEMA, search_tiles
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.ranking import top_per_group
from tweetlens.operators.tagging import prefilter_tagged, with_tags
from tweetlens.support.distribution import join_aggregate, rebalance
from tweetlens.support.scratch import materialize, materialize_and_measure

# Target number of words per block, summed over its profiles.
BLOCK_WORDS = 1 << 18

# Shorter profiles count as this many words when sizing blocks, which also bounds the number of tags per block.
_MIN_PROFILE_WORDS = 32


def _build_pmi_profiles(posts_df: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``word`` that occurs more frequently with a ``tag`` than elsewhere.

    The weight is their pointwise mutual information (PMI), damped for low-count pairs.
    """
    # Explode tags and rebalance first, so that a post with very many tags and words is not expanded in a single task.
    exploded_df = rebalance(
        posts_df.select(explode_outer("tags").alias("tag"), "words").where(
            col("tag").isNotNull()
        )
    )
    pairs_df = exploded_df.select("tag", explode("words").alias("word"))
    pair_counts_df, total_count = materialize_and_measure(
        pairs_df.groupBy("tag", "word").count(), F.sum("count")
    )
    repeated_pairs_df = pair_counts_df.where(col("count") > 1)
    for key in ("tag", "word"):
        repeated_pairs_df = join_aggregate(
            repeated_pairs_df,
            pair_counts_df.groupBy(key).agg(F.sum("count").alias(f"{key}_total")),
            [key],
        )
    pmi = log(col("count") / col("tag_total") * (total_count or 0) / col("word_total"))
    return repeated_pairs_df.select(
        "tag", "word", (pmi * sqrt("count")).alias("weight")
    ).where(col("weight") > 0)


def _build_profile_blocks(profiles_df: DataFrame, block_words: int) -> DataFrame:
    """Hash-partition profiles into blocks of about ``block_words`` words and materialize one row per block."""
    entries_df = profiles_df.groupBy("tag").agg(
        sort_array(collect_list(struct("word", "weight"))).alias("entries")
    )
    tags_df, total_words = materialize_and_measure(
        entries_df.select(
            "tag",
            col("entries.word").alias("words"),
            col("entries.weight").alias("weights"),
        ),
        F.sum(greatest(size("words"), lit(_MIN_PROFILE_WORDS))),
    )
    block_count = math.ceil((total_words or 1) / block_words)
    partitioned_df = tags_df.withColumn(
        "block", pmod(xxhash64("tag"), block_count)
    ).repartition(block_count, "block")
    blocks_df = partitioned_df.groupBy("block").agg(
        sort_array(collect_list(struct(*tags_df.columns))).alias("tags")
    )
    return materialize(blocks_df).select(struct("block", "tags"))


def similar_hashtags(
    lake: DataFrame,
    lookups: Lookups,
    query_tags: Sequence[str] | None = None,
    k: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the top ``k`` other tags by shrunk cosine ``similarity`` for every ``tag``, or only for ``query_tags``.

    A tweet's own hashtags are removed from its words and tweets are deduplicated, so the similarity reflects neither
    hashtag co-occurrence nor retweets. Tags whose profiles share no word are not neighbours. The result does not
    depend on ``block_words``.
    """
    tagged_df = with_tags(
        prefilter_tagged(lake).select("text", "hashtags").distinct(), lookups
    )
    posts_df = tagged_df.select(
        "tags", array_except(extract_ascii_words(col("text")), "tags").alias("words")
    )
    weights_df = materialize(_build_pmi_profiles(posts_df))
    norms_df = weights_df.groupBy("tag").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    normalized_weight = (col("weight") / col("length")).alias("weight")
    profiles_df = materialize(
        join_aggregate(weights_df, norms_df, ["tag"]).select(
            "tag", "word", normalized_weight
        )
    )

    candidate_blocks_df = _build_profile_blocks(profiles_df, block_words)
    query_blocks_df = (
        candidate_blocks_df
        if query_tags is None
        else _build_profile_blocks(
            profiles_df.where(col("tag").isin(list(query_tags))), block_words
        )
    )
    # With this hint, tasks read their blocks from storage, so no copy of a block is shuffled or broadcast.
    tiles_df = query_blocks_df.toDF("asking").crossJoin(
        candidate_blocks_df.toDF("offered").hint("shuffle_replicate_nl")
    )
    neighbours_df = tiles_df.mapInArrow(
        partial(search_tiles, k), from_arrow_schema(NEIGHBOURS_SCHEMA)
    )
    return top_per_group(neighbours_df, ["tag"], [desc("similarity"), "similar_tag"], k)
