"""Build and analyse the hashtag co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from tweetlens.operators.graph import (
    symmetrize_edges,
    connected_components,
    laid_out,
    propagate_values,
)
from tweetlens.operators.lookup import Lookups
from tweetlens.operators.tagging import prefilter_tagged, with_tags
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import materialize_and_measure

MIN_COOCCURRENCES = 2

# Longer tag lists are split into blocks of this size, so that pair generation is spread across tasks.
TAGS_PER_BLOCK = 64


def _split_into_blocks(tag_sets: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Split tag lists for pair generation into one row per block, holding that block's tags and all later ones."""
    short_lists = tag_sets.filter(size("tags").between(2, TAGS_PER_BLOCK))
    # Prune infrequent tags from long lists before pairing, since they cannot appear in any reported pair.
    long_lists = tag_sets.filter(size("tags") > TAGS_PER_BLOCK).withColumn(
        "list", sha2(to_json("tags"), 256)
    )
    eligible_tags = join_aggregate(
        long_lists.select("list", "count", explode("tags").alias("tag")),
        frequent_tags,
        ["tag"],
        "semi",
    )
    pruned_lists = eligible_tags.groupBy("list", "count").agg(
        sort_array(collect_list("tag")).alias("tags")
    )
    block_start = explode(sequence(lit(1), size("tags"), lit(TAGS_PER_BLOCK))).alias(
        "start"
    )
    parallelism = tag_sets.sparkSession.sparkContext.defaultParallelism
    blocks = pruned_lists.select("*", block_start).repartition(
        parallelism, "list", "start"
    )
    return short_lists.unionByName(
        blocks.select(
            F.slice("tags", col("start"), size("tags")).alias("tags"), "count"
        )
    )


def _pair_counts(lake: DataFrame, lookups: Lookups) -> tuple[DataFrame, DataFrame, int]:
    """Return tweet counts per frequent tag pair and per frequent tag, and the total number of tagged tweets."""
    # Aggregate identical tag sets first, so a viral tweet's pairs are generated only once.
    distinct_sets = with_tags(prefilter_tagged(lake), lookups).groupBy("tags").count()
    tag_sets, tagged_count = materialize_and_measure(
        distinct_sets, F.sum(when(size("tags") > 0, col("count")))
    )
    tag_counts = (
        tag_sets.select(explode("tags").alias("tag"), "count")
        .groupBy("tag")
        .agg(F.sum("count").alias("uses"))
    )
    frequent_tags = tag_counts.filter(col("uses") >= MIN_COOCCURRENCES)

    block = F.slice("tags", 1, TAGS_PER_BLOCK)
    with_tag_a = _split_into_blocks(tag_sets, frequent_tags).select(
        "*", posexplode(block).alias("at", "tag_a")
    )
    tag_b = explode(F.slice("tags", col("at") + 2, size("tags"))).alias("tag_b")
    pairs = (
        with_tag_a.select("tag_a", tag_b, "count")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("together"))
    )
    return (
        pairs.filter(col("together") >= MIN_COOCCURRENCES),
        frequent_tags,
        tagged_count or 0,
    )


def hashtag_pairs(lake: DataFrame, lookups: Lookups) -> DataFrame:
    """Return tag pairs that co-occur in at least two tweets, with their Jaccard similarity and lift."""
    pairs, tag_counts, tagged_count = _pair_counts(lake, lookups)
    for side in "ab":
        pairs = join_aggregate(
            pairs, tag_counts.toDF(f"tag_{side}", f"uses_{side}"), [f"tag_{side}"]
        )
    pair_count = col("together")
    count_a = col("uses_a").cast("double")
    count_b = col("uses_b")
    jaccard = pair_count / (count_a + count_b - pair_count)
    lift = pair_count * float(tagged_count) / (count_a * count_b)
    return pairs.select(
        "tag_a", "tag_b", "together", jaccard.alias("jaccard"), lift.alias("lift")
    )


def hashtag_clusters(
    lake: DataFrame, lookups: Lookups, min_jaccard: float = 0.2
) -> DataFrame:
    """Find campaigns as connected components of similar tags. Each cluster is identified by its smallest tag."""
    edges = (
        hashtag_pairs(lake, lookups)
        .filter(col("jaccard") >= min_jaccard)
        .select("tag_a", "tag_b")
    )
    return connected_components(edges.toDF("source", "target")).toDF(
        "tag", "cluster", "cluster_size"
    )


def hashtag_polarity(
    lake: DataFrame, lookups: Lookups, iterations: int = 10
) -> DataFrame:
    """Propagate valence from tags in the lexicon (``anchored``) to the tags they co-occur with."""
    pairs, _, _ = _pair_counts(lake, lookups)
    anchors = lookups.lexicon.table.select(
        col("token").alias("node"), col("valence").alias("anchor")
    )
    with laid_out(symmetrize_edges(pairs.toDF("source", "target", "weight"))) as graph:
        polarities = propagate_values(graph, anchors, iterations)
    return polarities.select("node", col("anchor").isNotNull(), "value").toDF(
        "tag", "anchored", "polarity"
    )
