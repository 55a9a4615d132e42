"""Mix sources by weight, sampling whole documents to match each source's target word count.

Each source is included for as many full epochs as its target allows. Filling the remainder is a subset-sum problem
over the source's histogram of document lengths. The solution gives the number of documents to add for each length, and
seeded sampling selects them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tweetlens.llm import corpus
from tweetlens.llm.knapsack import allocate_budget
from tweetlens.support.distribution import join_aggregate


@dataclass(frozen=True)
class MixConfig:
    """Budget and sampling settings for a data mix."""

    budget_share: float = 1.0
    """Size of the mix as a multiple of the total corpus size."""
    max_epochs: int = 1
    """Maximum number of times a document can be included."""
    seed: int = 0


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), _source_column()), lit("")).alias("pool")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in cycle]), source_index % len(cycle))
    return documents.select(_source_column()).distinct().withColumn("weight", weight)


def _compute_targets(
    doc_lengths: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``. The unpartitioned windows see only one row per source.

    This is a water-filling allocation: sources reach their caps in order of cap-to-weight ratio. Capping the next one
    raises the remaining words per unit of weight only if its cap is binding, so the maximum rate is the final one.
    """
    source_sizes = doc_lengths.groupBy("pool").agg(F.sum("length").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(config.max_epochs)
    global_window = Window.partitionBy()
    cap_ratio_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "pool")
    preceding_window = cap_ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(
        global_window
    ) * config.budget_share - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum(weight).over(global_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    words_per_weight = when(weight > 0, try_divide(remaining_words, remaining_weight))
    rates = source_sizes.join(source_weights, "pool", "left").withColumn(
        "level", words_per_weight
    )
    target = least(cap, weight * zeroifnull(F.max("level").over(global_window)))
    return rates.select("pool", "source_size", target.alias("target"))


def _compute_quotas(doc_lengths: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return each source's length histogram with its full ``epochs`` and the extra documents per length (``picks``).

    Each task solves one source at a time. A source with n words has fewer than sqrt(2n) distinct document lengths.
    """

    def solve_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("length")
        epochs, remainder = divmod(
            round(histogram["target"][0].as_py()), histogram["source_size"][0].as_py()
        )
        sample_sizes = allocate_budget(
            histogram["length"].to_numpy(),
            histogram["count"].to_numpy(),
            remainder,
            seed,
        )
        quotas = histogram.select(["pool", "length", "count"])
        return quotas.append_column(
            "epochs", pa.repeat(epochs, len(sample_sizes))
        ).append_column("picks", pa.array(sample_sizes))

    histograms = (
        doc_lengths.filter(col("length") > 0)
        .groupBy("pool", "length")
        .count()
        .join(targets, "pool")
    )
    return histograms.groupBy("pool").applyInArrow(
        solve_quotas, "pool string, length long, count long, epochs long, picks long"
    )


def _sample_copy_counts(
    doc_lengths: DataFrame, quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``copies``: one per epoch, plus one for the ``picks`` lowest hashes in each (source, length) stratum.

    A stratum of n documents is split into sqrt(n) hash-range buckets to keep the partitions of both windows small. A
    document's overall rank is its rank within its bucket plus the total size of the preceding buckets.
    """
    sample_hash = xxhash64(lit(config.seed), "key")
    bucket = floor((sample_hash / 2.0**64 + 0.5) * ceil(sqrt("count")))
    bucketed = doc_lengths.join(quotas, ["pool", "length"]).withColumns(
        {"lot": sample_hash, "range": bucket}
    )
    bucket_keys = ["pool", "length", "range"]
    bucket_counts = bucketed.groupBy(bucket_keys).agg(count("*").alias("entries"))
    running_total = F.sum("entries").over(
        Window.partitionBy("pool", "length").orderBy("range")
    )
    offsets = bucket_counts.select(
        *bucket_keys, (running_total - col("entries")).alias("ahead")
    )
    ranked = bucketed.withColumn(
        "rank", row_number().over(Window.partitionBy(bucket_keys).orderBy("lot", "key"))
    )
    is_sampled = col("ahead") + col("rank") <= col("picks")
    return ranked.join(offsets, bucket_keys).select(
        *doc_lengths.columns, (col("epochs") + is_sampled.cast("long")).alias("copies")
    )


def _build_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the word count per row, the target per source, and the ``copies`` per key with at least one word."""
    word_count = (
        regexp_count(corpus.text(), lit(corpus.WORD_PATTERN)).cast("long").alias("size")
    )
    row_sizes = corpus.store(
        documents.select(
            corpus.document_key(_source_column()),
            _source_column(),
            _source_join_key(),
            word_count,
        )
    )
    doc_lengths = corpus.store(
        row_sizes.groupBy("key", "pool").agg(F.sum("size").alias("length"))
    )
    targets = corpus.store(_compute_targets(doc_lengths, weights, config))
    quotas = corpus.store(_compute_quotas(doc_lengths, targets, config.seed))
    return (
        row_sizes,
        targets,
        _sample_copy_counts(doc_lengths, quotas, config).select("key", "copies"),
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    Sizes are word counts. ``weights`` has the columns ``source`` and ``weight``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources by weight. The plan is
    deterministic for a given seed, regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight are not sampled, nor are null texts
    or texts without words. Long texts are never truncated. Rows with the same ID (including null), source and text are
    sampled together as one longer document. Extra columns are ignored, and empty input returns no rows.
    """
    row_sizes, targets, copy_counts = _build_plan(documents, weights, config)
    copies = coalesce("copies", lit(0))
    sampled_words = (copies * col("size")).alias("taken")
    plan = join_aggregate(row_sizes, copy_counts, ["key"], "left").join(targets, "pool")
    return plan.select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix described by :func:`plan_mix`, emitting each row ``copies`` times with all its columns."""
    _, _, copy_counts = _build_plan(documents, weights, config)
    sampled = corpus.join_decisions(
        documents,
        corpus.document_key(_source_column()),
        copy_counts.filter(col("copies") > 0),
    )
    return sampled.select(inline(array_repeat("row", col("copies").cast("int"))))
