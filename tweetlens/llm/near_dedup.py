"""Find near-duplicate documents by word-shingle similarity and keep one document per cluster.

A first pass compares coarse parity sketches of all documents. Most have more unique blocks than a near-duplicate could
differ by, so they are pruned. The remaining shingle sets are deduplicated and passed to a similarity join.

No similar pair is missed due to randomness or a size cap. Shingles are compared by 64-bit hashes, so a collision
overestimates the overlap of two sets of n shingles with a probability of about n^2 / 2^64.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    least,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from tweetlens.functions.expressions import record
from tweetlens.llm import corpus
from tweetlens.llm.arrays import Batches, slice_batches
from tweetlens.llm.parity_sketch import BAND_MASK, ShingleSimilarity
from tweetlens.llm.sketch_join import CELL_SHINGLES, similarity_join
from tweetlens.operators.graph import connected_components
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import release

_COARSE_SPREAD = 1.25


def _compute_coarse_blocks(similarity: ShingleSimilarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        signatures, row_indices = [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            shingles = similarity.shingles(text)
            for band, _ in similarity.bands(len(shingles)):
                signatures.append(similarity.signatures(shingles, band, _COARSE_SPREAD))
                row_indices.append(row_index)
        if row_indices:
            doc_ids = batch["doc_id"].take(
                np.repeat(row_indices, [len(blocks) for blocks in signatures])
            )
            yield pa.record_batch(
                [np.concatenate(signatures), doc_ids], ["signature", "doc_id"]
            )


def _count_unique_blocks(
    documents: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return a map from band to the number of blocks unique to each ``doc_id``, excluding duplicated IDs."""
    texts = documents.select(corpus.doc_id(), corpus.text_bytes())
    blocks = texts.mapInArrow(
        partial(_compute_coarse_blocks, similarity), "signature long, doc_id long"
    )
    signature_counts = blocks.groupBy("signature").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("owners")
    )
    band = col("signature").bitwiseAND(BAND_MASK).alias("band")
    unique_counts = (
        signature_counts.filter(col("owners") == 1).groupBy("doc_id", band).count()
    )
    duplicate_ids = texts.groupBy("doc_id").count().filter(col("count") > 1)
    counts_by_band = map_from_entries(collect_list(struct("band", "count"))).alias(
        "private"
    )
    return (
        unique_counts.groupBy("doc_id")
        .agg(counts_by_band)
        .join(duplicate_ids, "doc_id", "left_anti")
    )


def _profile_batches(similarity: ShingleSimilarity, batches: Batches) -> Batches:
    """Compute each row's shingle count, plus the shingle set and its digest for near-duplicate candidates only."""
    for batch in slice_batches(batches):
        sizes, shingle_sets = [], []
        for text, unique_counts in zip(
            batch["text"].to_pylist(), batch["private"].to_pylist()
        ):
            shingles, unique_counts = similarity.shingles(text), dict(
                unique_counts or ()
            )
            is_candidate = any(
                unique_counts.get(band, 0) <= max_distance
                for band, max_distance in similarity.bands(len(shingles))
            )
            sizes.append(len(shingles))
            shingle_sets.append(shingles.tobytes() if is_candidate else None)
        digests = pa.array(
            [packed and xxhash.xxh3_128_digest(packed) for packed in shingle_sets],
            pa.binary(),
        )
        columns = [
            batch["key"],
            pa.array(sizes, pa.int64()),
            digests,
            pa.array(shingle_sets, pa.binary()),
        ]
        yield pa.record_batch(columns, ["key", "n_shingles", "digest", "shingles"])


def _build_profiles_and_sets(
    documents: DataFrame, similarity: ShingleSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return per-row profiles and the distinct candidate shingle sets, each with a ``node`` ID and ``first`` row."""
    unique_counts = corpus.store(_count_unique_blocks(documents, similarity))
    texts = documents.select(
        corpus.doc_id(), corpus.document_key(), corpus.text_bytes()
    )
    schema = f"key {corpus.KEY_TYPE}, n_shingles long, digest binary, shingles binary"
    profiles = corpus.store(
        texts.join(unique_counts, "doc_id", "left").mapInArrow(
            partial(_profile_batches, similarity), schema
        )
    )
    release(unique_counts)
    by_digest = profiles.filter(col("digest").isNotNull()).groupBy(
        "digest", "n_shingles"
    )
    representative = F.min(record(unnamed=col("key.doc_id").isNull(), key=col("key")))
    shingle_sets = by_digest.agg(
        first("shingles").alias("shingles"), representative.alias("first")
    )
    return profiles.drop("shingles"), corpus.store(
        shingle_sets.withColumn("node", monotonically_increasing_id())
    )


def find_duplicate_clusters(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` per row.

    ``component_id`` is the smallest ID in the connected component, and ``kept`` flags the document with that ID. A text
    shorter than the shingle size forms a single shingle. Null texts and texts without words have no shingles and match
    nothing. Long texts are not truncated. Rows with null or duplicate IDs are matched on their own text, and
    ``component_id`` is null only if every ID in the component is null. Duplicate rows get the same result. Extra
    columns are ignored, and empty input returns no rows.
    """
    profiles, shingle_sets = _build_profiles_and_sets(documents, similarity)
    components = connected_components(
        similarity_join(
            shingle_sets, similarity, spanning=True, cell_shingles=cell_shingles
        )
    )
    cluster_id = coalesce("component", "node").alias("group")
    clustered = corpus.store(
        shingle_sets.join(components, "node", "left").select(
            "digest", "first", cluster_id
        )
    )
    release(shingle_sets)
    representatives = clustered.groupBy("group").agg(
        F.min("first")["key"].alias("head")
    )
    representative_by_digest = join_aggregate(
        clustered, representatives, ["group"]
    ).select("digest", "head")

    singletons = profiles.filter(col("digest").isNull()).withColumn("head", col("key"))
    assignments = join_aggregate(
        profiles, representative_by_digest, ["digest"]
    ).unionByName(singletons)
    is_representative = (col("key") == col("head")).alias("kept")
    return assignments.select(
        "key.doc_id",
        "n_shingles",
        col("head.doc_id").alias("component_id"),
        is_representative,
        "key",
    )


def find_similar_pairs(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    cell_shingles: int = CELL_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their set's representative.

    Each set is represented by its smallest document ID. Pairs have ``left_id``, ``right_id`` and ``jaccard``, and the
    mapping has ``doc_id`` and ``representative_id``. Unlike the cluster output, the number of pairs can be quadratic in
    the cluster size. Edge cases are handled as in :func:`find_duplicate_clusters`.
    """
    profiles, shingle_sets = _build_profiles_and_sets(documents, similarity)
    node_doc_ids = shingle_sets.select("node", "first.key.doc_id")
    pairs = similarity_join(
        shingle_sets, similarity, spanning=False, cell_shingles=cell_shingles
    )
    pairs = pairs.join(node_doc_ids.toDF("source", "one"), "source").join(
        node_doc_ids.toDF("target", "other"), "target"
    )
    representatives = shingle_sets.select(
        "digest", col("first.key.doc_id").alias("representative_id")
    )
    members = profiles.join(representatives, "digest", "left")
    return (
        pairs.select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
            "jaccard",
        ),
        members.select(
            "key.doc_id",
            coalesce("representative_id", "key.doc_id").alias("representative_id"),
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from :func:`find_duplicate_clusters`, with all its columns."""
    return corpus.select_one_per_key(
        documents,
        find_duplicate_clusters(documents, similarity)
        .filter("kept")
        .select("key")
        .distinct(),
    )
