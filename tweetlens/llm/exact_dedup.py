"""Find and drop duplicate documents with byte-identical text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    sha2,
)

from tweetlens.llm import corpus
from tweetlens.llm.text_index import TextIndex
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.filesystem import FileSystemClient
from tweetlens.support.scratch import create_workspace


def find_exact_duplicates(
    documents: DataFrame, index: TextIndex | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key``.

    Each duplicate group keeps the row with the largest id. The documents are added to ``index``, which defaults to a
    temporary one. Reuse the same index across incremental batches to include earlier batches in the groups.

    Null text is treated as an empty string, and long texts are compared in full. Null ids rank lowest. If several rows
    share the text and the largest id, exactly one of them is kept. Extra columns are ignored, and empty input
    returns no rows.
    """
    if index is None:
        spark = documents.sparkSession
        index_dir = create_workspace(spark, "text-index")
        result_df = find_exact_duplicates(documents, TextIndex(spark, index_dir))
        FileSystemClient(spark).remove_scratch_folder(index_dir)
        return result_df

    index.add(documents)
    keyed_df = documents.select(
        corpus.document_key(),
        corpus.text_bytes(),
        sha2(corpus.text(), 256).alias("text_sha256"),
    )
    # Materialize so that the generated row ids are stable across both uses below.
    members = corpus.store(
        index.look_up(keyed_df).withColumn("row", monotonically_increasing_id())
    )
    has_kept_id = col("key.doc_id").eqNullSafe(col("keep_id"))
    ties = (
        members.filter(has_kept_id)
        .groupBy("key")
        .agg(F.min("row").alias("winner"), count("*").alias("rivals"))
    )
    is_kept = has_kept_id & (col("row") == coalesce("winner", "row"))
    return join_aggregate(
        members, ties.filter(col("rivals") > 1), ["key"], "left"
    ).select(
        "key.doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(
    documents: DataFrame, index: TextIndex | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return corpus.select_one_per_key(
        documents, find_exact_duplicates(documents, index).filter("kept").select("key")
    )
