"""Test that the text index finds exact duplicates correctly despite hash collisions and bucket splits."""

import hashlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import raise_error

from tests.llm.samples import EDGE_CASE_ROWS, sorted_rows, corpus, generate_text
from tweetlens.llm import exact_dedup, queries
from tweetlens.llm.text_index import (
    Bucket,
    TextIndex,
    build_directory,
    split_oversized_buckets,
)

ROWS = [(i, "hot" if i % 3 == 0 else generate_text(i % 140, 12)) for i in range(400)]
ROWS += [
    (500, "Hot"),
    (501, "hot "),
    (None, "hot"),
    (None, "alone"),
    (None, "alone"),
    *EDGE_CASE_ROWS,
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("hash_bits", [64, 6])
def test_groups_match_brute_force(spark, tmp_path, hash_bits):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=100_000, hash_bits=hash_bits)
    assert sorted_rows(
        exact_dedup.find_exact_duplicates(corpus(spark, ROWS), index).drop("key")
    ) == sorted_rows(reference_exact_dedup(ROWS))
    assert len(index.buckets()) > 2


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = corpus(spark, ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        (row[0],) for row in reference_exact_dedup(ROWS) if row[3]
    )


def test_splits_only_oversized_buckets_and_doubles_directory():
    bucket_sizes = split_oversized_buckets(
        [Bucket(0, 0)], np.array([9, 9, 1, 1, 1, 1, 1, 1]), capacity=10
    )
    assert bucket_sizes == {
        Bucket(3, 0): 9,
        Bucket(3, 1): 9,
        Bucket(2, 1): 2,
        Bucket(1, 1): 4,
    }
    assert build_directory(sorted(bucket_sizes)).tolist() == [2, 3, 1, 1, 0, 0, 0, 0]


def test_incremental_batch_rewrites_only_affected_buckets(spark, tmp_path):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=3000)

    open_index().add(corpus(spark, ROWS[:400]))
    initial_buckets = set(open_index().buckets())
    with pytest.raises(Exception, match="broken"):
        open_index().add(
            corpus(spark, ROWS[:400]).withColumn("doc_id", raise_error("broken"))
        )

    result_df = exact_dedup.find_exact_duplicates(
        corpus(spark, [(-1, "hot")]), open_index()
    )
    assert sorted_rows(result_df.select("keep_id", "group_size", "kept")) == [
        (399, 135, False)
    ]
    assert len(initial_buckets) > 4
    assert len(initial_buckets - set(open_index().buckets())) == 1


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted_rows(queries.exact_copies(spark, data_dir)) == sorted_rows(expected)


def test_empty_table(spark):
    assert exact_dedup.drop_exact_duplicates(corpus(spark, [])).isEmpty()
