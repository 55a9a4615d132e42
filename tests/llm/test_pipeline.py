"""Test the corpus pipeline end to end, checking each stage from raw documents to token ids."""

from collections import Counter
from unittest.mock import patch

import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    replace_random_words,
    generate_text,
)
from tweetlens.support.scratch import materialize


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks before each materialization."""
    jsc = spark.sparkContext._jsc

    def materialize_after_executor_loss(df):
        block_manager = jsc.sc().env().blockManager()
        map_output_tracker = jsc.sc().env().mapOutputTracker()
        map_output_tracker.removeOutputsOnExecutor(
            block_manager.blockManagerId().executorId()
        )
        for rdd_id in jsc.getPersistentRDDs():
            block_manager.removeRdd(rdd_id)
        return materialize(df)

    with patch("tweetlens.llm.corpus.materialize", materialize_after_executor_loss):
        yield


def test_each_stage_outputs_expected_documents(spark, tmp_path, losing_executors):
    clean_rows = [(i, generate_text(i, 80), "aa", f"source{i % 4}") for i in range(60)]
    dirty_rows = [
        (100, "too short"),
        (101, "spam " * 50),
        (102, clean_rows[0][1]),
        (103, replace_random_words(clean_rows[1][1], 1, 1)),
    ]
    input_docs = docs = corpus(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    valid_ids = Counter(
        [*range(60), 102, 103, 904, 907, 907, 907, 908, 908, None, None, -(2**63)]
    )
    assert ids_by_stage["quality_rules"] == valid_ids
    assert ids_by_stage["exact_dedup"] == valid_ids - Counter([0, 907, 907])
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - Counter([103])
    assert (
        ids_by_stage["near_dedup"]
        != ids_by_stage["mix_sources"]
        <= ids_by_stage["near_dedup"] + ids_by_stage["near_dedup"]
    )
    assert ids_by_stage["encode_pieces"] == ids_by_stage["mix_sources"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
