"""Test that the compression classifier classifies held-out texts correctly and scores every input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tests.llm.samples import EDGE_CASE_ROWS, sorted_rows, corpus, generate_text
from tweetlens.llm import queries
from tweetlens.llm.compression_quality import CompressionClassifier, sample_examples
from tweetlens.support.session import create_small_df


def make_quality_examples(ids):
    """Generate ``(doc_id, text)`` rows, corrupting the text when the id is a multiple of four."""
    return [
        (
            i,
            (
                generate_text(i, 80)
                if i % 4
                else generate_text(i, 80).upper().replace(" ", "$$$ ")
            ),
        )
        for i in ids
    ]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def test_scores_unseen_and_edge_case_texts(spark):
    labels_df = make_labels_df(
        spark, [(i, int(i % 4 > 0)) for i in [*range(200), 901, 902, 907]]
    )
    classifier = CompressionClassifier.fit(
        sample_examples(
            corpus(spark, make_quality_examples(range(200)) + EDGE_CASE_ROWS), labels_df
        )
    )

    unseen_results = classifier.score(
        corpus(spark, make_quality_examples(range(300, 400)))
    ).collect()
    assert all(
        row.score > 0.8 if row.doc_id % 4 else row.score < 0.2 for row in unseen_results
    )

    edge_case_results = classifier.score(corpus(spark, EDGE_CASE_ROWS)).collect()
    scores = {row.doc_id: row.score for row in edge_case_results}
    assert sorted_rows((row.doc_id,) for row in edge_case_results) == sorted_rows(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in edge_case_results)
    assert scores[901] == scores[902]


def test_sample_is_capped_and_weights_preserve_label_distribution(spark):
    noisy_labels = [(0, 1), (1, 1), (2, None), (None, 1), (5000, 0), (3, 7)]
    labels_df = make_labels_df(
        spark, [(i, int(i % 4 > 0)) for i in range(200)] + noisy_labels
    )
    examples_df = sample_examples(
        corpus(spark, make_quality_examples(range(200))), labels_df, per_label=10
    )
    totals = sorted_rows(examples_df.groupBy("label").agg(count("*"), F.sum("weight")))
    assert totals == [(0, 10, pytest.approx(49)), (1, 10, pytest.approx(150))]


def test_score_defaults_to_half_without_labels(spark):
    classifier = CompressionClassifier.fit(
        sample_examples(corpus(spark, []), make_labels_df(spark, []))
    )
    assert classifier.score(corpus(spark, [])).isEmpty()
    assert sorted_rows(
        classifier.score(corpus(spark, [(1, "text")])).select("score")
    ) == [(0.5,)]


def test_held_out_recall_on_sample_tables(spark, data_dir):
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recall = dict(
        labeled_df.groupBy("quality")
        .agg(expr("avg(int(quality = predicted))"))
        .collect()
    )
    assert recall[1] > 0.95
    assert recall[0] > 0.75


def test_classifier_save_load_round_trip(spark, tmp_path):
    classifier = CompressionClassifier([bytes(range(256)), b""], (0.1, -2.5, 1 / 3))
    classifier.save(spark, str(tmp_path))
    assert CompressionClassifier.load(spark, str(tmp_path)) == classifier
