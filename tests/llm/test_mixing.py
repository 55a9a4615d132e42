"""Test that source targets respect the weights and epoch caps, and that sampled documents meet those targets."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    ascii_words,
    sorted_rows,
    corpus,
    generate_text,
)
from tweetlens.llm import knapsack, mixing
from tweetlens.support.session import create_small_df

RECIPE = mixing.MixConfig(budget_share=1.5, max_epochs=2)
SOURCES = ["B", "a", "a", "a", "b", "b", "é", None]
ROWS = [
    (i, generate_text(i, 9 if i % 3 else 1 + i % 61), None, SOURCES[i % 8])
    for i in range(800)
]


def reference_targets(rows):
    word_counts = Counter()
    for _, text, _, source in rows:
        word_counts[source] += len(ascii_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, budget, targets = (
        dict(zip(sorted_sources, [5, 2, 1] * 9)),
        1.5 * word_counts.total(),
        {},
    )
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * word_counts[source]
            for source, share in shares.items()
            if share > 2 * word_counts[source]
        }
        if not capped:
            return targets | shares
        targets, budget = targets | capped, budget - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def make_mix_plan(docs, config=RECIPE):
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs, (5, 2, 1)), config)


def test_each_source_meets_target_word_count(spark):
    totals = (
        make_mix_plan(corpus(spark, ROWS))
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("copies"))
        .collect()
    )
    assert {source: target for source, target, *_ in totals} == pytest.approx(
        reference_targets(ROWS)
    )
    assert all(
        sampled_words == round(target) and max_copies <= 2
        for _, target, sampled_words, max_copies in totals
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = corpus(spark, ROWS)
    plan = sorted_rows(make_mix_plan(docs))
    assert sorted_rows(make_mix_plan(docs.repartition(5))) == plan
    assert sorted_rows(make_mix_plan(docs, mixing.MixConfig(1.5, 2, seed=1))) != plan


def test_mix_matches_plan_on_edge_case_rows(spark):
    rows = [*ROWS[:80], *EDGE_CASE_ROWS, (999, None, None, "wordless")]
    docs = corpus(spark, rows)
    plan = make_mix_plan(docs).collect()
    assert sorted_rows((row.doc_id, row["size"]) for row in plan) == sorted_rows(
        (row[0], len(ascii_words(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        reference_targets(rows)
    )

    mixed_df = mixing.mix(docs, mixing.cyclic_weights(docs, (5, 2, 1)), RECIPE)
    assert mixed_df.columns == docs.columns
    assert sorted_rows(mixed_df.select("doc_id")) == sorted_rows(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_excludes_sources_without_weight_and_enforces_epoch_cap(spark):
    weights_df = create_small_df(
        spark, [("a", 1.0), ("b", 0.0), ("B", None)], "source string, weight double"
    )
    plan_df = mixing.plan_mix(corpus(spark, ROWS), weights_df, RECIPE)
    assert sorted_rows(
        plan_df.filter("taken > 0").select("source", "copies").distinct()
    ) == [("a", 2)]


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_bounded_subset_sum_is_optimal(histogram, budget):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    totals = {
        int(lengths @ candidate)
        for candidate in product(*(range(count + 1) for count in counts))
    }
    selected_counts = knapsack.bounded_subset_sum(lengths, counts, budget, seed=0)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == max(
        total for total in totals if total <= budget
    )


def test_allocates_large_budget_exactly_without_length_bias():
    lengths = np.arange(1, 20_001)
    counts = np.full(20_000, 50_000)
    budget = int(lengths @ counts * 0.37)
    selected_counts = knapsack.allocate_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts[1000:] / 50_000 == pytest.approx(0.37, abs=0.002)


def test_empty_table(spark):
    assert make_mix_plan(corpus(spark, [])).isEmpty()
