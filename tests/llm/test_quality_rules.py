"""Tests for text quality metrics and host filtering by Bayesian-smoothed failure rate."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, try_parse_url

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    ascii_words,
    sorted_rows,
    corpus,
    generate_text,
)
from tweetlens.llm import quality_rules
from tweetlens.support.session import create_small_df


def reference_metrics(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    noisy_rows = [
        (i, "".join(rng.choices(["a ", "a ", "é#\t", "\n", "a\r\n", "b "], k=i)))
        for i in range(120)
    ]
    rows = [*noisy_rows, *EDGE_CASE_ROWS, (1000, "w " * 6), (1001, "w " * 5)]
    result = quality_rules.evaluate_documents(corpus(spark, rows))
    assert sorted_rows(
        result.select("doc_id", *quality_rules.METRIC_COLUMNS, "base_failed")
    ) == sorted_rows((row[0], *reference_metrics(row[1])) for row in rows)
    assert result.filter("base_failed AND kept").isEmpty()


def test_value_at_threshold_passes(spark):
    repeated_phrase = "aa bb cc dd ee " * 2
    filler = [f"word{i}" for i in range(40)]
    rows = [
        (1, " ".join(filler[:10])),
        (2, " ".join(filler[:9])),
        (3, repeated_phrase + " ".join(filler)),
    ]
    rows += [(4, repeated_phrase + " ".join(filler[:39])), (5, "### ".join(filler))]
    result = quality_rules.evaluate_documents(corpus(spark, rows)).select(
        "doc_id", "failed_rules"
    )
    assert sorted_rows(result) == [
        (1, ""),
        (2, "too_short"),
        (3, ""),
        (4, "repetitive"),
        (5, "symbol_heavy"),
    ]


def test_blocks_only_hosts_with_high_smoothed_failure_rate(spark):
    hosts = [(f"https://site{i}.example/", 30, 3) for i in range(10)]
    hosts += [
        ("https://farm.example/", 60, 55),
        ("https://tiny.example/", 3, 2),
        (None, 60, 55),
    ]
    texts = [
        ("junk" if i < failures else generate_text(i, 30), url)
        for url, size, failures in hosts
        for i in range(size)
    ]
    documents = corpus(
        spark, [(i, text, None, url) for i, (text, url) in enumerate(texts)]
    )
    host = try_parse_url("source", lit("HOST"))

    evaluated_df = quality_rules.evaluate_documents(documents, host)
    assert sorted_rows(
        evaluated_df.filter("host_blocked").select("host").distinct()
    ) == sorted_rows([("farm.example",), (None,)])
    filtered_df = quality_rules.drop_rejected(documents, host)
    assert filtered_df.columns == documents.columns
    assert filtered_df.count() == 10 * 27 + 1


def test_fit_beta_prior_recovers_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    hosts = create_small_df(
        spark,
        list(zip(sizes.tolist(), failures.tolist())),
        "documents long, failed long",
    )
    assert quality_rules.fit_beta_prior(hosts) == pytest.approx((0.2, 20), rel=0.1)


def test_empty_table(spark):
    assert quality_rules.drop_rejected(corpus(spark, [])).isEmpty()
