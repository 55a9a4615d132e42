"""Test that rule-based PII spans match the reference regexes and that the learned model adds plausible spans.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_max, col, size

from tests.llm.samples import EDGE_CASE_ROWS, sorted_rows, corpus, generate_text
from tweetlens.llm import personal_data, queries

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@x.y",
    ".",
    ".",
    "-",
    " ",
    "+",
    "(",
    "_",
    "1",
    "25",
    "256",
    "0001",
    "😀",
    "\n",
    "1.2.3.4",
]
FRAGMENTS += ["4111111111111111", "4111 1111-1111 1112", "+49 (30) 123", "4567"]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_summary(text):
    spans = {
        pii_type: [
            f"{pii_type}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    }
    return (
        *map(len, spans.values()),
        hashlib.sha256(",".join(sum(spans.values(), [])).encode()).hexdigest(),
    )


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 40))) for i in range(1500)]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.pii_spans(spark, str(tmp_path)).drop("spans")
    assert sorted_rows(result_df) == sorted_rows(
        (doc_id, *reference_summary(text)) for doc_id, text in rows
    )


def redact_texts(spark, texts):
    pii_df = personal_data.find_personal_data(corpus(spark, list(enumerate(texts))))
    redacted_col = personal_data.redact(col("text"), col("spans"), "#")
    return [text for (text,) in pii_df.orderBy("doc_id").select(redacted_col).collect()]


def test_labeling_functions_detect_pii_without_false_positives(spark):
    cases = {
        "﻿😀 mail a@b.org, 10.0.0.1@c.de é": "﻿😀 mail #, # é",
        "Please ask John Smith or Dr. Xan Qor.": "Please ask # or Dr. #.",
        "She lives at 12 Elm Street and was born on 03.04.1980.": "She lives at # and was born on #.",
        "Call (212) 555-0100, SSN 123-45-6789": "Call #, SSN #",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "#"',
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN #",
    }
    non_pii_texts = [
        "commit 0123456789abcdef0123456789abcdef",
        "New York and the Apache License",
        "version 1.2.3.400",
    ]
    non_pii_texts += [
        "released on 03.04.1980",
        "order 4111111111111112",
        generate_text(1, 300),
        "",
        None,
    ]
    assert redact_texts(spark, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_classifier_generalizes_to_span_without_votes(spark):
    background_texts = [f"see {generate_text(i, 2).title()}" for i in range(4000)]
    honorific_texts = [f"{generate_text(i, 3)} dr med Xan Qor" for i in range(400)]
    candidates_df = personal_data.classify_candidates(
        corpus(
            spark, list(enumerate(["med Xan Qor", *background_texts, *honorific_texts]))
        )
    )
    unlabeled_probs = {
        row.key.doc_id: row.probability
        for row in candidates_df.collect()
        if not any(row.votes)
    }
    assert unlabeled_probs.pop(0) > 4 * max(unlabeled_probs.values())


def test_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_accuracies, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    pattern_counts = Counter(map(tuple, votes))
    fitted_accuracies = personal_data.fit_accuracies(
        np.array(list(pattern_counts)), np.array(list(pattern_counts.values()))
    )
    assert fitted_accuracies == pytest.approx(true_accuracies, abs=0.02)


def test_edge_case_rows_and_adversarial_texts(spark):
    rows = [(doc_id, text and f"{text} a@b.org") for doc_id, text, *_ in EDGE_CASE_ROWS]
    rows += [
        (1, "7" * 200_000 + " a@b.org"),
        (2, "a@b" + ".c" * 100_000),
        (3, "1 " * 100_000 + "a@b.org"),
    ]
    pii_df = personal_data.find_personal_data(
        corpus(spark, [*rows, (4, "é a@b.org" * 20_000)])
    )
    span_stats_df = pii_df.select("doc_id", size("spans"), array_max("spans.end"))
    expected = [
        (doc_id, 1, len(text)) if text else (doc_id, 0, None) for doc_id, text in rows
    ]
    assert sorted_rows(span_stats_df) == sorted_rows([*expected, (4, 20_000, 180_000)])


def test_empty_table(spark):
    assert personal_data.find_personal_data(corpus(spark, [])).isEmpty()
