"""Test that recurring line templates are removed regardless of field values and other lines are preserved."""

from tests.llm.samples import EDGE_CASE_ROWS, sorted_rows, corpus, generate_text
from tweetlens.llm.line_templates import drop_recurring_lines

NAMES = "Ada Ben Cleo Dov Eve Finn Gus Hana".split()


def run_line_removal(spark, texts):
    result_df = drop_recurring_lines(corpus(spark, list(enumerate(texts))))
    return [row.text for row in result_df.orderBy("doc_id").collect()]


def test_removes_fixed_and_variable_boilerplate(spark):
    bodies = [
        f"{generate_text(i, 12)}\n\n  {generate_text(100 + i, 9)}\r\n" for i in range(8)
    ]
    texts = [
        f"Skip  to content\nThis entry was written by {name} and has {i} replies\n{body}\nPage {i} of 8"
        for i, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    assert run_line_removal(spark, texts) == bodies


def test_detects_template_fields_with_frequent_values(spark):
    texts = [
        f"This story was told by {name_a} and then retold by {name_b}"
        for name_a in NAMES
        for name_b in NAMES
    ]
    assert set(run_line_removal(spark, texts)) == {""}


def test_keeps_lines_that_only_share_a_leaf_node(spark):
    texts = [f"It was the {generate_text(i, 7)}" for i in range(300)]
    texts += [f"Over to you {name}" for name in NAMES] + [
        f"{i} {i * 7} {i * 9}" for i in range(9)
    ]
    assert run_line_removal(spark, texts) == texts


def test_line_frequency_counts_distinct_texts(spark):
    texts = [
        "twice\na",
        "twice\nb",
        "own\nown\nown\nown",
        *["a copied text"] * 5,
        "thrice\nc",
        "d\nthrice",
        "thrice",
    ]
    assert run_line_removal(spark, texts) == [*texts[:-3], "c", "d", ""]


def test_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text}\nAll rights reserved.")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    result_df = drop_recurring_lines(corpus(spark, rows))
    assert sorted_rows(result_df.drop("n_lines")) == sorted_rows(
        (doc_id, text, int(bool(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_empty_table(spark):
    assert drop_recurring_lines(corpus(spark, [])).isEmpty()
