"""Test the character models against reference Kneser-Ney, and language detection and rejection on held-out texts."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    SYLLABLES_BY_LANGUAGE,
    EDGE_CASE_ROWS,
    sorted_rows,
    corpus,
    generate_text,
)
from tweetlens.llm import kneser_ney, queries
from tweetlens.llm.language import LanguageIdentifier
from tweetlens.support.session import create_small_df

COUNTS_SCHEMA = "lang string, gram string, occurrences long"
LANGUAGES = sorted(SYLLABLES_BY_LANGUAGE)
EXAMPLES = [
    (i, generate_text(i, 5 + i % 90, LANGUAGES[i % 3]), LANGUAGES[i % 3])
    for i in range(900)
] + EDGE_CASE_ROWS
TRAINING_TEXT = f"  {generate_text(1, 60)} "
TRIGRAMS = Counter(TRAINING_TEXT[i : i + 3] for i in range(len(TRAINING_TEXT) - 2))


def reference_probability(ngram):
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    higher_order_ngrams = {trigram[-len(ngram) - 1 :] for trigram in TRIGRAMS}
    counts = (
        TRIGRAMS
        if len(ngram) == 3
        else Counter(extended[1:] for extended in higher_order_ngrams)
    )
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / (n1 + 2 * n2 or 1), 0.1), 0.9)
    successor_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    lower_order_prob = reference_probability(ngram[1:])
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def fit_trigram_models(spark, broadcast_grams, **scales):
    rows = [
        (lang, ngram, count * scale)
        for lang, scale in scales.items()
        for ngram, count in TRIGRAMS.items()
    ]
    return kneser_ney.CharacterModels.estimate(
        create_small_df(spark, rows, COUNTS_SCHEMA), 3, broadcast_grams
    )


@pytest.mark.parametrize("broadcast_grams", [10_000, 40, 0])
def test_cross_entropy_matches_reference_for_any_broadcast_limit(
    spark, broadcast_grams
):
    texts = [
        f"  {generate_text(2, 30)} ",
        f"  {generate_text(3, 10, 'cc')} ",
        "   ",
        "  th𝔞 ",
    ]
    surprisals = [
        [-np.log2(reference_probability(text[i : i + 3])) for i in range(len(text) - 2)]
        for text in texts
    ]
    texts_df = create_small_df(
        spark, list(enumerate(texts)), "number long, text string"
    )
    actual = (
        fit_trigram_models(spark, broadcast_grams, aa=1)
        .cross_entropies(texts_df)
        .orderBy("number")
        .collect()
    )
    assert [row.entropies[0] for row in actual] == pytest.approx(
        [np.mean(bits) for bits in surprisals]
    )


def test_broadcast_model_is_bounded_and_normalized(spark):
    (model,), _ = fit_trigram_models(spark, 40, aa=1).frequent.value
    assert 0 < len(model[0][0]) <= 40
    ngrams = np.array(
        [
            [ord("t"), ord("h"), code_point]
            for code_point in range(kneser_ney.ALPHABET_SIZE)
        ],
        np.uint32,
    )
    assert kneser_ney.ngram_probabilities(model, ngrams).sum() == pytest.approx(1)


def test_low_resource_language_gets_equal_broadcast_share(spark):
    (high_resource_model, low_resource_model), _ = fit_trigram_models(
        spark, 40, aa=10**6, bb=1
    ).frequent.value
    assert high_resource_model[0][0].tolist() == low_resource_model[0][0].tolist() != []


def test_preserves_ngrams_across_batch_boundaries():
    texts = ["ab" * 700_000, "xyz", "c" * 900_000]
    text_indices = np.concatenate(
        [text_indices for _, _, text_indices in kneser_ney.iter_ngram_batches(texts, 3)]
    )
    assert np.bincount(text_indices).tolist() == [len(text) - 2 for text in texts]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(corpus(spark, EXAMPLES))


@pytest.fixture(scope="module")
def sparing(spark):
    return LanguageIdentifier.fit(corpus(spark, EXAMPLES), broadcast_grams=300)


def test_save_load_preserves_predictions(spark, sparing, tmp_path):
    docs = corpus(spark, [(1, generate_text(1, 2, "bb")), (2, "unheard of"), (3, None)])
    with pytest.raises(FileNotFoundError):
        LanguageIdentifier.load(spark, str(tmp_path))
    sparing.save(str(tmp_path))
    predictions = sorted_rows(
        LanguageIdentifier.load(spark, str(tmp_path)).identify(docs)
    )
    assert predictions == [
        pytest.approx(row) for row in sorted_rows(sparing.identify(docs))
    ]


def test_joined_and_broadcast_contexts_give_same_entropies(spark, identifier, sparing):
    texts = [
        f"   {generate_text(i, 300_000 if i == 4 else 9, LANGUAGES[i % 3])} "
        for i in range(12)
    ]
    texts_df = create_small_df(
        spark, list(enumerate(texts)), "number long, text string"
    )
    joined_entropies, broadcast_entropies = (
        np.array(
            [
                row.entropies
                for row in fitted.models.cross_entropies(texts_df)
                .orderBy("number")
                .collect()
            ]
        )
        for fitted in (sparing, identifier)
    )
    assert identifier.models.rare.isEmpty() and not sparing.models.rare.isEmpty()
    assert joined_entropies == pytest.approx(broadcast_entropies)
    assert sparing.max_deviation == pytest.approx(identifier.max_deviation)


def test_final_model_includes_calibration_texts(spark):
    letters = [chr(0x4E00 + i) for i in range(100)]
    fitted = LanguageIdentifier.fit(
        corpus(spark, [(i, letter, "zh") for i, letter in enumerate(letters)])
    )
    (model,), _ = fitted.models.frequent.value
    assert fitted.max_deviation is not None
    assert (
        len(
            set(
                kneser_ney.ngram_probabilities(
                    model, np.array([[ord(letter)] for letter in letters], np.uint32)
                )
            )
        )
        == 1
    )


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    rows = [
        (i, generate_text(5000 + i, 20, LANGUAGES[i % 3]).upper(), "misleading")
        for i in range(90)
    ]
    rows += [
        (100, "the quick brown fox jumps over a lazy dog"),
        (101, "совсем другой язык"),
    ]
    rows += [(102, generate_text(1, 200, "aa") + " " + generate_text(2, 2000, "bb"))]
    predictions = {
        row.doc_id: row for row in identifier.identify(corpus(spark, rows)).collect()
    }
    assert all(
        predictions[i].nearest == LANGUAGES[i % 3] and predictions[i].score > 0.9
        for i in range(90)
    )
    assert sum(predictions[i].rejected for i in range(90)) <= 6
    assert [
        (predictions[i].language, predictions[i].nearest in LANGUAGES)
        for i in (100, 101)
    ] == [("und", True)] * 2
    assert predictions[102].nearest == "bb"


def test_edge_case_rows(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (1, "12 !? ́")]
    predictions = identifier.identify(corpus(spark, rows)).collect()
    assert sorted_rows(
        (row.doc_id, row.nearest != "und") for row in predictions
    ) == sorted_rows((row[0], any(map(str.isalpha, row[1] or ""))) for row in rows)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_fits_one_example_per_language_and_breaks_ties_alphabetically(spark):
    docs = corpus(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert (
        sorted_rows(
            LanguageIdentifier.fit(docs).identify(docs).select("nearest", "score")
        )
        == [("yy", 0.5)] * 2
    )


def test_empty_table(spark):
    empty_identifier = LanguageIdentifier.fit(corpus(spark, []))
    assert empty_identifier.identify(corpus(spark, [])).isEmpty()
    assert sorted_rows(
        empty_identifier.identify(corpus(spark, [(1, "word")])).select(
            "language", "score"
        )
    ) == [("und", 0.0)]


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    held_out_df = queries.detect_languages(spark, data_dir).filter("held_out")
    accuracy_df = held_out_df.join(
        queries.read_documents(spark, data_dir), "doc_id"
    ).selectExpr("avg(int(lang = lang_pred))")
    assert accuracy_df.first()[0] > 0.98
