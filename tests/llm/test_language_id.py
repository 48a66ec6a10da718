"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from courtside.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

# Imbalanced classes: one language has nearly all the documents and gets downsampled.
LABELLED_ROWS = [
    (n, generate_prose(n, 120, language), language)
    for n, language in enumerate(["aa"] * 500 + ["bb", "cc"] * 25)
]


def fit_test_model(spark, rows):
    docs = with_colliding_columns(documents(spark, rows))
    return fit_language_identifier(
        docs, sample_bytes=150_000, passages_per_language=3000
    )


def predict_languages(spark, model, texts):
    predictions = identify_languages(documents(spark, enumerate(texts)), model)
    return [
        row[1:]
        for row in sorted(
            collect_rows(predictions, "doc_id", "lang_pred", "score", "accepted")
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(
        spark,
        LABELLED_ROWS + make_edge_case_rows() + [(-1, None, "dd"), (-2, "12 34", "dd")],
    )


@pytest.mark.parametrize(("n_words", "accuracy"), [(2, 0.95), (40, 1.0)])
def test_held_out_accuracy(spark, model, n_words, accuracy):
    labels = [*LANGUAGES] * 60
    predictions = predict_languages(
        spark,
        model,
        [generate_prose(-n, n_words, language) for n, language in enumerate(labels)],
    )
    assert (
        np.mean(
            [
                row[0] == language and row[2]
                for row, language in zip(predictions, labels)
            ]
        )
        >= accuracy
    )


def test_uses_full_text_and_rejects_unseen_script(spark, model):
    mixed_text = f"{generate_prose(1, 2000, 'aa')} {generate_prose(1, 20_000, 'cc')}"
    mixed_pred, cyrillic_pred = predict_languages(
        spark, model, [mixed_text, "Съешь же ещё этих мягких французских булок " * 20]
    )
    assert (mixed_pred[0], cyrillic_pred[0] in LANGUAGES, cyrillic_pred[2]) == (
        "cc",
        True,
        False,
    )


def test_scores_are_calibrated_for_indistinguishable_labels(spark):
    rows = [
        (
            n,
            generate_prose(n, 60, "bb" if n % 3 == 0 else "aa"),
            ["bb", "a1", "a2"][n % 3],
        )
        for n in range(300)
    ]
    predictions = predict_languages(
        spark,
        fit_test_model(spark, rows),
        [
            generate_prose(-n, 20, language)
            for language in ("aa", "bb")
            for n in range(100)
        ],
    )
    means = np.reshape([row[1:] for row in predictions], (2, 100, 2)).mean(axis=1)
    (ambiguous_score, ambiguous_accept_rate), (
        unambiguous_score,
        unambiguous_accept_rate,
    ) = means
    assert ambiguous_score < 0.65 and ambiguous_accept_rate < 0.1
    assert unambiguous_score > 0.9 and unambiguous_accept_rate > 0.9


def test_edge_case_rows_get_valid_predictions(spark, model):
    docs = with_colliding_columns(
        documents(spark, make_edge_case_rows()), "score", "lang_pred"
    )
    predictions = collect_rows(
        identify_languages(docs, model),
        "doc_id",
        "text",
        "lang_pred",
        "score",
        "accepted",
    )
    assert_same_rows([row[:2] for row in predictions], make_edge_case_rows())
    for _, text, language, score, accepted in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in LANGUAGES and 1 / 3 <= score <= 1
        else:
            assert (language, score, accepted) == ("und", 0.0, False)


def test_model_is_independent_of_row_order(spark, model):
    assert np.array_equal(
        fit_test_model(spark, LABELLED_ROWS[::-1]).embeddings, model.embeddings
    )


def test_handles_single_label_and_unlabelled_training_data(spark):
    assert predict_languages(
        spark, fit_test_model(spark, [(1, "a", "aa")]), ["a", None]
    ) == [("aa", 1.0, True), ("und", 0.0, False)]
    assert predict_languages(spark, fit_test_model(spark, [(1, "a", None)]), ["a"]) == [
        ("und", 0.0, False)
    ]
