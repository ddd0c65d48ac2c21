"""Test language identification on held-out texts."""

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    generate_edge_case_documents,
    generate_text,
)
from tripyard.llm.language_id import NgramVectorizer, fit_language_model, with_language

LANGUAGES = list(SYLLABLES)
TRAINING_ROWS = [
    (n, generate_text(n, 20 + 7 * n, lang), lang, "s")
    for n, lang in enumerate(LANGUAGES * 25)
]


def test_kernel_counts_shared_ngrams_once():
    first = "banana bandana"
    second = "a band of bananas"
    ngrams = [
        {f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)}
        for text in (first, second)
    ]
    [(_, _, vectors)] = NgramVectorizer(3).batches(
        [first.upper().encode(), second.encode()]
    )
    similarity = len(ngrams[0] & ngrams[1]) / (len(ngrams[0]) * len(ngrams[1])) ** 0.5
    assert vectors @ vectors.T == pytest.approx(
        np.array([[1, similarity], [similarity, 1]]), abs=1e-5
    )


def test_identifies_held_out_texts_of_any_length(frame, as_if_large):
    noise = [
        (None, None, "xx", None),
        (1, "1234", "xx", None),
        (2, generate_text(2), None, None),
    ]
    model = fit_language_model(
        frame(TRAINING_ROWS + noise + TRAINING_ROWS[:1] * 50, DOCUMENTS_SCHEMA),
        20,
        landmarks=32,
    )
    assert model.languages == sorted(LANGUAGES) and len(model.landmarks) == 32
    labels = enumerate(LANGUAGES * 30)
    test_rows = [
        (n, generate_text(500 + n, 5 + n * n // 9, lang), lang, "s")
        for n, lang in labels
    ]
    mixed_language_row = (
        200,
        f"{generate_text(1, 400, 'fr')} {generate_text(1, 3000, 'de')}",
        "de",
        "s",
    )
    predictions = with_language(
        frame([*test_rows, mixed_language_row], DOCUMENTS_SCHEMA), model
    ).collect()
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in predictions)


def test_assigns_language_only_to_documents_with_letters(frame, odd_docs):
    training_df = odd_docs.unionByName(
        frame(TRAINING_ROWS, DOCUMENTS_SCHEMA), allowMissingColumns=True
    )
    rows = with_language(odd_docs, fit_language_model(training_df)).collect()
    assert len(rows) == len(generate_edge_case_documents())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_model_is_independent_of_ids_and_partitioning(frame):
    rekeyed_rows = [
        (1000 - doc_id, text, lang, "other") for doc_id, text, lang, _ in TRAINING_ROWS
    ]
    first = fit_language_model(frame(TRAINING_ROWS, DOCUMENTS_SCHEMA), 10, landmarks=16)
    second = fit_language_model(
        frame(rekeyed_rows, DOCUMENTS_SCHEMA).repartition(5), 10, landmarks=16
    )
    assert np.array_equal(first.coefficients, second.coefficients)


def test_predicts_undetermined_without_training_data(no_docs, texts):
    model = fit_language_model(no_docs)
    assert with_language(no_docs, model).collect() == []
    assert collect_sorted_rows(
        with_language(texts("words"), model), "lang_pred", "score"
    ) == [("und", 0.0)]
