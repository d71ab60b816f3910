"""Tests for the string kernel against its definition and for language identification on held-out documents."""

import numpy as np
import pytest

from riskloom.llm import language_id, queries
from riskloom.llm.language_id import (
    LanguageClassifier,
    NgramMatrix,
    fit_language_classifier,
)
from riskloom.llm.rows import sample_by_label
from tests.llm.corpora import make_edge_case_rows, prose

# Syllables used to generate text in each synthetic language.
SYLLABLES = {
    "aa": "ba do ki lu me no",
    "bb": "schi tor ung ei ba",
    "cc": "жи ло ва ст ко",
}


def test_landmark_products_match_normalised_presence_kernel():
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    texts = [
        "a",
        "Abab abab",
        "漢字かな",
        *[prose(1, 30, syllables) for syllables in SYLLABLES.values()],
    ]
    kernel = [
        [len(x & y) / np.sqrt(len(x) * len(y)) for y in map(extract_ngrams, texts)]
        for x in map(extract_ngrams, texts)
    ]
    np.testing.assert_allclose(
        NgramMatrix.of_landmarks(texts, 4).product(texts), kernel, atol=0.01
    )


def test_hash_ngrams_preserves_ngrams_across_slice_boundaries(monkeypatch):
    expected = language_id.hash_ngrams(prose(1), 4)
    monkeypatch.setattr(language_id, "SLICE_SIZE", 7)
    assert np.array_equal(language_id.hash_ngrams(prose(1), 4), expected)


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    predictions = (
        queries.language_predictions(spark, corpus_dir)
        .toPandas()
        .join(corpus, "doc_id")
    )
    assert len(predictions) == len(corpus) and predictions.score.between(0, 1).all()
    assert predictions.held_out.mean() == pytest.approx(0.25, abs=0.03)
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99


def test_bounded_sample_retains_rare_language(documents):
    languages = enumerate(["aa"] * 400 + ["bb"] * 40 + ["cc"] * 2)
    docs = documents(
        {"doc_id": n, "text": prose(n, 30, SYLLABLES[lang]), "lang": lang}
        for n, lang in languages
    )
    sample_df = sample_by_label(docs, docs.withColumnRenamed("lang", "label"), 30)
    assert set(sample_df.groupBy("label", "weight").count().collect()) == {
        ("aa", 40, 10),
        ("bb", 4, 10),
        ("cc", 1, 2),
    }
    unseen_df = documents(
        [prose(999, 8, syllables) for syllables in SYLLABLES.values()]
    )
    predictions_df = unseen_df.select(
        fit_language_classifier(docs, max_documents=30, landmarks=9).predict("text")[
            "language"
        ]
    )
    assert [language for (language,) in predictions_df.collect()] == list(SYLLABLES)


def test_tie_resolves_to_first_language(documents):
    classifier = LanguageClassifier(
        ["aa", "bb"], NgramMatrix.of_landmarks(["same", "same"], 4)
    )
    assert documents(["same"]).select(classifier.predict("text")).first()[0] == (
        "aa",
        pytest.approx(1),
    )


def test_handles_edge_case_rows_and_empty_training_set(odd_docs, documents):
    predictions = odd_docs.select(
        "text", fit_language_classifier(odd_docs).predict("text")
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for text, (language, score) in predictions:
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            (language in ("xx", "yy") and 0 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )
    untrained_prediction = fit_language_classifier(documents([])).predict("text")
    assert (
        set(odd_docs.select(untrained_prediction).collect()) == {(("und", 0),)}
        and documents([]).select(untrained_prediction).isEmpty()
    )
