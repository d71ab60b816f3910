"""Tests for Kneser-Ney smoothing against its formula and for toxicity detection on held-out documents.

The insults in these tests are synthetic.
"""

import random
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    fit_kneser_ney,
)
from tests.llm.corpora import sort_rows_null_safe, prose
from tests.support import roc_auc


def make_toxic_text(seed, *insults):
    words = prose(seed).split()
    for i, insult in enumerate(insults, start=1):
        words.insert(seed * i * 7 % len(words), insult)
    return " ".join(words)


def compute_smoothed_probabilities(counts):
    """Return smoothed probabilities indexed by (class, previous symbol, symbol), using only observed bigram counts."""
    flat_counts = counts.reshape(len(counts), -1)
    observed_cells = np.flatnonzero(flat_counts.sum(axis=0))
    tables = fit_kneser_ney(
        observed_cells, flat_counts[:, observed_cells], counts.shape[-1]
    )
    return np.exp(
        [table.look_up(np.arange(flat_counts.shape[1])) for table in tables]
    ).reshape(counts.shape)


@pytest.fixture(scope="module")
def model(documents):
    """Fit a model whose toxic examples contain variants of one stem or a phrase of individually benign words.

    One toxic example has many near-duplicates.
    """
    toxic_texts = [
        make_toxic_text(n, f"grobnik{'aeiou'[n % 5]}{'stn'[n % 3]}", "Grobniks!")
        for n in range(30)
    ]
    toxic_texts += [
        make_toxic_text(n, "soggy turnip", "soggy turnip") for n in range(30, 60)
    ]
    toxic_texts += [
        f"{make_toxic_text(60, 'grobnik', 'grobnik', 'daffodil')} copy{n}"
        for n in range(30)
    ]
    clean_texts = [make_toxic_text(n, "soggy", "turnip") for n in range(100, 400)]
    docs = documents(toxic_texts + clean_texts)
    return fit_toxicity(
        docs, docs.select("doc_id", (F.col("doc_id") < len(toxic_texts)).alias("toxic"))
    )


def test_probabilities_sum_to_one_and_back_off_to_shared_counts():
    counts = np.array(
        [[[4, 0, 0], [2, 0, 0], [0, 0, 0]], [[1, 3, 0], [0, 0, 0], [0, 0, 0]]]
    )
    probabilities = compute_smoothed_probabilities(counts)
    np.testing.assert_allclose(probabilities.sum(axis=2), 1)
    shared_prob = (1 - 0.75) / 3 + 0.75 * 2 / 3 / 3
    assert probabilities[0, 0, 1] == pytest.approx(0.75 / 4 * 0.75 / 2 * shared_prob)
    assert probabilities[1, 0, 1] == pytest.approx(
        (3 - 0.75) / 4 + 0.75 * 2 / 4 * ((1 - 0.75) / 2 + 0.75 * shared_prob)
    )


def test_flags_unseen_variants_and_phrases_but_not_benign_words_from_phrases_or_duplicates(
    model, documents
):
    terms_per_doc = [
        ["GROBNIKISH***"] * 2,
        ["soggy turnip"] * 2,
        ["soggy", "turnip"],
        ["daffodil"] * 2,
        [],
    ]
    filtered_df = drop_toxic(
        documents(
            [make_toxic_text(500 + n, *terms) for n, terms in enumerate(terms_per_doc)]
        ),
        model,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3, 4]


def test_flags_hundreds_of_distinct_insults_and_a_toxic_phrase(documents):
    # Use random strings to simulate unrelated insults.
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(600)]
    occurrences = [
        insult for _ in range(12) for insult in rng.sample(insults, len(insults))
    ]
    toxic_texts = [
        make_toxic_text(n, *occurrences[12 * n : 12 * n + 12]) for n in range(600)
    ]
    toxic_texts += [make_toxic_text(n, *["soggy turnip"] * 12) for n in range(600, 640)]
    docs = documents(
        toxic_texts + [make_toxic_text(n, "soggy", "turnip") for n in range(1000, 2800)]
    )
    fitted_model = fit_toxicity(
        docs, docs.select("doc_id", (F.col("doc_id") < len(toxic_texts)).alias("toxic"))
    )

    clean_texts = [make_toxic_text(n, "soggy", "turnip") for n in range(3000, 3050)]
    unseen_toxic_texts = [
        make_toxic_text(4000 + n, *[insult] * 12)
        for n, insult in enumerate([*insults, "soggy turnip"])
    ]
    filtered_df = drop_toxic(documents(clean_texts + unseen_toxic_texts), fitted_model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(len(clean_texts))
    )
    assert len(fitted_model.log_ratios.cells) < len(fitted_model.vocabulary) ** 2 / 100


def test_detects_toxicity_at_end_of_long_text(model, documents):
    assert drop_toxic(
        documents([prose(7, 50_000) + " grobnik ba" * 1500]), model
    ).isEmpty()


def test_drops_documents_with_score_equal_to_threshold(documents):
    untrained_model = ToxicityModel.untrained()
    docs = documents(["a text", None])
    assert (
        drop_toxic(docs, untrained_model, 0.5).count(),
        drop_toxic(docs, untrained_model, 0.51).count(),
    ) == (0, 2)


def test_detects_held_out_toxic_documents(spark, data_root):
    labels = pd.read_parquet(f"{data_root}/sf0.1/labels.parquet")
    scores = queries.toxicity_scores(spark, f"{data_root}/sf0.1").toPandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    held_out = scores[scores.held_out].merge(labels)
    flag_rates = held_out.groupby("toxic").predicted.mean()
    assert (
        roc_auc(held_out.score, held_out.toxic) > 0.95
        and flag_rates[1] > 0.9
        and flag_rates[0] < 0.01
    )


def test_preserves_edge_case_rows_and_scores_zero_with_single_class_or_empty_training_set(
    model, odd_docs, documents
):
    filtered_df = drop_toxic(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns and sort_rows_null_safe(
        filtered_df.collect()
    ) == sort_rows_null_safe(odd_docs.collect())
    assert drop_toxic(documents([]), model).isEmpty()

    def fit_and_score(train_df, label_expr):
        fitted_model = fit_toxicity(
            train_df, odd_docs.selectExpr("doc_id", f"{label_expr} AS toxic")
        )
        return {
            score for (score,) in odd_docs.select(fitted_model.score("text")).collect()
        }

    assert all(
        0 < score < 1 for score in fit_and_score(odd_docs, "nullif(abs(doc_id) % 3, 2)")
    )
    assert fit_and_score(odd_docs, 1) == fit_and_score(documents([]), 0) == {0}
