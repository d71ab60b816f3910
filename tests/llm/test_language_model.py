"""Tests for the language model's gradient, normalisation, exact corpus counts and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.language_model import fit_language_model
from riskloom.llm.log_bilinear import Network
from tests.llm.corpora import (
    sort_rows_null_safe,
    lower_ascii,
    make_edge_case_rows,
    split_words,
)


def unigram_scores(train_texts, texts):
    """Yield each text's token count, in-vocabulary count and add-one log-probability. None is the end-of-text token."""
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lower_ascii(text)), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [
            counts[token] for token in [*split_words(lower_ascii(text)), None]
        ]
        yield len(token_counts), np.count_nonzero(token_counts), sum(
            math.log10((count + 1) / total) for count in token_counts
        )


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    network = Network.untrained(rng.dirichlet(np.ones(12)), seed=0)
    network.weights = rng.normal(0, 0.3, len(network.weights))
    return network


def test_gradient_matches_finite_differences_of_noise_contrastive_loss(network):
    rng = np.random.default_rng(1)
    trigrams = rng.integers(0, 12, (3, 8))
    noise = rng.integers(0, 12, (2, 5))

    def compute_loss(weights):
        inputs, positions, outputs, biases = Network(
            network.frequencies, weights, network.history
        ).layers()
        total = 0
        for example_idx, (first_token, second_token, target) in enumerate(trigrams.T):
            logits = (
                outputs
                @ (
                    inputs[first_token] @ positions[0]
                    + inputs[second_token] @ positions[1]
                )
                + biases
                - math.log(5)
            )
            total += (
                np.logaddexp(0, -logits[target])
                + np.logaddexp(0, logits[noise[example_idx // 4]]).sum()
            )
        return total

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (compute_loss(network.weights + step) - compute_loss(network.weights - step))
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        network.gradient(trigrams, noise), numerical_gradient, atol=1e-6
    )


def test_probabilities_sum_to_one_in_every_context(network):
    all_trigrams = np.indices((12, 12, 12)).reshape(3, -1)
    probabilities = np.exp(
        network.normalised().log_probabilities(all_trigrams)
    ).reshape(-1, 12)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, rtol=1e-5)


def test_counts_are_exact_and_network_beats_baseline_on_held_out_texts(
    spark, corpus_dir, corpus
):
    scores = (
        queries.language_model_scores(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[corpus.index]
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus.index]
    )
    expected = np.array(list(unigram_scores(corpus.text[~held_out], corpus.text)))
    assert (scores.held_out == held_out).all() and (
        scores.train_tokens == expected[~held_out, 0].sum()
    ).all()
    np.testing.assert_allclose(
        scores[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert (scores.score > scores.base_score)[held_out].mean() > 0.95 and (
        scores.score < 0
    ).all()


def test_learns_word_order_and_scores_are_independent_of_frequent_word_limit(documents):
    rng = random.Random(0)

    def make_sequential_text():
        start = rng.randrange(40)
        return " ".join(f"w{(start + step) % 40}" for step in range(100))

    train_df = documents([make_sequential_text() for _ in range(1500)])
    ordered_text = make_sequential_text()
    test_df = documents(
        [ordered_text, " ".join(rng.sample(ordered_text.split(), 100)), "w1 unseen"]
    )
    low_limit_scores, high_limit_scores = (
        np.array(
            sorted(fit_language_model(train_df, 20, limit).score(test_df).collect())
        )
        for limit in (20, 1000)
    )
    np.testing.assert_allclose(low_limit_scores, high_limit_scores, rtol=1e-5)
    (*_, base_score, ordered_score), (*_, shuffled_score), _ = low_limit_scores
    assert ordered_score > base_score + 50 and shuffled_score < base_score


def test_handles_edge_case_rows_and_empty_training_set(odd_docs, documents):
    texts = [row["text"] for row in make_edge_case_rows()]
    for train_df, train_texts in ((odd_docs, texts), (documents([]), [])):
        model = fit_language_model(train_df, own_symbols=50, frequent_words=100)
        scores = model.score(odd_docs).collect()
        expected = [
            (row["doc_id"], *stats)
            for row, stats in zip(
                make_edge_case_rows(), unigram_scores(train_texts, texts)
            )
        ]
        assert sort_rows_null_safe(
            (*row[:3], round(row[3], 5)) for row in scores
        ) == sort_rows_null_safe(
            (doc_id, n_tokens, int(n_known), round(score, 5) + 0.0)
            for doc_id, n_tokens, n_known, score in expected
        )
        assert all(-math.inf < row.score < 0 for row in scores)
    assert model.score(documents([])).isEmpty()
