"""Tests for exact text counts and for the label model, which estimates rule accuracies from votes alone."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql
from riskloom.llm.quality_rules import (
    fit_label_model,
    score_quality,
    compute_text_signals,
)
from tests.llm.corpora import (
    sort_rows_null_safe,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.support import assert_matches_sql


def test_computes_signal_counts_for_short_text(documents):
    row = compute_text_signals(documents(["a b c #\n \na b c #\n \nÉ b c"])).first()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (11, 11, 2, 1, 8)


def test_base_counts_match_reference_sql_and_verdicts_match_labels(
    spark, odd_dir, corpus_dir
):
    verdicts = queries.quality_verdicts(spark, odd_dir).toArrow()
    assert_matches_sql(
        verdicts.select(range(7)), queries_sql.QUALITY_BASE_COUNTS, odd_dir
    )
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    labelled = verdicts.to_pandas().drop(columns="quality").merge(labels)
    assert not labelled[labelled.base_failed].kept.any()
    assert (labelled.kept == labelled.quality)[~labelled.base_failed].mean() > 0.99


def test_label_model_recovers_accuracies_and_beats_all_rules_pass_baseline(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.9, "c": 0.85, "d": 0.8, "e": 0.6}
    labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = pd.DataFrame(
        {
            name: np.where(rng.random(len(labels)) < accuracy, labels, -labels)
            * (rng.random(len(labels)) < 0.8)
            for name, accuracy in accuracies.items()
        }
    )
    signals_df = spark.createDataFrame(votes.assign(truth=labels))
    rules = {name: F.col(name) for name in accuracies}
    model = fit_label_model(signals_df, rules)
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)
    is_correct = (model.posterior(F.array(*rules).cast("array<int>")) >= 0.5) == (
        F.col("truth") == 1
    )
    assert (
        signals_df.where(is_correct).count() / len(labels)
        > 0.95
        > 0.7
        > ((votes >= 0).all(axis=1) == (labels == 1)).mean()
    )


def test_rejects_low_quality_documents_but_tolerates_single_rule_violation(documents):
    # The low-quality documents are synthetic.
    all_caps_texts = [
        " ".join(f"{word.upper()}!!" for word in prose(seed).split())
        for seed in range(100, 110)
    ]
    list_texts = [
        " | ".join(word for word in prose(seed).split() if len(word) > 4)
        for seed in range(110, 113)
    ]
    repeated_lines_text = prose(99) + "\nba do." * 4
    rows = (
        score_quality(
            documents(
                [
                    *map(prose, range(60)),
                    repeated_lines_text,
                    *all_caps_texts,
                    *list_texts,
                ]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 61 + [False] * 13
    assert rows[60].objections == ["repeated_lines"] and not any(
        row.base_failed for row in rows
    )


def test_keeps_all_documents_in_clean_corpus(documents):
    assert score_quality(documents(map(prose, range(40)))).where("NOT kept").isEmpty()


def test_keeps_documents_with_quality_equal_to_threshold(documents):
    docs = documents([prose(1)] * 2)
    assert [
        row.kept
        for row in score_quality(
            docs, threshold=score_quality(docs).first().quality
        ).collect()
    ] == [1, 1]


def test_handles_edge_case_rows_and_empty_input(odd_docs, documents):
    scored_rows = score_quality(odd_docs).collect()
    assert sort_rows_null_safe(row[:2] for row in scored_rows) == sort_rows_null_safe(
        (row["doc_id"], len(split_words(row["text"]))) for row in make_edge_case_rows()
    )
    assert all(
        0 <= row.quality <= 1 and row.kept == (row.n_words >= 50) for row in scored_rows
    )
    assert score_quality(documents([])).isEmpty()
