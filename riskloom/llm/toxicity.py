"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic documents respectively.

A text is scored by its log-likelihood ratio per term. Both models back off to shared continuation counts, so an
n-gram seen in only one class is strong but finite evidence. Terms too rare to be discriminative fall back to their
stem if the stem is discriminative. All remaining terms rely on the shared counts alone: they map to a single
out-of-vocabulary (OOV) symbol, within which their probabilities cancel. This keeps language and topic from
affecting the score.

The vocabulary has no fixed size. Only observed bigrams are stored; unseen bigrams are scored by backoff.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import sample_by_label, unique_column_name
from riskloom.llm.tasks import (
    apply_sliced,
    enumerate_runs,
    map_batches,
    sigmoid,
    iter_array_slices,
)
from riskloom.llm.text import extract_terms
from riskloom.operators.frames import union_all
from riskloom.sources.scratch import materialize

DISCOUNT = 0.75
THRESHOLD = 0.3
# Minimum ratio of toxic to non-toxic document frequency for a feature to enter the vocabulary.
MIN_ENRICHMENT = 4
STEM_LENGTHS = (7, 6, 5, 4)
STEM_MARK = "-"
CALIBRATION_FOLDS = 4
DEDUP_SIGNATURES = 3
DEDUP_SHINGLE_WORDS = 5


def _encode_terms(terms: pa.Array, vocabulary: list[str]) -> np.ndarray:
    """Map each term to its vocabulary index, falling back to its longest known stem, then to ``len(vocabulary)``."""
    vocab_array, terms = pa.array(vocabulary, pa.string()), terms.dictionary_encode()
    stems = [
        pc.utf8_slice_codeunits(terms.dictionary, 0, length) for length in STEM_LENGTHS
    ]
    forms = [
        terms.dictionary,
        *(pc.binary_join_element_wise(stem, STEM_MARK, "") for stem in stems),
    ]
    return (
        pc.coalesce(
            *(pc.index_in(form, vocab_array) for form in forms), len(vocab_array)
        )
        .take(terms.indices)
        .to_numpy()
    )


def _encode_bigrams(
    term_lists: pa.Array, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's document index and its bigram's cell, an index into the flattened symbol-by-symbol table.

    The symbol ``len(vocabulary)`` represents both OOV terms and the start of a document.
    """
    oov_id = len(vocabulary)
    symbols = _encode_terms(term_lists.flatten(), vocabulary)
    doc_indices, positions = enumerate_runs(pc.list_value_length(term_lists).to_numpy())
    return (
        doc_indices,
        np.where(positions == 0, oov_id, np.roll(symbols, 1)) * np.int64(oov_id + 1)
        + symbols,
    )


def _interpolate(counts: np.ndarray, backoff: np.ndarray) -> np.ndarray:
    """Normalize discounted counts along the last axis, redistributing the discounted mass according to ``backoff``."""
    discounted = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * backoff


@dataclass(frozen=True)
class BigramTable:
    """Sparse bigram values keyed by sorted ``cells``. Unseen bigrams back off to the sum of two per-symbol values."""

    cells: np.ndarray
    values: np.ndarray
    by_previous: np.ndarray
    by_symbol: np.ndarray

    def look_up(self, cells: np.ndarray) -> np.ndarray:
        """Return the values of the given bigrams, using backoff for unseen ones."""
        previous, symbols = np.divmod(cells, len(self.by_symbol))
        indices = np.searchsorted(self.cells, cells)
        is_seen = np.append(self.cells, -1)[indices] == cells
        return np.where(
            is_seen,
            np.append(self.values, 0)[indices],
            self.by_previous[previous] + self.by_symbol[symbols],
        )


def fit_kneser_ney(
    cells: np.ndarray, counts: np.ndarray, num_symbols: int
) -> list[BigramTable]:
    """Fit a table of Kneser-Ney smoothed log P(symbol | previous symbol) for each class.

    ``counts`` has one row per class and one column per entry of ``cells``, which must be sorted in ascending order.
    """
    previous, symbols = np.divmod(cells, num_symbols)
    shared_backoff = _interpolate(
        np.bincount(symbols, counts.sum(axis=0) > 0, num_symbols), 1 / num_symbols
    )

    def fit_class(class_counts: np.ndarray) -> BigramTable:
        continuation_probs = _interpolate(
            np.bincount(symbols, class_counts > 0, num_symbols), shared_backoff
        )
        discounted = (
            np.maximum(class_counts - DISCOUNT, 0)
            / np.maximum(np.bincount(previous, class_counts, num_symbols), 1)[previous]
        )
        backoff_weights = 1 - np.bincount(previous, discounted, num_symbols)
        bigram_probs = (
            discounted + backoff_weights[previous] * continuation_probs[symbols]
        )
        return BigramTable(
            cells,
            np.log(bigram_probs),
            np.log(backoff_weights),
            np.log(continuation_probs),
        )

    return [fit_class(class_counts) for class_counts in counts]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-bigram log-likelihood ratios, with a logistic calibration that maps their mean to a probability."""

    vocabulary: list[str]
    log_ratios: BigramTable
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def from_counts(
        cls,
        vocabulary: list[str],
        cells: np.ndarray,
        counts: np.ndarray,
        *calibration: float,
    ) -> "ToxicityModel":
        """Build a model from the non-toxic and toxic counts of the bigrams in the sorted ``cells``."""
        non_toxic, toxic = fit_kneser_ney(cells, counts, len(vocabulary) + 1)
        backoff = (
            toxic.by_previous - non_toxic.by_previous,
            toxic.by_symbol - non_toxic.by_symbol,
        )
        return cls(
            vocabulary,
            BigramTable(cells, toxic.values - non_toxic.values, *backoff),
            *calibration,
        )

    @classmethod
    def untrained(cls, *calibration: float) -> "ToxicityModel":
        """Build a model with no training data, which gives every text a log-likelihood ratio of zero."""
        return cls.from_counts(
            [], np.zeros(0, np.int64), np.zeros((2, 0)), *calibration
        )

    def mean_log_ratio(self, terms: Column) -> Column:
        """Return the toxic minus the non-toxic log-likelihood, averaged over terms, or zero if there are no terms."""

        def likelihood_ratio(term_lists: pa.Array) -> pa.Array:
            doc_indices, cells = _encode_bigrams(term_lists, self.vocabulary)
            totals = np.bincount(
                doc_indices, self.log_ratios.look_up(cells), len(term_lists)
            )
            return pa.array(
                totals / np.maximum(pc.list_value_length(term_lists).to_numpy(), 1)
            )

        return apply_sliced(likelihood_ratio, terms, "double")

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored with a log-ratio of zero."""
        return 1 / (
            1
            + F.exp(
                -self.intercept - self.slope * self.mean_log_ratio(extract_terms(text))
            )
        )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop most near duplicates using MinHash, since all of their terms would otherwise appear significant."""
    terms = F.col("terms")
    shingles = F.transform(
        terms,
        lambda _, i: F.xxhash64(
            *[F.get(terms, i + k) for k in range(DEDUP_SHINGLE_WORDS)]
        ),
    )

    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda shingle: F.xxhash64(shingle, F.lit(seed)))
        )

    signature_cols = [f"signature_{seed}" for seed in range(DEDUP_SIGNATURES)]
    signatures = sample.select("doc_id", "label", shingles.alias("shingles"))
    signatures = signatures.select(
        "doc_id",
        "label",
        *[min_hash(seed).alias(name) for seed, name in enumerate(signature_cols)],
    )
    for name in signature_cols:
        min_doc_id = F.min("doc_id").over(Window.partitionBy("label", name))
        signatures = signatures.withColumn("first", min_doc_id).filter(
            F.col("doc_id") == F.col("first")
        )
    return sample.join(
        F.broadcast(signatures.select("doc_id", "label")),
        ["doc_id", "label"],
        "left_semi",
    )


def _select_discriminative_terms(
    sample: DataFrame, n_non_toxic: int, n_toxic: int
) -> list[str]:
    """Select the terms, stems and bigram members significantly overrepresented in toxic documents, using a G-test."""
    terms = F.col("terms")
    bigrams = F.transform(
        terms, lambda term, i: F.concat_ws(" ", term, F.get(terms, i + 1))
    )

    def extract_stems(term: Column) -> Column:
        return F.array(
            *[
                F.concat(F.substring(term, 1, length), F.lit(STEM_MARK))
                for length in STEM_LENGTHS
            ]
        )

    def extract_bucket_stems(bucket: Column) -> Column:
        bucket_terms = F.filter(
            F.array_distinct(terms),
            lambda term: F.pmod(F.hash(term), F.lit(3)) == bucket,
        )
        return F.array_distinct(F.flatten(F.transform(bucket_terms, extract_stems)))

    # Hash a document's terms into three buckets and count a stem once per bucket: multiple forms are stronger evidence.
    features = F.concat(
        F.array_union(terms, bigrams),
        F.flatten(F.transform(F.lit([0, 1, 2]), extract_bucket_stems)),
    )
    occurrences = sample.select("label", F.explode_outer(features).alias("expression"))
    counts = occurrences.groupBy("expression").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("documents")
    )
    toxic = F.col("toxic")
    non_toxic = F.col("documents") - F.col("toxic")
    total = n_non_toxic + n_toxic

    def g_test_term(observed: Column, class_size: int) -> Column:
        return F.when(
            observed > 0,
            observed * F.log(observed / F.col("documents") * total / class_size),
        ).otherwise(0)

    statistic = g_test_term(toxic, n_toxic) + g_test_term(non_toxic, n_non_toxic)
    # Correct for multiple testing: more documents mean more candidate features, so the threshold grows with them.
    is_discriminative = (statistic > 1.4 * math.log(total)) & (
        toxic / n_toxic >= MIN_ENRICHMENT * non_toxic / n_non_toxic
    )
    selected = sorted(
        row.expression
        for row in counts.filter(is_discriminative)
        .select("expression")
        .dropna()
        .collect()
    )
    unigrams = [feature for feature in selected if " " not in feature]
    bigram_terms = pa.array(
        [term for feature in selected if " " in feature for term in feature.split()],
        pa.string(),
    )
    both_oov = (
        (_encode_terms(bigram_terms, unigrams) == len(unigrams))
        .reshape(-1, 2)
        .all(axis=1)
    )
    return [*unigrams, *bigram_terms.filter(both_oov.repeat(2)).unique().to_pylist()]


def _count_bigrams(
    sample: DataFrame, vocabulary: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cells of the observed bigrams and their counts, indexed by fold, class and cell."""
    keys = ["fold", "label", "cell"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in iter_array_slices(batch["terms"])
        ):
            doc_indices, cells = _encode_bigrams(chunk["terms"], vocabulary)
            bigrams = pa.table(
                [
                    chunk["fold"].take(doc_indices),
                    chunk["label"].take(doc_indices),
                    cells,
                ],
                keys,
            )
            totals = bigrams.group_by(keys, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from totals.select([*keys, "count_all"]).to_batches()

    schema = "fold int, label int, cell long, count_all long"
    partial_counts = map_batches(
        sample.select("fold", "label", "terms"), count_partition, schema
    )
    count_table = partial_counts.groupBy(*keys).agg(F.sum("count_all")).toArrow()
    folds, labels, cells, totals = (column.to_numpy() for column in count_table.columns)
    cells, cell_indices = np.unique(cells, return_inverse=True)
    counts = np.zeros((CALIBRATION_FOLDS, 2, len(cells)))
    counts[folds, labels, cell_indices] = totals
    return cells, counts


def _fit_logistic_calibration(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method. A small L2 penalty keeps them finite for separable classes."""
    scale = np.abs(ratios).mean() or 1.0
    inputs = np.stack([ratios / scale, np.ones_like(ratios)])
    coefficients = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        probabilities = sigmoid(coefficients @ inputs)
        hessian = (
            inputs * weights * probabilities * (1 - probabilities)
        ) @ inputs.T + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian,
            inputs @ (weights * (labels - probabilities)) - ridge * coefficients,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0] / scale), float(coefficients[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 8000
) -> ToxicityModel:
    """Fit both models on at most ``max_documents`` labelled documents, half of them toxic if there are enough.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). The logistic calibration is fitted on out-of-fold ratios,
    reweighted to the true class distribution. Null ids and labels are skipped, null text is treated as empty, long
    texts are not truncated, duplicate rows count once and other columns are ignored. If either class is missing,
    every score is 0.
    """
    sample = sample_by_label(
        docs, labels.selectExpr("doc_id", "int(boolean(toxic)) AS label"), max_documents
    )
    fold = F.pmod(F.hash("doc_id"), F.lit(CALIBRATION_FOLDS))
    sample = materialize(
        _deduplicate_sample(
            sample.withColumns({"terms": extract_terms("text"), "fold": fold}).drop(
                "text"
            )
        )
    )
    n_non_toxic, n_toxic = sample.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    if not n_non_toxic or not n_toxic:
        return ToxicityModel.untrained(0.0, -math.inf)

    vocabulary = _select_discriminative_terms(sample, n_non_toxic, n_toxic)
    cells, fold_counts = _count_bigrams(sample, vocabulary)
    counts = fold_counts.sum(axis=0)

    def score_held_out_fold(fold: int) -> DataFrame:
        ratio = ToxicityModel.from_counts(
            vocabulary, cells, counts - fold_counts[fold]
        ).mean_log_ratio(F.col("terms"))
        return sample.filter(F.col("fold") == fold).select(
            ratio.alias("ratio"), "label", "weight"
        )

    calibration_data = np.array(
        sorted(union_all(map(score_held_out_fold, range(CALIBRATION_FOLDS))).collect())
    )
    return ToxicityModel.from_counts(
        vocabulary, cells, counts, *_fit_logistic_calibration(*calibration_data.T)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns. Does not shuffle."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        docs.withColumn(score_col, model.score("text"))
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
