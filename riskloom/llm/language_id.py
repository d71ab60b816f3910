"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts counts the distinct character n-grams they share, of every length
up to a limit, normalised to at most one. One-versus-rest kernel ridge regression is solved in the
span of a few landmark texts (the Nyström method), from normal equations accumulated on the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import sample_by_label
from riskloom.llm.tasks import (
    SLICE_SIZE,
    apply_sliced,
    to_code_points,
    iter_array_slices,
    sum_over_partitions,
)
from riskloom.llm.text import null_to_empty, deterministic_uniform

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
# N-grams are hashed to this many bits, which bounds the size of every matrix regardless of the input.
NGRAM_BITS = 18
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CELLS_PER_PRODUCT = 1 << 21
# Landmarks are collected to the driver, so texts up to this length are preferred.
LANDMARK_LENGTH = 10_000


def hash_ngrams(text: str, max_length: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full text, lower-cased and padded with spaces."""
    code_points = to_code_points(f" {text.lower()} ")
    present = np.zeros(1 << NGRAM_BITS, bool)
    for start in range(0, len(code_points), SLICE_SIZE):
        window = code_points[start : start + SLICE_SIZE + max_length - 1]
        hashes = np.ones(len(window) + 1, np.uint32)
        for length in range(max_length):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ window[length:]
            ) * HASH_MULTIPLIER
            present[(hashes >> 32 - NGRAM_BITS).astype(np.intp)] = True
    return np.flatnonzero(present)


@dataclass(frozen=True)
class NgramMatrix:
    """A matrix with one row per known n-gram, used to project the n-gram presence vectors of texts."""

    max_length: int
    ngrams: np.ndarray
    values: np.ndarray

    @classmethod
    def of_landmarks(cls, texts: list[str], max_length: int) -> "NgramMatrix":
        """Build the matrix that maps a text to its kernel value with each landmark."""
        landmark_hashes = [hash_ngrams(text, max_length) for text in texts]
        ngrams = np.unique(np.concatenate(landmark_hashes))
        values = np.zeros((len(ngrams), len(texts)), np.float32)
        for landmark, hashes in enumerate(landmark_hashes):
            values[np.searchsorted(ngrams, hashes), landmark] = len(hashes) ** -0.5
        return cls(max_length, ngrams, values)

    def product(self, texts: list[str]) -> np.ndarray:
        """Multiply each text's L2-normalised presence vector by the matrix, returning one row per text."""
        num_ngrams = len(self.ngrams)
        hash_to_column = np.full(1 << NGRAM_BITS, num_ngrams, np.int32)
        hash_to_column[self.ngrams] = np.arange(num_ngrams)
        products = []
        batch_size = CELLS_PER_PRODUCT // (num_ngrams + 1)
        for batch in (
            texts[start : start + batch_size]
            for start in range(0, len(texts), batch_size)
        ):
            presence = np.zeros((len(batch), num_ngrams + 1), np.float32)
            for row, text in zip(presence, batch):
                hashes = hash_ngrams(text, self.max_length)
                row[hash_to_column[hashes]] = len(hashes) ** -0.5
            products.append(presence[:, :num_ngrams] @ self.values)
        return np.concatenate(products)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier: its languages, and the landmark matrix multiplied by the ridge coefficients.

    The kernel is an inner product, so that multiplication is precomputed rather than repeated for every batch.
    """

    languages: list[str]
    weights: NgramMatrix | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``language`` and ``score``, the regression output clipped to [0, 1].

        Ties go to the first language in code point order. Null texts and texts without letters get ``und`` with
        score 0, as does every text if the classifier has no languages.
        """

        def identify_language(texts: pa.Array) -> pa.Array:
            outputs = (
                self.weights.product(texts.to_pylist())
                if self.weights
                else np.zeros((len(texts), 1))
            )
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
            predictions = pa.array(self.languages or [UNDETERMINED]).take(
                outputs.argmax(axis=1)
            )
            scores = outputs.max(axis=1).clip(0, 1).astype(np.float64)
            fields = [
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, scores, 0.0),
            ]
            return pa.StructArray.from_arrays(fields, ["language", "score"])

        return apply_sliced(
            identify_language,
            F.make_valid_utf8(null_to_empty(text)),
            "language string, score double",
        )


def _landmarks(sample: DataFrame, count: int) -> list[str]:
    """Select untruncated landmark texts round-robin across languages."""
    sort_keys = [
        F.greatest(F.length("text"), F.lit(LANDMARK_LENGTH)),
        deterministic_uniform("text"),
    ]
    ranked = sample.withColumn(
        "turn", F.row_number().over(Window.partitionBy("label").orderBy(*sort_keys))
    )
    return list(
        dict.fromkeys(
            row.text for row in ranked.orderBy("turn", "label").limit(count).collect()
        )
    )


def fit_language_classifier(
    docs: DataFrame,
    max_documents: int = 10_000,
    landmarks: int = 256,
    max_length: int = 4,
    ridge: float = 0.1,
) -> LanguageClassifier:
    """Fit a classifier that predicts ``lang`` from ``text``, on at most ``max_documents`` rows balanced by language.

    ``landmarks`` should be several times the number of languages. Rows with a null id or language, or without any
    letters, are skipped. Long texts are not truncated, duplicate rows count once, and other columns are ignored. With
    no usable rows, the classifier has no languages.
    """
    sample = sample_by_label(
        docs, docs.select("doc_id", F.col("lang").alias("label")), max_documents
    )
    sample = sample.select("label", F.make_valid_utf8("text").alias("text")).filter(
        F.col("text").rlike(LETTER_PATTERN)
    )
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageClassifier([], None)

    landmark_texts = _landmarks(sample, landmarks)
    shape = (len(landmark_texts), len(landmark_texts) + len(languages))

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums, basis = np.zeros(shape), None
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_array_slices(batch["text"])
        ):
            basis = basis or NgramMatrix.of_landmarks(landmark_texts, max_length)
            kernel = basis.product(chunk["text"].to_pylist()).astype(np.float64)
            targets = np.eye(len(languages))[
                pc.index_in(chunk["label"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, targets])
        return sums

    gram, moments = np.hsplit(
        sum_over_partitions(
            sample, accumulate_normal_equations, shape[0] * shape[1]
        ).reshape(shape),
        shape[:1],
    )
    basis = NgramMatrix.of_landmarks(landmark_texts, max_length)
    # The jitter keeps the system non-singular when landmarks are near-duplicates.
    penalty = ridge * (
        basis.values.T @ basis.values + 1e-4 * np.eye(len(landmark_texts))
    )
    coefficients = np.linalg.solve(gram + penalty, moments).astype(np.float32)
    return LanguageClassifier(
        languages, NgramMatrix(max_length, basis.ngrams, basis.values @ coefficients)
    )
