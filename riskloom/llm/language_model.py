"""Score documents with a log-bilinear language model trained on the full corpus.

Tokens are ASCII-lowercased words plus one end-of-text token. The network predicts symbols: each frequent token has
its own symbol, and all other tokens are bucketed into suffix classes. Within a class, probability is distributed by
exact corpus counts with add-one smoothing, so the model is normalised over an open vocabulary.

The counts stay in a DataFrame. Only a fixed number of the most frequent tokens are sent to the tasks; the rest are
looked up with a join, which therefore has no hot keys.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.log_bilinear import Network, Predictor
from riskloom.llm.tasks import (
    enumerate_runs,
    map_batches,
    sizes_to_offsets,
    iter_array_slices,
    sum_over_partitions,
)
from riskloom.llm.text import null_to_empty, deterministic_uniform
from riskloom.sources.scratch import materialize

# Symbol 0 marks the end of a text and also pads the context before its first word.
END_SYMBOL = 0
SUFFIX_CLASSES = 509
SLICE_BYTES = 3 << 20
TRIGRAM_BATCH_SIZE = 1 << 15
# Cumulative corpus fractions at which weights are averaged across tasks. Early rounds are short because tasks must
# converge on a shared embedding space before training independently for long.
AVERAGING_POINTS = (0, 1 / 32, 1 / 8, 1)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts as a flat array, along with each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_array_slices(batch["text"], SLICE_BYTES)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The top ``words`` and their ``counts``, most frequent first. The first ``own_symbols`` get dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    @property
    def size(self) -> int:
        """The number of symbols."""
        return 1 + self.own_symbols + SUFFIX_CLASSES

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is zero for out-of-vocabulary words."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        padded = pc.binary_join_element_wise(
            b" ", words.filter(ranks >= self.own_symbols).cast(pa.binary()), b""
        )
        suffixes = (
            pc.binary_slice(padded, -2).cast(pa.binary(2)).view(pa.uint16()).to_numpy()
        )
        symbols = 1 + np.minimum(ranks, self.own_symbols)
        symbols[ranks >= self.own_symbols] += suffixes % SUFFIX_CLASSES
        return symbols, np.append(self.counts, 0)[ranks]


def _build_trigrams(
    symbols: np.ndarray, word_text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram ending at each word and end-of-text token, along with each trigram's text index."""
    text_idx, position = enumerate_runs(
        np.bincount(word_text_idx, minlength=n_texts) + 1
    )
    sequence = np.full(len(text_idx), END_SYMBOL, np.int32)
    sequence[np.arange(len(symbols)) + word_text_idx] = symbols
    return (
        np.stack(
            [
                np.where(position < 2, END_SYMBOL, np.roll(sequence, 2)),
                np.roll(sequence, 1),
                sequence,
            ]
        ),
        text_idx,
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the exact ``count`` of every ``word`` in the ``text`` column."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_text_slices(batches):
            yield pa.record_batch(
                pc.value_counts(_split_words(batch["text"])[0]).flatten(),
                ["word", "count"],
            )

    return (
        map_batches(texts, count_batches, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _get_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` rows by count, using a coarse histogram to filter out rare words before sorting."""
    histogram = (
        counts.groupBy(F.floor(4 * F.log2("count")))
        .agg(F.min("count"), F.count("*"))
        .collect()
    )
    _, bin_mins, bin_sizes = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
    )
    min_count = bin_mins[np.cumsum(bin_sizes) >= limit].max(initial=0)
    return (
        counts.filter(F.col("count") >= int(min_count))
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _compute_symbol_masses(
    counts: DataFrame, vocabulary: Vocabulary, n_texts: int
) -> np.ndarray:
    """Sum the add-one smoothed token counts per symbol. Each suffix class gets one extra count for unseen words."""

    def sum_partition_masses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        masses = np.zeros(vocabulary.size)
        for batch in batches:
            masses += np.bincount(
                vocabulary.look_up(batch["word"])[0],
                batch["count"].to_numpy() + 1,
                len(masses),
            )
        return masses

    masses = sum_over_partitions(counts, sum_partition_masses, vocabulary.size)
    masses[END_SYMBOL] = n_texts + 1
    masses[-SUFFIX_CLASSES:] += 1
    return masses


def _train_and_average(
    texts: DataFrame, vocabulary: Vocabulary, initial: Network, seed: list[int]
) -> Network:
    """Train a copy of the network on each partition and average the copies, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        network, n_tokens = copy.deepcopy(initial), 0
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        for batch in _iter_text_slices(batches):
            words, word_text_idx = _split_words(batch["text"])
            trigrams, _ = _build_trigrams(
                vocabulary.look_up(words)[0], word_text_idx, len(batch)
            )
            network.train(trigrams, rng)
            n_tokens += trigrams.shape[1]
        return n_tokens * np.concatenate([network.weights, network.history, [1.0]])

    sums = sum_over_partitions(texts, train_partition, 2 * len(initial.weights) + 1)
    return (
        Network(
            initial.frequencies, *np.split((sums[:-1] / sums[-1]).astype(np.float32), 2)
        )
        if sums[-1]
        else initial
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: word ``counts``, the frequent-word vocabulary, symbol ``masses`` and the trained network."""

    counts: DataFrame
    vocabulary: Vocabulary
    masses: np.ndarray
    predictor: Predictor
    n_texts: int
    n_tokens: int
    n_distinct: int

    def _score_frequent(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores per text from the frequent-word counts, and list the ``rare_words`` left to join."""
        vocabulary = self.vocabulary
        predictor = self.predictor
        log_masses = np.log(self.masses)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _iter_text_slices(batches):
                words, word_text_idx = _split_words(batch["text"])
                symbols, counts = vocabulary.look_up(words)
                trigrams, trigram_text_idx = _build_trigrams(
                    symbols, word_text_idx, len(batch)
                )
                chunks = np.array_split(
                    trigrams, 1 + len(trigram_text_idx) // TRIGRAM_BATCH_SIZE, axis=1
                )
                log_per_unit = (
                    np.concatenate([*map(predictor.log_probabilities, chunks)])
                    - log_masses[trigrams[2]]
                )
                rare_offsets = sizes_to_offsets(
                    np.bincount(word_text_idx[counts == 0], minlength=len(batch))
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.bincount(trigram_text_idx),
                        "log_per_unit": np.bincount(trigram_text_idx, log_per_unit)
                        / math.log(10),
                        "log_counts": np.bincount(
                            word_text_idx, np.log10(counts + 1), len(batch)
                        ).astype(float),
                        "rare_words": pa.ListArray.from_arrays(
                            rare_offsets, words.filter(counts == 0)
                        ),
                    }
                )

        id_type = docs.select("doc_id").dtypes[0][1]
        schema = f"doc_id {id_type}, n_tokens long, log_per_unit double, log_counts double, rare_words array<string>"
        return map_batches(
            docs.select("doc_id", null_to_empty("text").alias("text")),
            score_batches,
            schema,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the base-10 log-probability of the full text under this model, and ``base_score`` is the same
        under an add-one smoothed unigram model. ``n_known`` counts tokens seen in training. A null or empty text has
        only the end-of-text token. Rows with null ids and duplicate rows are scored independently, other columns are
        ignored, and empty input returns an empty result.
        """
        # Materialize the row ids before using them so that a task retry cannot change them.
        partial_scores = materialize(
            self._score_frequent(docs).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_word_stats = (
            partial_scores.select("row", F.explode("rare_words").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
            )
        )
        n_known_frequent = (
            F.col("n_tokens") - F.size("rare_words") - int(self.n_texts == 0)
        )
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("log_found")
            + math.log10(self.n_texts + 1)
        )
        return (
            partial_scores.withColumn("n_known", n_known_frequent)
            .join(rare_word_stats, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("n_found")).alias("n_known"),
                (
                    log_counts
                    - F.col("n_tokens")
                    * math.log10(self.n_tokens + self.n_distinct + 1)
                ).alias("base_score"),
                (log_counts + F.col("log_per_unit")).alias("score"),
            )
        )


def fit_language_model(
    docs: DataFrame,
    own_symbols: int = 1536,
    frequent_words: int = 200_000,
    seed: int = 0,
) -> LanguageModel:
    """Count every token in ``docs`` and train the network for one epoch.

    ``own_symbols`` sets the network size; frequency ties are broken lexicographically. ``frequent_words`` only trades
    memory against join size and does not affect scores. The weights depend on how the corpus is partitioned, but the
    counts do not. Null texts are treated as empty, duplicate rows are all counted, and with empty input every word
    is unseen.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    counts = materialize(count_words(texts))
    n_texts = docs.count()
    n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()

    words, frequencies = _get_most_frequent(
        counts, max(frequent_words, own_symbols)
    ).columns
    vocabulary = Vocabulary(
        words.combine_chunks(), frequencies.to_numpy(), min(own_symbols, len(words))
    )
    top_ranks = np.arange(vocabulary.own_symbols)
    symbol_vocab = Vocabulary(
        vocabulary.words.take(top_ranks), vocabulary.counts[top_ranks], len(top_ranks)
    )

    masses = _compute_symbol_masses(counts, symbol_vocab, n_texts)
    network = Network.untrained(masses / masses.sum(), seed)
    uniform = deterministic_uniform("text")
    for step, (low, high) in enumerate(pairwise(AVERAGING_POINTS)):
        network = _train_and_average(
            texts.filter((uniform >= low) & (uniform < high)),
            symbol_vocab,
            network,
            [seed, step],
        )
    totals = n_texts, n_words + n_texts, n_distinct + int(n_texts > 0)
    return LanguageModel(counts, vocabulary, masses, network.normalised(), *totals)
