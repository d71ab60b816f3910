"""Predefined queries over a directory containing the ``documents`` and ``labels`` Parquet tables.

Each query applies one operator to the full corpus with production settings. Queries that train a model exclude the
documents selected by :func:`~riskloom.llm.text.is_held_out` from training and flag them for evaluation.
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.llm import (
    language_id,
    language_model,
    line_dedup,
    mixing,
    quality_rules,
    simhash_dedup,
    toxicity,
)
from riskloom.llm.block_tables import to_hex
from riskloom.llm.sentence_pieces import Tokenizer
from riskloom.llm.text import is_held_out, null_to_empty

CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
# Weights are assigned round-robin to sources sorted in code-point order.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents labelled in ``data_dir``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~is_held_out(CLASSIFIER_FOLDS)))


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Return the mixing weight for each source."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return Tokenizer.load(spark, f"{model_dir}/{TOKENIZER_FILE}")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, quality score and whether it passes the filter."""
    scored = quality_rules.score_quality(read_table(spark, sf_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.concat_ws(",", "objections").alias("objections")
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", failed_rules
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(CLASSIFIER_FOLDS)
    classifier = language_id.fit_language_classifier(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.predict("text").alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("guess.language").alias("lang_pred"), "guess.score"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = simhash_dedup.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability under the neural model and a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at the filtering threshold."""
    docs = read_table(spark, sf_dir, "documents")
    score = train_toxicity_model(docs, sf_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    return mixing.plan_mix(read_table(spark, sf_dir, "documents"), source_weights).drop(
        "key"
    )


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return load_tokenizer(spark, tokenizer_dir).encode(
        read_table(spark, sf_dir, "documents")
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its deduplicated text."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )
