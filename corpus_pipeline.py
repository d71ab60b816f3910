"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, source mixing, tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet before the next stage reads it, so losing
an executor recomputes at most part of one stage. All stages except the last preserve their input columns, regardless
of name. See each stage's operator for how it handles null, empty and very long texts and duplicate rows. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import line_dedup, mixing, queries, simhash_dedup, toxicity
from riskloom.session import build_session
from riskloom.sources.scratch import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the ``labels`` table in ``sf_dir`` and drop toxic documents. Keep all rows if there are no labels."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each frequently repeated line in only one document and recompute ``n_chars``. Emptied rows are retained."""
    deduped_df = line_dedup.drop_shared_lines(docs, with_counts=False)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return simhash_dedup.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that every source, including null, meets its target word share."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, queries.source_weights))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for every row, including duplicates.

    Null text produces no tokens.
    """
    return queries.load_tokenizer(spark).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to shared scratch storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
