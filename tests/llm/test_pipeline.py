"""Tests for the pipeline stages on a synthetic corpus with known defects, edge-case rows and shuffle output loss."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.session import run_concurrently
from tests.llm.corpora import DOCUMENT_SCHEMA, sort_rows_null_safe, prose, split_words
from tests.llm.test_toxicity import make_toxic_text

BOILERPLATE_LINE = "This notice is repeated at the foot of many documents."
TOXIC = range(200, 240)
WITH_NOTICE = range(10)
COPY = 300
NEAR_COPY = 301


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = {
        n: prose(n, 4000 if n == 21 else 120)
        + f"\n{BOILERPLATE_LINE}" * (n in WITH_NOTICE)
        for n in range(200)
    }
    texts |= {n: make_toxic_text(n, "grobnik", "grobnik", "grobnik") for n in TOXIC}
    texts |= {COPY: texts[20], NEAR_COPY: texts[21].upper() + " more"}
    rows = [
        {"doc_id": n, "text": text, "source": f"s{n % 3}", "n_chars": len(text)}
        for n, text in texts.items()
    ]
    folder = tmp_path_factory.mktemp("planted")
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    labels = pa.table(
        {"doc_id": range(230), "toxic": [int(n in TOXIC) for n in range(230)]}
    )
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder, tokenizer_dir):
    """Run the stages in order and return each stage's output rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs.collect())
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(results):
    non_toxic, line_deduped, doc_deduped, mixed, encoded = results
    assert all(list(rows[0].asDict()) == DOCUMENT_SCHEMA.names for rows in results[:-1])
    for rows in (non_toxic, line_deduped):
        assert sorted(row.doc_id for row in rows) == [*range(200), COPY, NEAR_COPY]
    assert [row.doc_id for row in line_deduped if BOILERPLATE_LINE in row.text] == [
        max(WITH_NOTICE)
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == list(range(200))

    words_by_source = Counter()
    total_words = sum(len(split_words(row.text)) for row in doc_deduped)
    for row in mixed:
        words_by_source[row.source] += len(split_words(row.text))
    assert words_by_source == pytest.approx(
        {"s0": total_words * 5 / 8, "s1": total_words * 2 / 8, "s2": total_words / 8},
        rel=0.03,
    )
    assert sort_rows_null_safe(
        (row.doc_id, row.round_trip) for row in encoded
    ) == sort_rows_null_safe((row.doc_id, True) for row in mixed)


def test_pipeline_produces_same_tokens_after_shuffle_output_loss(
    spark, folder, results
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(corpus_pipeline.run, spark, folder)
        # Spark allows four attempts per stage, so losing shuffle output three times cannot exhaust them.
        for _ in range(3):
            wait([future], 4)
            spark_env.mapOutputTracker().removeOutputsOnHost(
                spark_env.blockManager().blockManagerId().host()
            )
    assert sort_rows_null_safe(future.result().collect()) == sort_rows_null_safe(
        results[-1]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, odd_docs, stage):
    tasks = [
        lambda docs=docs: stage(spark, docs, folder).toArrow()
        for docs in (odd_docs, odd_docs.limit(0))
    ]
    edge_case_result, empty_result = run_concurrently(spark, tasks)
    assert (
        edge_case_result.num_rows > 0 == empty_result.num_rows
        and edge_case_result.column_names == empty_result.column_names
    )
    if stage is not corpus_pipeline.encode_tokens:
        assert edge_case_result.column_names == odd_docs.columns
        assert all(
            set(edge_case_result[name].to_pylist()) == {name}
            for name in odd_docs.columns[len(DOCUMENT_SCHEMA) :]
        )
