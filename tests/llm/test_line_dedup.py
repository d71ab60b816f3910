"""Tests for line-level deduplication, which keeps each shared line in only one document."""

from riskloom.llm import queries, queries_sql
from riskloom.llm.line_dedup import (
    drop_shared_lines,
    find_lines_to_drop,
    build_keep_bitmaps,
)
from riskloom.operators import frames
from tests.llm.corpora import sort_rows_null_safe, make_edge_case_rows
from tests.support import assert_matches_sql, get_executed_plan

BOILERPLATE_LINE = "All rights are reserved by someone."


def test_query_matches_reference_sql_without_python_udfs(spark, odd_dir):
    result_df = queries.shared_line_removal(spark, odd_dir)
    assert_matches_sql(result_df, queries_sql.SHARED_LINE_REMOVAL, odd_dir)
    assert "Python" not in get_executed_plan(result_df)


def test_bitmaps_are_run_length_encoded_and_max_doc_id_keeps_all_occurrences(documents):
    texts = [
        f"{BOILERPLATE_LINE}\nown\n\t{BOILERPLATE_LINE.upper()} \r\n{BOILERPLATE_LINE}\nend",
        f"a\nb\n{BOILERPLATE_LINE}",
        BOILERPLATE_LINE,
        f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
    ]
    docs = documents(texts)
    assert dict(build_keep_bitmaps(docs).drop("digest").collect()) == {
        0: [0, 1, 1, 2],
        1: [2, 1],
        2: [0, 1],
    }
    cleaned_rows = (
        drop_shared_lines(docs)
        .orderBy("doc_id")
        .select("text", "n_lines", "n_dropped")
        .collect()
    )
    assert list(map(tuple, cleaned_rows)) == [
        ("own\nend", 5, 3),
        ("a\nb", 3, 1),
        ("", 1, 1),
        (texts[3], 2, 0),
    ]


def test_result_is_unchanged_when_bitmaps_exceed_broadcast_limit(
    spark, odd_dir, no_auto_broadcast, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_CELLS", 0)
    result_df = queries.shared_line_removal(spark, odd_dir)
    assert_matches_sql(result_df, queries_sql.SHARED_LINE_REMOVAL, odd_dir)
    assert "Broadcast" not in get_executed_plan(result_df)


def test_keeps_short_lines_infrequent_lines_and_non_ascii_case_variants(documents):
    texts = (
        ["é" * 19] * 3
        + [f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"] * 2
        + ["É" * 20] * 2
        + ["é" * 20]
    )
    assert build_keep_bitmaps(documents(texts)).isEmpty()


def test_range_partitioning_spreads_skewed_line_across_partitions(
    documents, many_slices
):
    docs = documents(
        [
            f"{BOILERPLATE_LINE}\nThis line is number {n} and no other."
            for n in range(2000)
        ]
    )
    dropped_df = find_lines_to_drop(docs, 20, 3)
    assert sort_rows_null_safe(
        dropped_df.select("doc_id", "position").collect()
    ) == sort_rows_null_safe((n, 0) for n in range(1999))
    partition_counts = (
        dropped_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(
        count for _, count in partition_counts
    ) < 1200 and "rangepartitioning" in get_executed_plan(dropped_df)


def test_duplicate_and_null_ids_count_as_one_document_each(documents):
    rows = [
        (None, BOILERPLATE_LINE),
        (None, f"x\n{BOILERPLATE_LINE}"),
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    assert build_keep_bitmaps(documents(docs)).isEmpty()
    cleaned_df = drop_shared_lines(
        documents([*docs, {"doc_id": 2, "text": BOILERPLATE_LINE}])
    ).select("doc_id", "text")
    assert sort_rows_null_safe(cleaned_df.collect()) == sort_rows_null_safe(
        [(None, ""), (None, "x"), (1, ""), (1, ""), (2, BOILERPLATE_LINE)]
    )


def test_preserves_edge_case_rows_and_handles_empty_input(odd_docs, documents):
    cleaned_df = drop_shared_lines(odd_docs, with_counts=False)
    assert cleaned_df.columns == odd_docs.columns and sort_rows_null_safe(
        cleaned_df.collect()
    ) == sort_rows_null_safe(odd_docs.collect())
    assert drop_shared_lines(odd_docs).filter("n_lines >= 1").count() == len(
        make_edge_case_rows()
    )
    assert drop_shared_lines(documents([])).isEmpty()
