"""Test that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskloom.jobs.medallion import build_bronze
from riskloom.plans.loans import filter_date_range
from riskloom.sources import merging
from riskloom.sources.schemas import FEATURE_SOURCES, SOURCE_COLUMNS
from riskloom.sources.tables import Table
from riskloom.streaming import clickstream


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def write_input_file(input_dir, table):
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def replay_shuffled(data_dir, table_name, input_dir, start_query):
    """Replay a table's rows in random order as three files, restarting the query before the last file."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(8).sample(range(len(table)), len(table))
    for file_indices in ((0, 1), (2,)):
        for file_index in file_indices:
            write_input_file(input_dir, table.take(shuffled_indices[file_index::3]))
        start_query().awaitTermination()


def make_string_table(source, *rows):
    return pa.Table.from_pylist(
        list(rows), pa.schema(dict.fromkeys(SOURCE_COLUMNS[source], pa.string()))
    )


def inject_commit_failure(commit_number, monkeypatch, fail_before_commit):
    """Fail the given batch commit (1-based), either just before or just after it takes effect."""
    original_declare = Table.declare
    commit_counter = count(1)

    def declare_with_failure(table, schema, **metadata):
        should_fail = "batches" in metadata and next(commit_counter) == commit_number
        if not (should_fail and fail_before_commit):
            original_declare(table, schema, **metadata)
        if should_fail:
            raise ConnectionError

    monkeypatch.setattr(Table, "declare", declare_with_failure)
    return pytest.raises(StreamingQueryException)


def test_behaviour_merge_respects_max_rows_per_task(spark, mart, monkeypatch):
    monkeypatch.setattr(merging, "MAX_ROWS_PER_TASK", 200)
    total_exprs = [
        f"1L AS fe_{number}_{stat}"
        for number in range(1, 21)
        for stat in ("sum", "count")
    ]
    df = spark.range(1500).selectExpr(
        "id customer_id", "date'2024-01-01' snapshot_date", "1L row_count", *total_exprs
    )
    for batch_id in range(2):
        clickstream.get_behaviour_table(mart).merge(df, "writer", batch_id)
    means_pdf = (
        clickstream.compute_behaviour_means(mart)
        .selectExpr("spark_partition_id() task", "row_count", "fe_20")
        .toPandas()
    )
    assert (len(means_pdf), set(means_pdf.row_count), set(means_pdf.fe_20)) == (
        1500,
        {2},
        {1.0},
    )
    assert means_pdf.task.value_counts().max() <= 200
