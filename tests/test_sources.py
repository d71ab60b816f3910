"""Tests for source extracts, persisted tables and checkpoint storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.operators.frames import create_local_frame
from riskloom.sources import files, merging
from riskloom.sources.merging import MergeOnReadTable
from riskloom.sources.schemas import SOURCE_COLUMNS
from riskloom.sources.scratch import get_checkpoint_root, materialize
from riskloom.sources.tables import NULL_PARTITION, Table
from tests.awkward_tables import EDGE_CASE_DATES
from tests.support import get_file_mtimes

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), ("snapshot_date",))


def make_snapshot_df(spark, *rows):
    return create_local_frame(
        spark,
        [{"snapshot_date": day, "n": n} for day, n in rows],
        "snapshot_date date, n int",
    )


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_raw_date_partition_values_round_trip(spark, mart):
    table = mart.bronze["lms"]
    raw_dates = {
        text or None for text in [*EDGE_CASE_DATES, "2023-07-01", "7", NULL_PARTITION]
    }
    table.overwrite(
        create_local_frame(
            spark,
            [{"snapshot_date": text} for text in raw_dates],
            "snapshot_date string, n int",
        )
    )
    assert {row.snapshot_date for row in table.read().collect()} == raw_dates


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, table):
    table.replace_partitions(
        make_snapshot_df(spark, (JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 3), (None, 4))
    )
    january_mtimes = get_file_mtimes(f"{table.path}/snapshot_date={JANUARY}")
    table.replace_partitions(make_snapshot_df(spark, (FEBRUARY, 5)))
    assert read_sorted_rows(table) == [(None, 4), (JANUARY, 1), (FEBRUARY, 5)]
    table.replace_dates(make_snapshot_df(spark), [FEBRUARY, None])
    assert read_sorted_rows(table) == [(JANUARY, 1)]
    assert get_file_mtimes(f"{table.path}/snapshot_date={JANUARY}") == january_mtimes


def test_merge_is_idempotent_across_compaction_levels(spark, tmp_path, monkeypatch):
    def sum_by_date(df):
        return df.groupBy("snapshot_date").agg(F.sum("n").cast("int").alias("n"))

    monkeypatch.setattr(merging, "FAN_IN", 2)
    table = MergeOnReadTable(
        spark, str(tmp_path / "sums"), ("snapshot_date",), combine=sum_by_date
    )
    table.overwrite(make_snapshot_df(spark, (JANUARY, 1), (FEBRUARY, 5)))
    for batch_id in range(11):
        for replayed_id in (batch_id, batch_id, 0):
            table.merge(
                make_snapshot_df(spark, (JANUARY, 1 << replayed_id)),
                "writer",
                replayed_id,
            )
        assert read_sorted_rows(table) == [(JANUARY, 2 << batch_id), (FEBRUARY, 5)]
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            == 2 + (batch_id + 1).bit_count()
        )
    table.merge(make_snapshot_df(spark, (FEBRUARY, 1)), "another writer", 0)
    assert read_sorted_rows(table)[1] == (FEBRUARY, 6)
    table.retire()
    table.merge(make_snapshot_df(spark, (None, 7)), "writer", 0)
    assert read_sorted_rows(table) == [(None, 7)]


def test_empty_table_exists_and_is_readable(spark, table):
    table.overwrite(make_snapshot_df(spark))
    assert (table.exists(), table.read().columns, read_sorted_rows(table)) == (
        True,
        ["snapshot_date", "n"],
        [],
    )


def test_partially_written_and_retired_tables_are_treated_as_missing(spark, table):
    table.overwrite(make_snapshot_df(spark, (JANUARY, 1)))
    table.retire()
    assert not table.exists() and table.read_or_empty("n int").isEmpty()
    table.replace_partitions(make_snapshot_df(spark, (FEBRUARY, 2)))
    assert read_sorted_rows(table) == [(FEBRUARY, 2)]

    failing_df = spark.range(1).selectExpr(
        "current_date() snapshot_date", "int(raise_error('lost')) n"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(failing_df, clustered=True)
    with pytest.raises(MissingInputError, match="missing or unfinished"):
        table.read()


def test_write_json_overwrites_entire_document(spark, tmp_path):
    path = str(tmp_path / "folder" / "document.json")
    assert files.read_json(spark, path) is None
    for document in ({"text": "é" * 100}, {"text": None}):
        files.write_json(spark, path, document)
        assert files.read_json(spark, path) == document
    assert [file.name for file in Path(path).parent.glob("[!.]*")] == ["document.json"]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_root(spark).removeprefix("file:")
    files_before = set(get_file_mtimes(checkpoint_dir))
    df = materialize(spark.range(3))
    assert df.count() == 3 and set(get_file_mtimes(checkpoint_dir)) - files_before


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
