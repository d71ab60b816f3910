"""Tests for medallion layer builds: contents, skip conditions and resuming after an interruption."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.errors import GovernanceError, MissingInputError
from riskloom.jobs import medallion
from riskloom.sources.tables import Table
from tests.support import assert_same_rows, get_executed_plan


@pytest.mark.parametrize(("dates", "shuffled"), [(30, False), (900, True)])
def test_large_extract_is_shuffled_only_with_many_distinct_dates(
    spark, mart, monkeypatch, dates, shuffled
):
    plans = []
    monkeypatch.setattr(
        Table, "_write", lambda table, df, mode: plans.append(get_executed_plan(df))
    )
    extract_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "string(id) loan_id", f"string(id % {dates}) snapshot_date"
    )
    medallion.write_bronze(mart, {"lms": extract_df})
    assert ["Exchange" in plan for plan in plans] == [shuffled]


def test_unshuffled_extract_preserves_rows_when_later_dates_exceed_open_file_limit(
    spark, mart
):
    date_expr = "CASE WHEN id % 997 = 0 THEN NULL WHEN id % 991 = 0 THEN 'März' ELSE string(id % if(id < 24000, 3, 70)) END"
    extract_df = spark.range(0, 50_000, 1, 2).selectExpr(
        "string(id) loan_id", f"{date_expr} snapshot_date"
    )
    original_conf = spark.conf.getAll
    medallion.write_bronze(mart, {"lms": extract_df})
    assert spark.conf.getAll == original_conf
    assert_same_rows(mart.bronze["lms"].read(), extract_df)
    assert (
        len(list(Path(mart.bronze["lms"].path, "snapshot_date=0").glob("*.parquet")))
        == 2
    )


def test_build_requires_upstream_layer(mart):
    for build in (medallion.build_silver, medallion.build_gold):
        with pytest.raises(MissingInputError):
            build(mart)


def test_feature_store_with_target_leakage_is_not_written(mart, portfolio):
    with pytest.raises(GovernanceError, match="overdue_amt"):
        medallion.write_gold(
            mart,
            portfolio.features.withColumn("overdue_amt", F.lit(0.0)),
            portfolio.labels,
        )
    assert not mart.feature_store.exists()
