"""Tests for scoring, monitoring and reporting on a persisted datamart through the Python API and CLI."""

import json
import shutil
from datetime import date

import pytest
from riskloom.jobs.dashboard import publish_dashboard
from riskloom.jobs.reports import MODEL_REPORTS, REPORTS
from riskloom.queries import (
    dashboard,
    dashboard_sql,
    gold_sql,
    scoring_sql,
    selection_sql,
)
from tests.support import run_sql

DECEMBER = date(2024, 12, 1)


def test_dashboard_sections_match_reports_for_selected_month(spark, data_dir):
    sections = {
        row.section: row
        for row in dashboard.dashboard_document(spark, data_dir).collect()
    }
    version_filter = "WHERE model_version = '20240916T141145Z'"
    month_filter = f"{version_filter} AND snapshot_date = '{DECEMBER}'"
    registry_columns = "model_version, model_name, decision_threshold"
    expected_sql = {
        "months": f"SELECT snapshot_date FROM ({dashboard_sql.PERFORMANCE_SERIES}) {version_filter} ORDER BY 1",
        "summary": f"FROM ({dashboard_sql.MONTH_SUMMARY}) {month_filter}",
        "performance": f"FROM ({dashboard_sql.PERFORMANCE_SERIES}) {version_filter} ORDER BY snapshot_date",
        "drift": f"FROM ({dashboard_sql.TOP_DRIFT_FEATURES}) {month_filter} ORDER BY drift_rank",
        "confusion_matrix": f"FROM ({dashboard_sql.CONFUSION_MATRIX_BY_MONTH}) {month_filter}",
        "evaluation": f"FROM ({selection_sql.MODEL_EVALUATION}) ORDER BY model_name, dataset",
        "split_summary": f"FROM ({gold_sql.SPLIT_PERIOD_SUMMARY}) ORDER BY start_date, data_split",
        "registry": f"SELECT DISTINCT {registry_columns} FROM ({scoring_sql.BATCH_INFERENCE})",
    }
    assert sections.keys() == expected_sql.keys()
    for name, sql in expected_sql.items():
        items = json.loads(json.dumps(run_sql(sql, data_dir).to_pylist(), default=str))
        assert (sections[name].selected_month, sections[name].item_count) == (
            DECEMBER,
            len(items),
        )
        assert json.loads(sections[name].content) == [
            pytest.approx(item) for item in items
        ]


@pytest.mark.parametrize(("absent", "sections"), [("holdout_scores*", 8), ("*", 0)])
def test_dashboard_query_treats_missing_inputs_as_empty(
    spark, data_root, tmp_path, absent, sections
):
    input_dir = shutil.copytree(
        f"{data_root}/sf0.001",
        tmp_path / "tables",
        ignore=shutil.ignore_patterns(absent),
    )
    item_counts = dict(
        dashboard.dashboard_document(spark, str(input_dir))
        .select("section", "item_count")
        .collect()
    )
    assert len(item_counts) == sections and all(
        (count == 0) == (name == "evaluation") for name, count in item_counts.items()
    )
