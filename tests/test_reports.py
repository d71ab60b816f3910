"""Test reports on small datasets against hand-calculated results."""

from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F

from riskloom.functions.display import status_tone
from riskloom.models.inputs import ModelInput
from riskloom.models.saved import SavedModel
from riskloom.operators.frames import create_local_frame
from riskloom.plans import drift, loans, monitoring, reports, shadows, silver
from riskloom.sources.schemas import SOURCE_COLUMNS, build_string_schema

JANUARY, FEBRUARY, MARCH, JUNE = (date(2024, month, 1) for month in (1, 2, 3, 6))


@pytest.fixture(scope="module")
def months(spark):
    fields = ("snapshot_date", "psi", "data_drift_status", "performance_drift_status")
    rows = [
        (JANUARY, 0.05, "stable", "stable"),
        (FEBRUARY, 0.25, "watch", "stable"),
        (MARCH, 0.26, "significant_drift", "significant_drift"),
        (JUNE, 0.10, "watch", "labels_pending"),
    ]
    records = [dict(zip(fields, row), model_version="v1") for row in rows]
    return create_local_frame(spark, records, monitoring.MONITORING_SCHEMA)


@pytest.fixture(scope="module")
def summary(spark, months):
    drift_rows = [
        {
            "model_version": "v1",
            "snapshot_date": MARCH,
            "drift_status": "significant_drift",
        }
    ] * 2
    return reports.build_month_summary(
        months, create_local_frame(spark, drift_rows, drift.DRIFT_SCHEMA)
    )


def make_scorecard(version, threshold, source="x"):
    baseline = {"baseline_cuts": [0.5], "baseline_shares": [0.5, 0.5]}
    model_input = ModelInput(
        "x_std", source, lower_cap=-9.0, upper_cap=9.0, coefficient=1.0, **baseline
    )
    model_kwargs = {"intercept": 0.0, "model_family": "linear", "governance_score": 0.5}
    return SavedModel(
        version,
        version,
        1,
        1,
        threshold,
        0.8,
        0.6,
        0.3,
        [0.5],
        [0.5, 0.5],
        [model_input],
        **model_kwargs,
    )


def make_feature_store(spark, rows):
    fields = ("snapshot_date", "data_split", "x", "label")
    records = [dict(zip(fields, row), loan_id=str(n)) for n, row in enumerate(rows)]
    return create_local_frame(
        spark,
        records,
        "loan_id string, snapshot_date date, data_split string, x double, label int",
    )


def test_streaks_span_missing_months_and_reset_on_pending_labels(months):
    streaks = monitoring.with_streaks(months).orderBy("snapshot_date").collect()
    assert [row[-3:] for row in streaks] == [(0, 0, 0), (1, 0, 0), (2, 1, 1), (3, 0, 0)]


def test_alerts_fire_only_above_thresholds(summary):
    alerts_df = (
        reports.evaluate_alert_rules(summary)
        .filter("tone <> 'stable' AND rule_name <> 'action'")
        .drop("model_version")
    )
    assert set(alerts_df.collect()) == {
        (FEBRUARY, "psi_watch", "Triggered", "watch"),
        (MARCH, "psi_watch", "Triggered", "watch"),
        (MARCH, "psi_significant", "Triggered", "alert"),
        (MARCH, "csi_significant", "2 features", "alert"),
        (MARCH, "performance_drift", "significant drift", "watch"),
        (JUNE, "performance_drift", "labels pending", "watch"),
    }


def test_banner_prioritizes_performance_over_drift(summary):
    banners_df = (
        reports.build_decision_banner(summary)
        .orderBy("snapshot_date")
        .select("population", "action", "drift_note")
    )
    assert list(map(tuple, banners_df.take(3))) == [
        ("Stable", "Continue Monitoring", "No significant feature drift"),
        (
            "Watch",
            "Investigate data drift; retraining trigger not met",
            "No significant feature drift",
        ),
        ("Significant", "Escalate Performance Review", "Significant PSI/CSI detected"),
    ]


def test_status_tone_maps_every_status(spark):
    statuses = [
        "stable",
        "pass",
        "watch",
        "significant_drift",
        "fail",
        "labels_pending",
        None,
    ]
    tones = (
        spark.range(1)
        .select(*[status_tone(F.lit(status)) for status in statuses])
        .first()
    )
    assert list(tones) == [
        "stable",
        "stable",
        "watch",
        "alert",
        "alert",
        "neutral",
        "neutral",
    ]


def test_vintages_count_first_arrears_and_cures_across_gaps(spark):
    # Fields: loan, month on book, calendar month, arrears. A's month 1 is restated later; C has no application record.
    ledger = [
        "A 0 1 0",
        "A 1 2 20",
        "A 1 3 0",
        "A 3 4 0",
        "A 4 5 20",
        "B 0 1 0",
        "B 1 2 0",
        "B 4 5 20",
        "C 1 2 20",
    ]
    fields = ("loan_id", "installment_num", "snapshot_date", "overdue_amt")
    rows = [
        dict(zip(fields, row.split()), customer_id="c", due_amt="10") for row in ledger
    ]
    rows = [row | {"snapshot_date": f"2024-{row['snapshot_date']}"} for row in rows]
    raw_df = create_local_frame(
        spark, rows, build_string_schema(SOURCE_COLUMNS["lms"]).toDDL()
    )
    assert sorted(
        loans.compute_vintage_curves(silver.conform(raw_df, "lms")).collect()
    ) == [
        (JANUARY, 0, 2, 2, 0, 0, 0, 0, 0.0),
        (JANUARY, 1, 2, 2, 1, 1, 1, 0, 0.5),
        (JANUARY, 3, 2, 1, 0, 1, 0, 1, 0.0),
        (JANUARY, 4, 2, 2, 2, 2, 1, 0, 1.0),
    ]


def test_shadow_model_with_lower_threshold_detects_additional_default(spark):
    features_df = make_feature_store(
        spark,
        [
            (JUNE, "oot", x, label)
            for x, label in [(2, 1), (-0.5, 1), (-0.6, None), (-0.4, 0), (-3, 0)]
        ],
    )
    champion = make_scorecard("v1", 0.5)
    candidates = [
        champion,
        make_scorecard("v2", 0.3),
        make_scorecard("v3", 0.3, source="gone"),
    ]
    (row,) = shadows.compare_shadow_models(
        features_df.drop("label"), features_df.dropna(), champion, candidates
    ).collect()
    assert row == (
        "v2",
        JUNE,
        5,
        3,
        0,
        1,
        0,
        0.0,
        1.0,
        pytest.approx(5 / 6),
        0.5,
        pytest.approx(5 / 6),
    )
    assert shadows.compare_shadow_models(
        features_df.drop("label"), features_df, champion, []
    ).isEmpty()


def test_root_causes_distinguish_missing_from_changed_values(spark):
    groups = {
        (JANUARY, "train"): [0, 1, 0, 1],
        (FEBRUARY, "oot"): [0, 1, None, None],
        (MARCH, "oot"): [1, 1, 1, 0],
    }
    features_df = make_feature_store(
        spark,
        [
            (*group, x, 0)
            for group, values in (groups | {(JUNE, "oot"): [None]}).items()
            for x in values
        ],
    )
    causes = sorted(
        drift.find_root_causes(features_df, make_scorecard("v1", 0.5)).collect()
    )
    assert [(row.missing_share, row.present_csi, row.cause) for row in causes] == [
        (0.0, 0.0, "none"),
        (0.5, 0.0, "missing_values"),
        (0.0, pytest.approx(0.25 * log(3)), "changed_values"),
        (1.0, None, "missing_values"),
    ]
    assert drift.find_root_causes(
        features_df.filter("data_split = 'oot'"), make_scorecard("v1", 0.5)
    ).isEmpty()
