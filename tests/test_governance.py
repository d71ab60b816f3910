"""Tests for the monitoring conditions that trigger challenger retraining."""

from datetime import date

import pytest

from riskloom.jobs.governance import retrain_if_required, refresh_on_drift, write_review
from riskloom.operators.frames import create_local_frame
from riskloom.plans import governance
from riskloom.plans.drift import DRIFT_SCHEMA
from riskloom.plans.monitoring import MONITORING_SCHEMA
from riskloom.queries import monitoring, monitoring_sql
from riskloom.sources.scratch import materialize
from tests.support import assert_matches_sql

CALM = ("stable", "stable")
DRIFTING = ("watch", "stable")
DEGRADED = ("stable", "watch")
BOTH = ("significant_drift", "watch")
PENDING = ("watch", "labels_pending")
COVERAGE_SCHEMA = "snapshot_date date, table_name string, application_count long, matched_count long, coverage double"


def make_monitoring_rows(statuses, version="v1", recall=0.8):
    """Build monthly monitoring rows from (data status, performance status) pairs, starting in January 2024."""
    return [
        {
            "model_version": version,
            "snapshot_date": date(2024, month, 1),
            "observation_status": (
                performance_status
                if performance_status == "labels_pending"
                else "observed"
            ),
            "recall": None if performance_status == "labels_pending" else recall,
            "data_drift_status": data_status,
            "performance_drift_status": performance_status,
        }
        for month, (data_status, performance_status) in enumerate(statuses, start=1)
    ]


@pytest.fixture
def review(spark, bank):
    """Return a helper that runs a governance review with v1 as champion.

    `matched` is the source coverage percentage for each month; the baseline is 90.
    The helper returns the reviewed rows and all retraining calls recorded so far.
    """
    retrain_calls = []
    bank.point_to("v1")

    def fake_retrain(**metadata):
        retrain_calls.append(metadata)
        bank.write_registry(metadata | {"latest_challenger_promoted": True})
        return bank.registry()

    def run_review(monitoring_rows, matched=(), drift=()):
        matched_by_date = {date(2023, 6, 1): 90} | {
            date(2024, month, 1): n for month, n in enumerate(matched, start=1)
        }
        base_row = {"table_name": "clickstream", "application_count": 100}
        coverage = [
            dict(base_row, snapshot_date=day, matched_count=n, coverage=n / 100)
            for day, n in matched_by_date.items()
        ]
        tables = [
            (monitoring_rows, MONITORING_SCHEMA),
            (drift, DRIFT_SCHEMA),
            (coverage, COVERAGE_SCHEMA),
        ]
        review_df = materialize(
            governance.build_governance_review(
                *[create_local_frame(spark, *table) for table in tables]
            )
        )
        return (
            retrain_if_required(bank, review_df, fake_retrain)
            .orderBy("model_version", "snapshot_date")
            .collect(),
            retrain_calls,
        )

    return run_review


def test_sustained_drift_with_degraded_performance_retrains_once(review):
    for first_call in (True, False):
        rows, retrain_calls = review(
            make_monitoring_rows([CALM, BOTH, BOTH, BOTH, PENDING])
        )
        assert retrain_calls == [{"refresh_evidence": "v1/2024-04-01"}]
        assert [
            row
            for row in rows
            if row.is_current or row.refreshed or row.refreshed_before
        ] == [rows[3]]
        assert (rows[3].action, rows[3].promoted) == ("refresh", True)
        assert (rows[3].refreshed, rows[3].refreshed_before) == (
            first_call,
            not first_call,
        )


def test_single_signal_or_broken_streak_does_not_retrain(review):
    statuses = (
        [DRIFTING] * 3
        + [("significant_drift", "stable")]
        + [DEGRADED] * 3
        + [BOTH, BOTH, CALM, BOTH]
    )
    rows, retrain_calls = review(make_monitoring_rows(statuses))
    assert not retrain_calls
    assert [row.action for row in rows] == (
        ["watch"] * 3
        + ["review_drift"]
        + ["review_performance"] * 5
        + ["continue", "review_performance"]
    )
    assert [row.tone for row in rows[2:5]] == ["watch", "alert", "stable"]


def test_feature_drift_triggers_retraining_like_score_drift(review):
    monitoring_rows = make_monitoring_rows([DEGRADED] * 3)
    rows, retrain_calls = review(
        monitoring_rows,
        drift=[row | {"drift_status": "watch"} for row in monitoring_rows],
    )
    assert [row.adverse_streak for row in rows] == [1, 2, 3] and retrain_calls


def test_source_coverage_drop_blocks_retraining(review):
    rows, retrain_calls = review(
        make_monitoring_rows([CALM, BOTH, BOTH, BOTH]), matched=[90, 88, 80, 40]
    )
    assert not retrain_calls
    assert (rows[-1].action, rows[-1].source_incident, rows[-1].escalate) == (
        "repair_source",
        True,
        False,
    )


def test_prolonged_outage_does_not_become_baseline_and_low_recall_still_escalates(
    review,
):
    rows, retrain_calls = review(
        make_monitoring_rows([BOTH] * 11 + [PENDING], recall=0.69), matched=[60] * 12
    )
    assert not retrain_calls and {row.action for row in rows} == {"repair_source"}
    assert [row.escalate for row in rows] == [True] * 11 + [False]


def test_outage_resets_adverse_streak(review):
    rows, retrain_calls = review(
        make_monitoring_rows([BOTH] * 5), matched=[90, 90, 10, 10, 90]
    )
    assert not retrain_calls and [row.adverse_streak for row in rows] == [1, 2, 0, 0, 1]


def test_retraining_depends_on_champion_not_newer_undeployed_version(review):
    assert not review(
        make_monitoring_rows([CALM] * 3) + make_monitoring_rows([BOTH] * 3, "v2")
    )[1]
    assert review(
        make_monitoring_rows([BOTH] * 3) + make_monitoring_rows([CALM] * 3, "v2")
    )[1] == [{"refresh_evidence": "v1/2024-03-01"}]


def test_stale_or_missing_evidence_does_not_retrain(review):
    assert review([]) == ([], [])
    assert not review(make_monitoring_rows([BOTH, BOTH, BOTH, CALM]))[1]


def test_logged_drift_is_attributed_to_clickstream_outage(spark, data_dir):
    decisions_df = monitoring.drift_triggered_refresh(spark, data_dir)
    date_filter = "snapshot_date <= DATE '2024-12-01'"
    version_filter = (
        "model_version NOT IN (SELECT model_version FROM champion_score_log)"
    )
    expected_sql = f"FROM ({monitoring_sql.GOVERNANCE_REVIEW}) WHERE {date_filter} AND {version_filter}"
    assert_matches_sql(
        decisions_df.filter(date_filter).select(*decisions_df.columns[:10]),
        expected_sql,
        data_dir,
    )
    (current,) = decisions_df.filter("is_current").collect()
    assert (current.snapshot_date, current.action, current.refreshed) == (
        date(2024, 12, 1),
        "repair_source",
        False,
    )
