"""Registry of the reports available for a stored datamart, keyed by name."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.jobs import reconciliation
from riskloom.models.bank import ModelBank
from riskloom.plans import (
    drift,
    governance,
    loans,
    monitoring,
    quality,
    reports,
    shadows,
)
from riskloom.sources.datamart import Datamart
from riskloom.sources.schemas import FEATURE_SOURCES, SOURCES


def _read_bronze(mart: Datamart) -> dict[str, DataFrame]:
    return {source: mart.bronze[source].read() for source in SOURCES}


def _read_silver(
    mart: Datamart, sources: Iterable[str] = SOURCES
) -> dict[str, DataFrame]:
    return {source: mart.silver[source].read() for source in sources}


def _build_month_summary(mart: Datamart) -> DataFrame:
    return reports.build_month_summary(
        mart.monitoring.read(), mart.feature_drift.read()
    )


def source_coverage(mart: Datamart) -> DataFrame:
    """Report how many of each month's applications each stored feature source covers."""
    applications = loans.get_applications(mart.silver["lms"].read(), end=None)
    return quality.compute_source_coverage(
        applications, _read_silver(mart, FEATURE_SOURCES)
    )


REPORTS: dict[str, Callable[[Datamart], DataFrame]] = {
    # Layer reconciliation.
    "bronze-volume": reconciliation.bronze_summary,
    "silver-reconciliation": lambda mart: reconciliation.silver_summary(
        mart, _read_bronze(mart)
    ),
    "gold-counts": reconciliation.gold_summary,
    # Data quality.
    "blank-cells": lambda mart: quality.count_blank_cells(_read_bronze(mart)),
    "duplicate-keys": lambda mart: quality.find_duplicate_keys(_read_bronze(mart)),
    "moments": lambda mart: quality.profile_numeric_moments(_read_silver(mart)),
    "outliers": lambda mart: quality.profile_numeric_outliers(_read_silver(mart)),
    "calendar": lambda mart: quality.compute_calendar_coverage(_read_silver(mart)),
    "source-coverage": source_coverage,
    "source-incidents": lambda mart: governance.detect_coverage_incidents(
        source_coverage(mart)
    ),
    "feature-profile": lambda mart: quality.profile_features(mart.feature_store.read()),
    # Loan book.
    "split-periods": lambda mart: reports.summarize_split_periods(
        mart.feature_store.read()
    ),
    "default-rates": lambda mart: loans.compute_default_rate_by_occupation(
        mart.label_store.read(), mart.silver["attributes"].read()
    ),
    "vintages": lambda mart: loans.compute_vintage_curves(
        mart.silver["lms"].read(), end=None
    ),
    # Latest model search.
    "elbow": lambda mart: reports.build_feature_count_elbow(mart.evaluation.read()),
    "leaderboard": lambda mart: reports.build_family_leaderboard(
        mart.evaluation.read()
    ),
    # Monitoring.
    "performance": lambda mart: reports.build_performance_series(
        mart.monitoring.read()
    ),
    "confusion": lambda mart: reports.compute_confusion_matrices(
        mart.predictions.read(), mart.label_store.read()
    ),
    "streaks": lambda mart: monitoring.with_streaks(mart.monitoring.read()),
    "top-drift": lambda mart: reports.get_top_drift_features(mart.feature_drift.read()),
    "worst-drift": lambda mart: reports.get_max_csi_features(mart.feature_drift.read()),
    "summary": _build_month_summary,
    "alerts": lambda mart: reports.evaluate_alert_rules(_build_month_summary(mart)),
    "banner": lambda mart: reports.build_decision_banner(_build_month_summary(mart)),
}


def shadow_comparison(mart: Datamart, bank: ModelBank) -> DataFrame:
    """Compare every saved model version that can score with the champion, on the stored out-of-time loans."""
    champion = bank.champion()
    saved_models = [
        bank.load(model.model_version) for model in bank.describe(F.lit(True))
    ]
    oot_features = mart.feature_store.read().filter(
        F.col("data_split") == policy.OUT_OF_TIME
    )
    return shadows.compare_shadow_models(
        oot_features,
        mart.label_store.read(),
        champion,
        [model for model in saved_models if model.can_score],
    )


# Reports that also need the saved models.
MODEL_REPORTS: dict[str, Callable[[Datamart, ModelBank], DataFrame]] = {
    "shadows": shadow_comparison,
    "drift-causes": lambda mart, bank: drift.find_root_causes(
        mart.feature_store.read(), bank.champion()
    ),
}
