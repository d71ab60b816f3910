"""Model governance rules that map monthly monitoring results to actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import display
from riskloom.functions.stability import SIGNIFICANT, STABLE, WATCH, worst_status
from riskloom.plans.drift import with_drift_counts
from riskloom.plans.monitoring import VERSION_MONTH_KEY, streak_length

REPAIR_SOURCE = "repair_source"
REFRESH = "refresh"
REVIEW_PERFORMANCE = "review_performance"
REVIEW_DRIFT = "review_drift"
CONTINUE = "continue"


def detect_coverage_incidents(
    coverage: DataFrame, max_relative_drop: float = policy.MATERIAL_COVERAGE_LOSS
) -> DataFrame:
    """Flag months where a source's coverage drops materially below its development (training) year baseline.

    The baseline is fixed, so an outage stays flagged however long it lasts. Months before that year have no baseline.
    """
    year = F.year("snapshot_date")
    source_window = Window.partitionBy("table_name")
    matched_count, application_count = (
        F.sum(F.when(year == policy.DEVELOPMENT_YEAR, F.col(name))).over(source_window)
        for name in ("matched_count", "application_count")
    )
    baseline_coverage = F.when(
        year >= policy.DEVELOPMENT_YEAR, F.try_divide(matched_count, application_count)
    )
    is_incident = F.coalesce(
        F.col("coverage") < baseline_coverage * (1 - max_relative_drop), F.lit(False)
    )
    return coverage.select(
        *("snapshot_date", "table_name", "application_count", "coverage"),
        baseline_coverage.alias("usual_coverage"),
        is_incident.alias("incident"),
    )


def build_governance_review(
    monitoring: DataFrame,
    drift: DataFrame,
    coverage: DataFrame,
    sustained_months: int = policy.SUSTAINED_MONTHS,
) -> DataFrame:
    """Determine the ``action`` for each monitored month and return it with the supporting metrics.

    A month is adverse if performance is degraded while scores or features drift; ``sustained_months`` in a row trigger
    a challenger refresh. A source incident takes precedence and resets the streak, because imputed values look like
    drift and retraining would fit to the outage. Recall below the floor is escalated regardless of cause.
    """
    incidents = (
        detect_coverage_incidents(coverage)
        .groupBy("snapshot_date")
        .agg(F.bool_or("incident").alias("incident"))
    )
    feature_status = F.when(F.col("significant_feature_count") > 0, SIGNIFICANT).when(
        F.col("watch_feature_count") > 0, WATCH
    )
    drift_status = F.col("drift_status")
    has_incident = F.col("incident").eqNullSafe(True)
    is_degraded = F.col("performance_drift_status").isin(WATCH, SIGNIFICANT)
    action = (
        F.when(has_incident, REPAIR_SOURCE)
        .when(F.col("adverse_streak") >= sustained_months, REFRESH)
        .when(is_degraded, REVIEW_PERFORMANCE)
        .when(drift_status == SIGNIFICANT, REVIEW_DRIFT)
        .when(drift_status == WATCH, WATCH)
        .otherwise(CONTINUE)
    )
    return (
        with_drift_counts(monitoring, drift)
        .join(incidents, "snapshot_date", "left")
        .withColumn(
            "drift_status", worst_status(F.col("data_drift_status"), feature_status)
        )
        .withColumn(
            "adverse_streak",
            streak_length(is_degraded & (drift_status != STABLE) & ~has_incident),
        )
        .select(
            *(*VERSION_MONTH_KEY, "recall", "performance_drift_status", "drift_status"),
            display.status_tone(drift_status).alias("tone"),
            has_incident.alias("source_incident"),
            (F.col("recall") < policy.RECALL_FLOOR).eqNullSafe(True).alias("escalate"),
            "adverse_streak",
            action.alias("action"),
        )
    )
