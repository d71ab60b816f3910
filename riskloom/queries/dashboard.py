"""Report queries for the monitoring dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom import policy
from riskloom.jobs import monitoring
from riskloom.jobs.dashboard import publish_dashboard
from riskloom.plans import evaluation, reports
from riskloom.queries.portfolio import Portfolio
from riskloom.session import run_concurrently


def confusion_matrix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of default predictions for each monitored month."""
    portfolio = Portfolio(spark, data_dir)
    return reports.compute_confusion_matrices(portfolio.predictions, portfolio.labels)


def top_drift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features with the highest CSI for each model version and month."""
    return reports.get_top_drift_features(Portfolio(spark, data_dir).feature_drift)


def max_csi_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's top 15 features by maximum CSI across all months."""
    return reports.get_max_csi_features(Portfolio(spark, data_dir).feature_drift)


def performance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the performance, stability and default-rate charts."""
    return reports.build_performance_series(Portfolio(spark, data_dir).monitoring)


def month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses, key metrics and counts for each monitored month."""
    portfolio = Portfolio(spark, data_dir)
    return reports.build_month_summary(portfolio.monitoring, portfolio.feature_drift)


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six alert rules for each monitored month."""
    return reports.evaluate_alert_rules(month_summary(spark, data_dir))


def decision_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended action for each monitored month."""
    return reports.build_decision_banner(month_summary(spark, data_dir))


def dashboard_document(
    spark: SparkSession, data_dir: str, month: date | None = policy.MODELLING_END
) -> DataFrame:
    """Load the logged results into a datamart, publish its dashboard document and return the sections.

    Missing input tables are treated as empty.
    """
    portfolio = Portfolio(spark, data_dir, missing_as_empty=True)
    mart = portfolio.gold_datamart(model_store=False)
    model_registry, *_ = run_concurrently(
        spark,
        [
            portfolio.working_bank,
            lambda: mart.predictions.overwrite(portfolio.predictions),
            lambda: mart.evaluation.overwrite(
                evaluation.with_priority_metrics(portfolio.evaluation)
            ),
            lambda: monitoring.write_monitoring(mart, *portfolio.monitoring_inputs),
            lambda: monitoring.write_feature_drift(
                mart, mart.feature_store.read(), portfolio.models("promoted")
            ),
        ],
    )
    return publish_dashboard(mart, model_registry, month)
