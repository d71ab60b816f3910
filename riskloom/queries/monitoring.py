"""Score drift, delayed-label performance and feature drift of the deployed models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs import monitoring as jobs
from riskloom.jobs.governance import retrain_if_required
from riskloom.jobs.training import train_champion
from riskloom.plans import drift, governance, monitoring
from riskloom.plans.monitoring import MONITORING_SCHEMA, VERSION_MONTH_KEY
from riskloom.queries.portfolio import Portfolio
from riskloom.sources.datamart import Datamart
from riskloom.sources.schemas import column_names
from riskloom.sources.scratch import materialize


def score_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the decile bins of each model version's training scores."""
    table = Datamart.scratch(spark).score_baseline
    table.overwrite(monitoring.score_baseline(Portfolio(spark, data_dir).predictions))
    return table.read()


def score_distribution_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly score distribution over the baseline bins, with each bin's PSI contribution."""
    portfolio = Portfolio(spark, data_dir)
    return monitoring.compute_score_distribution(
        portfolio.predictions, portfolio.versions
    )


def score_psi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population stability index (PSI) of scores per model version and month."""
    portfolio = Portfolio(spark, data_dir)
    return monitoring.compute_score_psi(portfolio.predictions, portfolio.versions)


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly default rates per model version, with performance metrics where labels have matured."""
    portfolio = Portfolio(spark, data_dir)
    return monitoring.compute_performance(portfolio.predictions, portfolio.labels)


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's ranking metrics over its full history, to within 0.01."""
    portfolio = Portfolio(spark, data_dir)
    return monitoring.estimate_ranking_metrics(portfolio.predictions, portfolio.labels)


def model_monitoring(
    spark: SparkSession, data_dir: str, month: date | None = None
) -> DataFrame:
    """Write and return the monitoring table for ``month``, or for all months by default."""
    portfolio = Portfolio(spark, data_dir)
    mart = Datamart.scratch(spark)
    jobs.write_monitoring(mart, *portfolio.monitoring_inputs, month and [month])
    return mart.monitoring.read().select(*column_names(MONITORING_SCHEMA))


def monitoring_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly monitoring metrics per data split, keeping training loans out of reported performance."""
    return monitoring.build_monitoring_table(
        *Portfolio(spark, data_dir).monitoring_inputs, by_split=True
    )


def matured_label_refresh(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2024, 9, 1)
) -> DataFrame:
    """Build the monitoring table as of ``as_of_date``, then refresh only the months with newly matured labels."""
    portfolio = Portfolio(spark, data_dir)
    mart = Datamart.scratch(spark)
    predictions, labels, versions = portfolio.monitoring_inputs
    jobs.write_monitoring(
        mart,
        predictions,
        labels.filter(F.col("label_observation_date") <= as_of_date),
        versions,
    )
    before_refresh = materialize(
        mart.monitoring.read().select(
            *VERSION_MONTH_KEY,
            F.col("observation_status").alias("earlier_observation_status"),
            F.col("labelled_record_count").alias("earlier_labelled_count"),
        )
    )
    refreshed_months = jobs.refresh_matured_months(
        mart, predictions, labels, versions, as_of_date
    )
    return (
        mart.monitoring.read()
        .select(
            *column_names(MONITORING_SCHEMA),
            F.col("snapshot_date").isin(refreshed_months).alias("refreshed"),
        )
        .join(before_refresh, list(VERSION_MONTH_KEY))
    )


def feature_drift_monitoring(
    spark: SparkSession, data_dir: str, month: date | None = None
) -> DataFrame:
    """Write and return feature drift of current and former champions for ``month``, or for all months by default."""
    portfolio = Portfolio(spark, data_dir)
    mart = Datamart.scratch(spark)
    jobs.write_feature_drift(
        mart, *portfolio.features_and_models("promoted"), month and [month]
    )
    return mart.feature_drift.read()


def drift_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count consecutive months of score drift, degraded performance, and both together."""
    return monitoring.with_streaks(Portfolio(spark, data_dir).monitoring).select(
        *(*VERSION_MONTH_KEY, "data_drift_status", "performance_drift_status"),
        *("drift_streak", "degraded_streak", "joint_streak"),
    )


def drift_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the monthly drift of each champion input to missing or changed values."""
    portfolio = Portfolio(spark, data_dir)
    champion = portfolio.champion()
    return drift.find_root_causes(
        materialize(portfolio.features_for([champion])), champion
    )


def _review_score_log(
    portfolio: Portfolio, score_log: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Build the governance review of current and former champions for the months in ``score_log``."""
    versions = portfolio.versions.filter("promoted")
    predictions = materialize(monitoring.get_current_predictions(score_log, versions))
    feature_drift = portfolio.feature_drift
    return governance.build_governance_review(
        monitoring.build_monitoring_table(predictions, portfolio.labels, versions),
        feature_drift,
        coverage,
    )


def governance_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the escalation flag and action per logged month for current and former champions."""
    portfolio = Portfolio(spark, data_dir)
    table = Datamart.scratch(spark).governance_review
    table.overwrite(
        _review_score_log(
            portfolio,
            portfolio.score_log.union(portfolio.champion_score_log),
            portfolio.coverage(),
        )
    )
    return table.read()


def drift_triggered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the governance review on the score log and retrain challengers if its current month requires a refresh."""
    portfolio = Portfolio(spark, data_dir)
    review = materialize(
        _review_score_log(portfolio, portfolio.score_log, portfolio.coverage(end=None))
    )
    bank = portfolio.working_bank()
    return retrain_if_required(
        bank,
        review,
        lambda **metadata: train_champion(portfolio.gold_datamart(), bank, **metadata),
    )
