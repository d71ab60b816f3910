"""Scoring queries that use the saved champion model without retraining it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom import policy
from riskloom.jobs import runs, scoring
from riskloom.operators.calendar import on_dates
from riskloom.plans import loans, shadows
from riskloom.plans.monitoring import PREDICTION_SCHEMA
from riskloom.queries.portfolio import Portfolio
from riskloom.sources.datamart import Datamart
from riskloom.sources.schemas import column_names
from riskloom.sources.scratch import materialize

FIRST_DEPLOYED_MONTH = date(policy.DEVELOPMENT_YEAR + 1, 1, 1)


def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score log deduplicated to the current prediction for each model version and loan."""
    return Portfolio(spark, data_dir).predictions.select(
        *column_names(PREDICTION_SCHEMA)
    )


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the champion's prediction for every loan."""
    portfolio = Portfolio(spark, data_dir)
    mart = Datamart.scratch(spark)
    champion = portfolio.champion()
    scoring.write_predictions(
        mart, champion, portfolio.features, book=portfolio.split_loans
    )
    return mart.predictions.read().select(*column_names(PREDICTION_SCHEMA))


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each usable shadow scorecard's decisions with the champion's on out-of-time loans, by month."""
    portfolio = Portfolio(spark, data_dir)
    champion = portfolio.champion()
    oot_features = portfolio.features_where(
        loans.start_year() > policy.DEVELOPMENT_YEAR
    )
    return shadows.compare_shadow_models(
        oot_features,
        portfolio.labels,
        champion,
        portfolio.models("intercept IS NOT NULL"),
    )


def monthly_inference_upsert(
    spark: SparkSession,
    data_dir: str,
    months: tuple[date, ...] = (policy.MODELLING_END, policy.MODELLING_END),
) -> DataFrame:
    """Score each of ``months``, overwriting only that month's partition, and return all logged predictions.

    By default the same month is scored twice to simulate a retry.
    """
    portfolio = Portfolio(spark, data_dir)
    mart = Datamart.scratch(spark)
    mart.predictions.overwrite(portfolio.predictions)
    champion = portfolio.champion()
    features = materialize(on_dates(portfolio.features_for([champion]), months))
    for month in months:
        scoring.write_predictions(mart, champion, features, [month])
    return mart.predictions.read().select(*column_names(PREDICTION_SCHEMA))


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    end_dates: tuple[date, ...] = (date(2024, 6, 1), policy.MODELLING_END),
) -> DataFrame:
    """Backfill from the first deployed month to each of ``end_dates`` and return the monthly monitoring results.

    By default the first backfill stops at mid-year and the second reruns over the whole year.
    """
    portfolio = Portfolio(spark, data_dir)
    mart = portfolio.gold_datamart(model_store=False)
    bank = portfolio.working_bank()
    for end_date in end_dates:
        runs.backfill(mart, bank, FIRST_DEPLOYED_MONTH, end_date)
    return runs.monitored_months(mart)
