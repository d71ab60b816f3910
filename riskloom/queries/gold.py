"""Gold-layer queries for loans, labels, data splits and the feature store."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import medallion, reconciliation
from riskloom.plans import features, governance, loans, quality, reports
from riskloom.queries.portfolio import Portfolio
from riskloom.sources.datamart import Datamart
from riskloom.sources.scratch import materialize


def loan_repayment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month on book, missed instalments and days past due for each ledger row."""
    return loans.compute_repayment_status(Portfolio(spark, data_dir).silver("lms"))


def loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one application record per loan in the modelling window."""
    return loans.get_applications(Portfolio(spark, data_dir).conformed("lms"))


def financial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit history length, loan count and affordability ratios for each financial record."""
    return features.build_financial_features(
        Portfolio(spark, data_dir).silver("financials")
    )


def clickstream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the clickstream features per customer and snapshot."""
    return features.build_clickstream_features(
        Portfolio(spark, data_dir).silver("clickstream")
    )


def label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the default label of every loan that has reached its sixth month on book."""
    table = Datamart.scratch(spark).label_store
    table.overwrite(Portfolio(spark, data_dir).labels)
    return table.read()


def loan_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's label and split assignment: train, validation, test or out-of-time."""
    return Portfolio(spark, data_dir).split_loans.select(
        "loan_id", "label", "data_split"
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, default rate and class weights of each split."""
    return loans.compute_class_balance(Portfolio(spark, data_dir).split_loans)


def split_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application date range of each split."""
    return reports.summarize_split_periods(Portfolio(spark, data_dir).split_loans)


def default_rate_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan counts and observed default rates by application month and occupation."""
    portfolio = Portfolio(spark, data_dir)
    return loans.compute_default_rate_by_occupation(
        portfolio.labels, portfolio.silver("attributes")
    )


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrears and cures by application month and month on book, to show what the month-six label misses."""
    return loans.compute_vintage_curves(Portfolio(spark, data_dir).conformed("lms"))


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each loan's features as of its application date."""
    table = Datamart.scratch(spark).feature_store
    table.overwrite(Portfolio(spark, data_dir).features)
    return table.read()


def feature_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month's applications covered by each feature source."""
    return Portfolio(spark, data_dir).coverage()


def feature_source_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's monthly coverage with its development-year baseline and flag material drops."""
    return governance.detect_coverage_incidents(
        feature_source_coverage(spark, data_dir)
    )


def feature_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, moments, quartiles and outliers per split and numeric feature."""
    return quality.profile_features(materialize(Portfolio(spark, data_dir).features))


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three Gold stores from the stored Silver tables and return loan counts per partition."""
    mart = Datamart.scratch(spark)
    medallion.write_silver(mart, Portfolio(spark, data_dir).raw_tables())
    medallion.build_gold(mart)
    return reconciliation.gold_summary(mart)
