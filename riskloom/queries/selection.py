"""Queries that evaluate the latest challenger search from its stored holdout scores."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.training import publish_decision
from riskloom.models import promotion
from riskloom.models.bank import ModelBank, get_latest_promoted
from riskloom.plans import evaluation, reports
from riskloom.queries.portfolio import Portfolio
from riskloom.sources.datamart import Datamart
from riskloom.sources.scratch import materialize


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's confusion counts, precision, recall and F1 at each threshold from 0.10 to 0.90."""
    return evaluation.threshold_sweep(Portfolio(spark, data_dir).holdout_scores)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each candidate's decision threshold on the validation set, subject to the recall floor."""
    return evaluation.select_best_thresholds(Portfolio(spark, data_dir).holdout_scores)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each candidate's precision-recall and ROC curves."""
    return evaluation.compute_curve_points(Portfolio(spark, data_dir).holdout_scores)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC-AUC and average precision for each candidate and holdout set."""
    return evaluation.ranking_metrics(Portfolio(spark, data_dir).holdout_scores)


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each candidate's metrics, recall gate result and complexity-adjusted score."""
    results = Portfolio(spark, data_dir).evaluation
    table = Datamart.scratch(spark).evaluation
    table.overwrite(evaluation.with_priority_metrics(results))
    return table.read().select(*results.columns)


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates that pass the recall gate; the top one is the challenger. Raise if none passes."""
    results = materialize(Portfolio(spark, data_dir).evaluation)
    evaluation.select_challenger(results)
    return evaluation.rank_eligible_candidates(results)


def feature_count_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best eligible candidate for each feature count."""
    return reports.build_feature_count_elbow(Portfolio(spark, data_dir).evaluation)


def family_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four model families, each with its best candidate."""
    return reports.build_family_leaderboard(Portfolio(spark, data_dir).evaluation)


def champion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed champion's validation and test metrics in one row."""
    portfolio = Portfolio(spark, data_dir)
    return reports.get_champion_metrics(
        get_latest_promoted(portfolio.versions), portfolio.evaluation
    )


def _evaluate_challenger_and_incumbents(portfolio: Portfolio) -> tuple[Row, DataFrame]:
    split_loans = portfolio.split_loans
    challenger = evaluation.select_challenger(portfolio.evaluation)
    is_challenger_validation = (F.col("model_name") == challenger.model_name) & (
        F.col("dataset") == "validation"
    )
    validation_loans = materialize(
        split_loans.join(
            portfolio.holdout_scores.filter(is_challenger_validation),
            "loan_id",
            "left_semi",
        )
    )
    labelled_features = portfolio.features_of(validation_loans).join(
        validation_loans.select("loan_id", "label"), "loan_id"
    )
    return challenger, promotion.rescore(
        portfolio.models("intercept IS NOT NULL"), labelled_features
    )


def incumbent_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved linear model on the challenger's validation loans."""
    _, incumbents = _evaluate_challenger_and_incumbents(Portfolio(spark, data_dir))
    return incumbents.select("model_version", "usable", *promotion.RESCORED)


def champion_promotion(
    spark: SparkSession, data_dir: str, bank: ModelBank | None = None
) -> DataFrame:
    """Compare the challenger with each saved linear model and record the decision against the champion in ``bank``.

    The tables hold only the challenger's scores, so if it is promoted, the registry marks it as scores-only and the
    next champion step retrains instead of reusing it. ``bank`` defaults to a scratch copy of the saved versions.
    """
    portfolio = Portfolio(spark, data_dir)
    challenger, incumbents = _evaluate_challenger_and_incumbents(portfolio)
    comparisons = materialize(promotion.decide(challenger, incumbents))

    bank = bank or portfolio.working_bank()
    candidate_count = portfolio.candidates.count()
    is_current = F.col("model_version").eqNullSafe(
        bank.champion_version() if bank.has_pointer() else None
    )
    champion_comparison = comparisons.filter(is_current).first()
    if champion_comparison is not None or not bank.has_pointer():
        versioned_challenger = challenger.asDict() | {
            "model_version": bank.next_version()
        }
        publish_decision(
            bank,
            versioned_challenger,
            champion_comparison,
            candidate_count=candidate_count,
        )

    def get_deployed_value(column_name: str) -> Column:
        return F.when(F.col("promoted"), challenger[column_name]).otherwise(
            F.col(column_name)
        )

    return comparisons.select(
        F.col("model_version").alias("incumbent_version"),
        is_current.alias("is_current"),
        F.lit(challenger.model_name).alias("challenger_model"),
        "promoted",
        get_deployed_value("model_name").alias("deployed_model"),
        get_deployed_value("decision_threshold").alias("decision_threshold"),
        F.lit(candidate_count).cast("long").alias("candidate_count"),
        "promotion_reason",
    )
