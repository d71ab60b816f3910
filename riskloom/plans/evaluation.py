"""Holdout evaluation and ranking of candidate models, subject to the recall floor."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.errors import GovernanceError
from riskloom.functions.classification import (
    round_for_ranking,
    governance_metrics,
    priority_metrics,
)
from riskloom.operators import curves
from riskloom.operators.frames import broadcast_if_small
from riskloom.operators.ranking import deduplicate_by_order
from riskloom.sources.schemas import column_names

HOLDOUT_KEYS = ("model_name", "dataset")
METRICS = ("roc_auc", "pr_auc", "precision", "recall", "f1_score")
# Metrics used to rank models that meet the recall floor, in priority order.
RANKING_MEASURES = ("governance_score", "pr_auc", "recall", "precision")
EVALUATION_SCHEMA = """
    model_name string, dataset string, base_model_name string, model_family string, feature_set_name string,
    feature_count int, simplicity_tier int, hyperparameters string, decision_threshold double,
    roc_auc double, pr_auc double, precision double, recall double, f1_score double,
    simplicity_penalty double, feature_count_penalty double, governance_score double,
    p0_pass boolean, used_for_champion_selection boolean
"""


def join_scores_with_labels(
    holdout_scores: DataFrame, candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one valid score per listed candidate, dataset and labelled loan, keeping the highest across retries."""
    return (
        holdout_scores.filter(F.col("default_probability").between(0, 1))
        .join(
            broadcast_if_small(candidates.select("model_name")),
            "model_name",
            "left_semi",
        )
        .groupBy(*HOLDOUT_KEYS, "loan_id")
        .agg(F.max("default_probability").alias("default_probability"))
        .join(labels.select("loan_id", "label"), "loan_id")
    )


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Compute classification metrics for each candidate and dataset at every policy threshold."""
    return curves.sweep_thresholds(
        curves.to_label_counts(scores, HOLDOUT_KEYS), HOLDOUT_KEYS
    )


def _threshold_sort_key() -> Column:
    meets_recall_floor = F.col("recall") >= policy.RECALL_FLOOR
    negated_threshold = -F.col("threshold_percent")
    return F.struct(
        meets_recall_floor.alias("feasible"),
        "f1_score",
        "precision",
        "recall",
        negated_threshold.alias("lower"),
    )


def select_best_thresholds(scores: DataFrame) -> DataFrame:
    """Select each candidate's threshold by highest validation F1, among those meeting the recall floor if any do."""
    sweep = threshold_sweep(scores.filter(F.col("dataset") == "validation"))
    return deduplicate_by_order(
        sweep, ["model_name"], [_threshold_sort_key().desc()]
    ).select(
        "model_name",
        (F.col("threshold_percent") / 100).alias("decision_threshold"),
        *("precision", "recall", "f1_score"),
        _threshold_sort_key()["feasible"].alias("meets_recall_floor"),
    )


def _build_holdout_curve(scores: DataFrame) -> DataFrame:
    return curves.build_score_curve(
        curves.to_label_counts(scores, HOLDOUT_KEYS), HOLDOUT_KEYS
    )


def compute_curve_points(scores: DataFrame) -> DataFrame:
    """Compute every point on each candidate's precision-recall and ROC curves."""
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    return _build_holdout_curve(scores).select(
        *HOLDOUT_KEYS,
        F.col("running_points").alias("point_number"),
        "score",
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, "total_positives").alias("recall"),
        F.try_divide(fp, "total_negatives").alias("false_positive_rate"),
    )


def ranking_metrics(scores: DataFrame) -> DataFrame:
    """Compute exact ROC-AUC and average precision for each candidate and dataset."""
    return curves.compute_ranking_metrics(_build_holdout_curve(scores), HOLDOUT_KEYS)


def evaluate_candidates(scores: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's validation and test metrics at the threshold selected on the validation set."""
    is_validation = F.col("dataset") == "validation"
    curve = _build_holdout_curve(
        scores.filter(F.col("dataset").isin("validation", "test"))
    )
    best_threshold = F.max_by(
        "threshold_percent", F.when(is_validation, _threshold_sort_key())
    )
    threshold_metrics = (
        curves.sweep_thresholds(curve, HOLDOUT_KEYS)
        .withColumn("preferred", best_threshold.over(Window.partitionBy("model_name")))
        .filter(F.col("threshold_percent") == F.col("preferred"))
    )
    return (
        threshold_metrics.join(
            curves.compute_ranking_metrics(curve, HOLDOUT_KEYS), list(HOLDOUT_KEYS)
        )
        .join(candidates, "model_name")
        .withColumns(governance_metrics())
        .withColumns(
            {
                "decision_threshold": F.col("preferred") / 100,
                "used_for_champion_selection": is_validation,
            }
        )
        .select(*column_names(EVALUATION_SCHEMA))
    )


def with_priority_metrics(evaluation: DataFrame) -> DataFrame:
    """Add the priority metrics and the applied recall floor, as stored in the evaluation table."""
    return evaluation.withColumns(
        priority_metrics() | {"p0_minimum": F.lit(policy.RECALL_FLOOR)}
    )


def filter_eligible(evaluation: DataFrame) -> DataFrame:
    """Return the validation results that meet the recall floor."""
    return evaluation.filter((F.col("dataset") == "validation") & F.col("p0_pass"))


def _selection_order() -> list[Column]:
    return [
        *[round_for_ranking(name).desc_nulls_last() for name in RANKING_MEASURES],
        F.asc("model_name"),
    ]


def select_challenger(evaluation: DataFrame) -> Row:
    """Return the best eligible candidate's validation result, or raise ``GovernanceError`` if none is eligible."""
    challenger = filter_eligible(evaluation).orderBy(*_selection_order()).first()
    if challenger is None:
        raise GovernanceError(
            f"No candidate reaches a validation recall of {policy.RECALL_FLOOR:.2f}."
        )
    return challenger


def rank_eligible_candidates(evaluation: DataFrame) -> DataFrame:
    """Rank the eligible candidates in selection order."""
    rank = F.row_number().over(
        Window.partitionBy("dataset").orderBy(*_selection_order())
    )
    return filter_eligible(evaluation).select(
        "model_name",
        rank.alias("selection_rank"),
        (rank == 1).alias("is_challenger"),
        *("model_family", "feature_count", "decision_threshold", *RANKING_MEASURES),
    )
