"""Binary classification metrics and the governance metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import policy


def predict_label(probability: Column, threshold: Column) -> Column:
    """Return 1 if the probability is at or above the threshold, otherwise 0."""
    return (probability >= threshold).cast("int")


def confusion_counts(
    predicted_positive: Column, positive_count: Column, negative_count: Column
) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates over rows holding loan counts for each label."""
    cells = {
        "tp": (predicted_positive, positive_count),
        "fp": (predicted_positive, negative_count),
        "fn": (~predicted_positive, positive_count),
        "tn": (~predicted_positive, negative_count),
    }
    return [
        F.coalesce(F.sum(F.when(cond, count)), F.lit(0)).alias(name)
        for name, (cond, count) in cells.items()
    ]


def decision_metrics(undefined: float | None = 0.0) -> dict[str, Column]:
    """Compute precision, recall and F1 from the ``tp``, ``fp`` and ``fn`` columns."""
    fractions = {
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1_score": "2 * tp, 2 * tp + fp + fn",
    }
    return {
        name: F.coalesce(F.expr(f"try_divide({terms})"), F.lit(undefined))
        for name, terms in fractions.items()
    }


def governance_metrics() -> dict[str, Column]:
    """Compute the minimum-recall check and the governance score: PR-AUC penalized for complexity and feature count."""
    simplicity_penalty = policy.SIMPLICITY_PENALTY * (F.col("simplicity_tier") - 1)
    feature_count_penalty = policy.FEATURE_COUNT_PENALTY * F.col("feature_count")
    return {
        "simplicity_penalty": simplicity_penalty,
        "feature_count_penalty": feature_count_penalty,
        "governance_score": F.col("pr_auc")
        - simplicity_penalty
        - feature_count_penalty,
        "p0_pass": F.col("recall") >= policy.RECALL_FLOOR,
    }


def priority_metrics() -> dict[str, Column]:
    """Return name and value columns for each priority metric (``p0_metric_name``, ``p0_metric_value``, etc.)."""
    columns = {}
    for priority, metric in enumerate(policy.PRIORITY_METRICS):
        columns[f"p{priority}_metric_name"] = F.lit(metric)
        columns[f"p{priority}_metric_value"] = F.col(metric)
    return columns


def round_for_ranking(metric: Column | str) -> Column:
    """Round a metric to nine decimal places so that floating-point summation order does not affect rankings."""
    return F.round(metric, 9)
