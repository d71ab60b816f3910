"""Stability indexes (PSI and CSI) and monitoring statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom import policy

STABLE = "stable"
WATCH = "watch"
SIGNIFICANT = "significant_drift"
IN_SAMPLE = "in_sample_reference"
LABELS_PENDING = "labels_pending"
OBSERVED = "observed"


def stability_term(actual: Column, expected: Column) -> Column:
    """Compute one bin's contribution to a stability index. Shares are floored so that empty bins give finite terms."""
    min_share = F.lit(policy.MIN_BIN_SHARE)
    actual = F.greatest(actual, min_share)
    expected = F.greatest(expected, min_share)
    return (actual - expected) * F.log(actual / expected)


def stability_index(
    bin_counts: Column, total: Column, expected_shares: Column
) -> Column:
    """Compute PSI or CSI from an array of bin counts and an array of baseline shares."""
    terms = F.zip_with(
        bin_counts,
        expected_shares,
        lambda count, share: stability_term(count / total, share),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def drift_status(index: Column) -> Column:
    """Map a stability index to a drift status. A null or NaN index counts as significant drift."""
    return (
        F.when(index < policy.DRIFT_WATCH_THRESHOLD, STABLE)
        .when(index <= policy.DRIFT_SIGNIFICANT_THRESHOLD, WATCH)
        .otherwise(SIGNIFICANT)
    )


def performance_status(
    recall: Column, pr_auc: Column, baseline_recall: Column, baseline_pr_auc: Column
) -> Column:
    """Classify observed performance against the minimum recall and the model's baseline."""
    is_failing = (recall < policy.RECALL_FLOOR) | (
        pr_auc < baseline_pr_auc - policy.SIGNIFICANT_DROP
    )
    is_degraded = (recall < baseline_recall - policy.WATCH_DROP) | (
        pr_auc < baseline_pr_auc - policy.WATCH_DROP
    )
    return F.when(is_failing, SIGNIFICANT).when(is_degraded, WATCH).otherwise(STABLE)


def worst_status(*statuses: Column) -> Column:
    """Return the most severe status, ignoring values that are not drift statuses."""
    return (
        F.when(F.lit(SIGNIFICANT).isin(*statuses), SIGNIFICANT)
        .when(F.lit(WATCH).isin(*statuses), WATCH)
        .otherwise(STABLE)
    )
