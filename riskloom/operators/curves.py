"""Exact and approximate classification metrics for many models and groups in a single job.

Each input row has a ``score`` between 0 and 1 and counts of ``positives`` and ``negatives``.
Use :func:`to_label_counts` to convert labelled scores to this schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.classification import confusion_counts, decision_metrics
from riskloom.operators.frames import broadcast_if_small
from riskloom.operators.ordered import with_running_totals
from riskloom.sources.scratch import materialize

LABEL_COUNTS = ("positives", "negatives")
SCORE_BANDS = 4096


def to_label_counts(
    df: DataFrame, keys: Sequence[str], score_col: str = "default_probability"
) -> DataFrame:
    """Convert scored rows with a 0/1 ``label`` to ``keys``, ``score``, ``positives`` and ``negatives``."""
    label = F.col("label")
    return df.select(
        *keys,
        F.col(score_col).alias("score"),
        label.alias("positives"),
        (1 - label).alias("negatives"),
    )


def _label_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in LABEL_COUNTS]


def build_score_curve(
    scores_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct score, with total counts and running counts by descending score.

    ``running_points`` is the row number within the group. ``extra_aggs`` are computed per score in the same pass.
    """
    points_df = scores_df.groupBy(*keys, "score").agg(
        *_label_sums(), F.lit(1).alias("points"), *extra_aggs
    )
    return with_running_totals(
        points_df, keys, "score", [*LABEL_COUNTS, "points"], descending=True
    )


def ranking_aggregates() -> list[Column]:
    """Return the ``loan_count``, ``default_count``, ``roc_auc`` and ``pr_auc`` aggregates for a score curve.

    ROC-AUC gives tied pairs half weight. PR-AUC is average precision (a step-wise sum), unlike MLlib's
    interpolated ``areaUnderPR``. Both metrics are null unless both classes are present.
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    has_both_classes = (positives > 0) & (negatives > 0)
    concordant_pairs = F.expr("sum(negatives * (running_positives - positives / 2))")
    precision_sum = F.expr(
        "sum(positives * try_divide(running_positives, running_positives + running_negatives))"
    )
    return [
        (positives + negatives).alias("loan_count"),
        positives.alias("default_count"),
        F.when(
            has_both_classes, concordant_pairs / (positives.cast("double") * negatives)
        ).alias("roc_auc"),
        F.when(has_both_classes, precision_sum / positives).alias("pr_auc"),
    ]


def compute_ranking_metrics(curve_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`ranking_aggregates` per group over the output of :func:`build_score_curve`."""
    return curve_df.groupBy(*keys).agg(*ranking_aggregates())


def estimate_ranking_metrics(
    scores_df: DataFrame, keys: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Approximate :func:`compute_ranking_metrics` to within ``tolerance``, without sorting the scores.

    Scores are bucketed into a fixed number of bands and treated as tied within each band. The band counts
    also give an error bound; groups whose bound exceeds ``tolerance`` fall back to exact computation.
    """
    band_window = Window.partitionBy(*keys).orderBy(F.desc("band"))
    estimates_df = materialize(
        scores_df.groupBy(*keys, F.floor(F.col("score") * SCORE_BANDS).alias("band"))
        .agg(*_label_sums(), (F.min("score") < F.max("score")).alias("mixed"))
        .withColumns(
            {f"running_{name}": F.sum(name).over(band_window) for name in LABEL_COUNTS}
        )
        .groupBy(*keys)
        .agg(*ranking_aggregates(), (_band_error_bound() <= tolerance).alias("close"))
    )
    within_tolerance_df = estimates_df.filter("close").drop("close")
    fallback_groups_df = estimates_df.filter("NOT close").select(
        F.struct(*keys).alias("_group")
    )
    fallback_count = fallback_groups_df.count()
    if not fallback_count:
        return within_tolerance_df
    fallback_groups_df = broadcast_if_small(
        fallback_groups_df, fallback_count * len(keys)
    )
    fallback_scores_df = scores_df.join(
        fallback_groups_df, F.struct(*keys) == F.col("_group"), "left_semi"
    )
    return within_tolerance_df.unionByName(
        compute_ranking_metrics(build_score_curve(fallback_scores_df, keys), keys)
    )


def _band_error_bound() -> Column:
    """Return an upper bound on the ROC-AUC and PR-AUC error for any ordering of loans within the bands."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("running_positives")
    predicted_positives = true_positives + F.col("running_negatives")
    best_precision = F.try_divide(true_positives, predicted_positives - negatives)
    worst_precision = (true_positives - positives + 1) / (
        predicted_positives - positives + 1
    )
    mixed_band_positives = F.when(F.col("mixed"), positives.cast("double"))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    roc_error = F.try_divide(F.sum(mixed_band_positives * negatives), 2 * pair_count)
    pr_error = F.try_divide(
        F.sum(mixed_band_positives * (best_precision - worst_precision)),
        F.sum(positives),
    )
    return F.greatest(roc_error, pr_error, F.lit(0.0))


def sweep_thresholds(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group at each ``threshold_percent`` in the policy.

    Scores are rounded down to a whole percentage and pre-aggregated, so thresholds are evaluated
    against about a hundred rows per group rather than against every loan.
    """
    score = F.col("score")
    nearest_percent = F.floor(score * 100 + 0.5)
    floor_percent = F.when(score >= nearest_percent / 100, nearest_percent).otherwise(
        nearest_percent - 1
    )
    is_predicted_positive = F.col("reached") >= F.col("threshold_percent")
    return (
        scores_df.groupBy(*keys, floor_percent.alias("reached"))
        .agg(*_label_sums())
        .withColumn(
            "threshold_percent",
            F.explode(F.sequence(*map(F.lit, policy.THRESHOLD_PERCENTS))),
        )
        .groupBy(*keys, "threshold_percent")
        .agg(
            *confusion_counts(
                is_predicted_positive, F.col("positives"), F.col("negatives")
            )
        )
        .withColumns(decision_metrics())
    )
