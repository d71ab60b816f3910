"""Monitoring of deployed models: score drift is available immediately, performance once labels have matured."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import stability
from riskloom.functions.classification import (
    confusion_counts,
    predict_label,
    decision_metrics,
)
from riskloom.operators import binning, curves
from riskloom.operators.frames import broadcast_if_small
from riskloom.operators.ranking import deduplicate_by_order
from riskloom.plans.evaluation import METRICS
from riskloom.sources.schemas import column_names

VERSION_MONTH_KEY = ("model_version", "snapshot_date")
VERSION_LOAN_KEY = ("model_version", "loan_id")
PREDICTION_SCHEMA = """
    loan_id string, customer_id string, snapshot_date date, data_split string, model_name string,
    model_version string, default_probability double, decision_threshold double, predicted_label int
"""
MONITORING_SCHEMA = """
    model_version string, snapshot_date date, model_name string, data_split string, observation_status string,
    record_count bigint, labelled_record_count bigint,
    roc_auc double, pr_auc double, precision double, recall double, f1_score double,
    predicted_default_rate double, observed_default_rate double, training_default_rate double,
    default_rate_shift double, psi double,
    data_drift_status string, performance_drift_status string, monitoring_status string
"""
# Logged scores are deduplicated by sorting on these columns in descending order and keeping the first row.
SCORE_DEDUP_ORDER = (
    "prediction_created_at_utc",
    "default_probability",
    "snapshot_date",
    "data_split",
    "customer_id",
)


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest valid score for each model version and loan."""
    valid_scores = score_log.filter(F.col("default_probability").between(0, 1))
    return deduplicate_by_order(
        valid_scores, VERSION_LOAN_KEY, [F.desc(name) for name in SCORE_DEDUP_ORDER]
    )


def get_current_predictions(score_log: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the :func:`get_latest_scores` output for saved model versions, with predicted labels."""
    thresholds = broadcast_if_small(
        versions.select("model_version", "model_name", "decision_threshold")
    )
    return (
        get_latest_scores(score_log)
        .join(thresholds, "model_version")
        .withColumn(
            "predicted_label",
            predict_label(F.col("default_probability"), F.col("decision_threshold")),
        )
        .select(*column_names(PREDICTION_SCHEMA), "prediction_created_at_utc")
    )


def score_baseline(predictions: DataFrame) -> DataFrame:
    """Compute decile bins and bin shares from each model version's training scores."""
    train = predictions.filter(F.col("data_split") == "train").withColumnRenamed(
        "default_probability", "value"
    )
    return binning.explode_bins(binning.fit_baselines(train, ["model_version"])).select(
        "model_version",
        "bin_number",
        "lower_edge",
        "upper_edge",
        F.col("bin_count").alias("value_count"),
        "share",
    )


def _build_score_histograms(
    predictions: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    baselines = versions.select(
        "model_version", F.col("score_cuts").alias("cuts"), "score_shares"
    )
    scores = predictions.select(*keys, F.col("default_probability").alias("value"))
    return binning.compute_histogram(
        scores,
        baselines,
        ["model_version"],
        [key for key in keys if key != "model_version"],
    )


def compute_score_distribution(
    predictions: DataFrame, versions: DataFrame, keys: Sequence[str] = VERSION_MONTH_KEY
) -> DataFrame:
    """Bin each group's scores using the model version's saved bins, and compute each bin's PSI contribution."""
    actual = F.col("share")
    expected = F.element_at("score_shares", F.col("bin_number"))
    return binning.explode_bins(
        _build_score_histograms(predictions, versions, keys)
    ).select(
        *keys,
        "bin_number",
        F.col("bin_count").alias("record_count"),
        actual.alias("actual_share"),
        expected.alias("expected_share"),
        stability.stability_term(actual, expected).alias("psi_term"),
    )


def compute_score_psi(
    predictions: DataFrame, versions: DataFrame, keys: Sequence[str] = VERSION_MONTH_KEY
) -> DataFrame:
    """Compute the population stability index (PSI) of each group's scores against its version's saved baseline."""
    psi = stability.stability_index(
        F.col("bin_counts"), F.col("value_count"), F.col("score_shares")
    )
    return (
        _build_score_histograms(predictions, versions, keys)
        .select(*keys, F.col("value_count").alias("record_count"), psi.alias("psi"))
        .withColumn("data_drift_status", stability.drift_status(F.col("psi")))
    )


def compute_performance(
    predictions: DataFrame, labels: DataFrame, keys: Sequence[str] = VERSION_MONTH_KEY
) -> DataFrame:
    """Compute default rates per group, plus classification metrics where both classes are present.

    Unlabelled loans count as predictions but never as non-defaults.
    """
    return compute_labelled_performance(
        predictions.join(labels.select("loan_id", "label"), "loan_id", "left"), keys
    )


def compute_labelled_performance(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the :func:`compute_performance` metrics from predictions with a ``label`` column (null if pending)."""
    label = F.col("label")
    is_predicted_default = F.col("predicted_label") == 1
    scores = predictions.withColumns(
        {
            # Unlabelled loans are not ranked, so a null score groups them into a single curve point.
            "score": F.when(label.isNotNull(), F.col("default_probability")),
            "positives": F.coalesce(label, F.lit(0)),
            "negatives": F.coalesce(1 - label, F.lit(0)),
        }
    )
    curve = curves.build_score_curve(
        scores,
        keys,
        F.count("*").alias("record_count"),
        F.count_if(is_predicted_default).alias("flagged"),
        *confusion_counts(is_predicted_default, F.col("positives"), F.col("negatives")),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("record_count", "flagged", "tp", "fp", "fn")
    ]
    has_both_classes = F.isnotnull("roc_auc")
    return (
        curve.groupBy(*keys)
        .agg(*sums, *curves.ranking_aggregates())
        .select(
            *keys,
            "record_count",
            F.col("loan_count").alias("labelled_record_count"),
            F.try_divide("flagged", "record_count").alias("predicted_default_rate"),
            F.try_divide("default_count", "loan_count").alias("observed_default_rate"),
            "roc_auc",
            "pr_auc",
            *[
                F.when(has_both_classes, metric).alias(name)
                for name, metric in decision_metrics().items()
            ],
        )
    )


def estimate_ranking_metrics(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Estimate ROC-AUC and average precision per model version and split across all months, to within 0.01."""
    keys = ["model_version", "data_split"]
    labelled = predictions.join(labels.select("loan_id", "label"), "loan_id")
    return curves.estimate_ranking_metrics(curves.to_label_counts(labelled, keys), keys)


def build_monitoring_table(
    predictions: DataFrame,
    labels: DataFrame,
    versions: DataFrame,
    by_split: bool = False,
) -> DataFrame:
    """Build the monitoring table, with one row per model version and month, and per split if ``by_split`` is set.

    A group spanning several splits reports the first alphabetically. Performance metrics are null for
    training groups, where they would be in-sample, and for groups whose labels have not matured. A few
    columns of ``predictions`` are read three times, so pass a stored or materialized DataFrame.
    """
    keys = [*VERSION_MONTH_KEY, "data_split"] if by_split else list(VERSION_MONTH_KEY)
    group_counts = (
        predictions.groupBy(*VERSION_MONTH_KEY, "data_split")
        .count()
        .groupBy(*keys)
        .agg(
            F.min("data_split").alias("first_split"),
            F.sum("count").alias("record_count"),
        )
    )
    group_metrics = (
        group_counts.join(
            compute_performance(predictions, labels, keys).drop("record_count"), keys
        )
        .join(compute_score_psi(predictions, versions, keys).drop("record_count"), keys)
        .withColumn("data_split", F.col("first_split"))
    )

    observation_status = (
        F.when(F.col("data_split") == "train", stability.IN_SAMPLE)
        .when(F.isnotnull("roc_auc"), stability.OBSERVED)
        .otherwise(stability.LABELS_PENDING)
    )
    is_observed = observation_status == stability.OBSERVED
    status_vs_baseline = stability.performance_status(
        *map(F.col, ("recall", "pr_auc", "baseline_recall", "baseline_pr_auc"))
    )
    performance_status = F.when(is_observed, status_vs_baseline).otherwise(
        observation_status
    )
    derived_columns = {
        "observation_status": observation_status,
        "performance_drift_status": performance_status,
        "monitoring_status": stability.worst_status(
            F.col("data_drift_status"), performance_status
        ),
        "training_default_rate": F.col("train_default_rate"),
        "default_rate_shift": F.col("observed_default_rate")
        - F.col("train_default_rate"),
    }
    return (
        group_metrics.join(versions, "model_version")
        .withColumns(
            derived_columns
            | {name: F.when(is_observed, F.col(name)) for name in METRICS}
        )
        .select(*column_names(MONITORING_SCHEMA))
    )


def streak_length(condition: Column) -> Column:
    """Count a model version's consecutive monitored months where ``condition`` is true, ending at the current row."""
    version_window = Window.partitionBy("model_version").orderBy("snapshot_date")
    condition_history = F.collect_list(condition.eqNullSafe(True)).over(version_window)
    return F.aggregate(
        condition_history,
        F.lit(0),
        lambda acc, is_met: F.when(is_met, acc + 1).otherwise(0),
    )


def with_streaks(monitoring: DataFrame) -> DataFrame:
    """Add counts of consecutive monitored months with score drift, degraded performance, and both."""
    status_columns = {
        "drift_streak": "data_drift_status",
        "degraded_streak": "performance_drift_status",
    }
    alert_statuses = (stability.WATCH, stability.SIGNIFICANT)
    streaks = monitoring.withColumns(
        {
            name: streak_length(F.col(column).isin(*alert_statuses))
            for name, column in status_columns.items()
        }
    )
    return streaks.withColumn("joint_streak", F.least(*status_columns))
