"""Report tables for the dashboard and the governance charts.

Most inputs have one row per candidate, or per model version and month, so window partitions
stay small regardless of the number of loans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import display
from riskloom.functions.classification import (
    round_for_ranking,
    confusion_counts,
    decision_metrics,
)
from riskloom.functions.stability import SIGNIFICANT, STABLE, WATCH, drift_status
from riskloom.operators.ranking import deduplicate_by_order, top_n_per_group
from riskloom.plans.drift import with_drift_counts
from riskloom.plans.evaluation import filter_eligible
from riskloom.plans.monitoring import VERSION_MONTH_KEY

LEADERBOARD_FAMILIES = 4
TOP_DRIFT_FEATURES = 15
DEPLOYED_SPLITS = (policy.OUT_OF_TIME, "prediction")
HOLDOUT_SPLITS = ("validation", "test")


def _descending_order(metric: str, tie_breaker: str) -> list[Column]:
    return [round_for_ranking(metric).desc_nulls_last(), F.asc(tie_breaker)]


def build_feature_count_elbow(evaluation: DataFrame) -> DataFrame:
    """Return the best eligible candidate for each feature count."""
    eligible = filter_eligible(evaluation).withColumn(
        "eligible_count", F.count("*").over(Window.partitionBy("feature_count"))
    )
    return deduplicate_by_order(
        eligible, ["feature_count"], _descending_order("governance_score", "model_name")
    ).select(
        "feature_count",
        "model_name",
        "feature_set_name",
        "pr_auc",
        "governance_score",
        "eligible_count",
    )


def build_family_leaderboard(evaluation: DataFrame) -> DataFrame:
    """Rank the top model families by their best candidate on the validation set."""
    order_by = _descending_order("governance_score", "model_name")
    scored = evaluation.filter(
        (F.col("dataset") == "validation") & F.isnotnull("governance_score")
    )
    best_per_family = deduplicate_by_order(scored, ["model_family"], order_by)
    return top_n_per_group(
        best_per_family, ["dataset"], order_by, LEADERBOARD_FAMILIES, "leaderboard_rank"
    ).select(
        *("model_family", "leaderboard_rank", "model_name"),
        display.display_name(F.col("model_family")).alias("display_name"),
        *("recall", "pr_auc", "governance_score"),
    )


def get_champion_metrics(champion: DataFrame, evaluation: DataFrame) -> DataFrame:
    """Pivot the champion's validation and test metrics into one row, with nulls where it was not evaluated."""

    def pivot_metric(dataset: str, metric: str) -> Column:
        return F.max(F.when(F.col("dataset") == dataset, F.col(metric)))

    return (
        champion.select("model_version", "model_name")
        .join(evaluation, "model_name", "left")
        .groupBy("model_version", "model_name")
        .agg(
            pivot_metric("validation", "recall").alias("validation_recall"),
            pivot_metric("validation", "pr_auc").alias("validation_pr_auc"),
            pivot_metric("validation", "governance_score").alias("governance_score"),
            pivot_metric("test", "recall").alias("test_recall"),
            pivot_metric("test", "pr_auc").alias("test_pr_auc"),
        )
    )


def compute_confusion_matrices(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute a confusion matrix per model version and month, joining labels on loan ID and snapshot date."""
    label = F.col("label")
    metrics = decision_metrics(undefined=None)
    report_metrics = {
        "decision_threshold": F.col("decision_threshold"),
        **metrics,
        "f1_score": F.when(F.col("tp") > 0, metrics["f1_score"]),
        "predicted_default_rate": F.expr("try_divide(tp + fp, matched)"),
        "observed_default_rate": F.expr("try_divide(tp + fn, matched)"),
    }
    has_labels = F.col("matched") > 0
    return (
        predictions.join(
            labels.select("loan_id", "snapshot_date", "label"),
            ["loan_id", "snapshot_date"],
            "left",
        )
        .groupBy(*VERSION_MONTH_KEY)
        .agg(
            F.count(label).alias("matched"),
            F.max("decision_threshold").alias("decision_threshold"),
            *confusion_counts(F.col("predicted_label") == 1, label, 1 - label),
        )
        .select(
            *VERSION_MONTH_KEY,
            has_labels.alias("available"),
            *[
                F.when(has_labels, F.col(name)).alias(name)
                for name in ("tn", "fp", "fn", "tp")
            ],
            *[
                display.round_for_report(metric).alias(name)
                for name, metric in report_metrics.items()
            ],
        )
    )


def get_top_drift_features(drift: DataFrame) -> DataFrame:
    """Return the features with the highest CSI for each model version and month."""
    return top_n_per_group(
        drift,
        VERSION_MONTH_KEY,
        _descending_order("csi", "feature_name"),
        TOP_DRIFT_FEATURES,
        "drift_rank",
    ).select(
        *(*VERSION_MONTH_KEY, "feature_name", "drift_rank", "csi", "drift_status"),
        *("baseline_mean", "current_mean", "baseline_stddev", "current_stddev"),
    )


def get_max_csi_features(drift: DataFrame) -> DataFrame:
    """Return each model version's top features by maximum CSI across all months."""
    max_csi = drift.groupBy("model_version", "feature_name").agg(
        F.max("csi").alias("max_csi")
    )
    ranked = top_n_per_group(
        max_csi,
        ["model_version"],
        _descending_order("max_csi", "feature_name"),
        TOP_DRIFT_FEATURES,
        "drift_rank",
    )
    return ranked.select(
        "model_version",
        "feature_name",
        "drift_rank",
        "max_csi",
        drift_status(F.col("max_csi")).alias("drift_status"),
    )


def build_month_summary(monitoring: DataFrame, drift: DataFrame) -> DataFrame:
    """Summarise statuses, key metrics and counts for each model version and monitored month."""
    metric_columns = {
        "p0_value": policy.PRIORITY_METRICS[0],
        "p1_value": policy.PRIORITY_METRICS[1],
        "psi": "psi",
        "predicted_default_rate": "predicted_default_rate",
        "observed_default_rate": "observed_default_rate",
    }
    latest_date = F.max("snapshot_date").over(Window.partitionBy("model_version"))
    return with_drift_counts(monitoring, drift).select(
        *(*VERSION_MONTH_KEY, "model_name"),
        *(
            "monitoring_status",
            "data_drift_status",
            "performance_drift_status",
            "observation_status",
        ),
        F.col("record_count").alias("prediction_count"),
        *[
            display.round_for_report(F.col(column)).alias(alias)
            for alias, column in metric_columns.items()
        ],
        *("significant_feature_count", "watch_feature_count"),
        (F.col("snapshot_date") == latest_date).alias("is_latest"),
    )


def build_performance_series(monitoring: DataFrame) -> DataFrame:
    """Build the trend chart series. ``charted`` flags deployed months, or holdout months if a version has none."""
    version_window = Window.partitionBy("model_version")
    split = F.lower("data_split")
    is_deployed = split.isin(*DEPLOYED_SPLITS)
    return monitoring.select(
        *VERSION_MONTH_KEY,
        F.row_number()
        .over(version_window.orderBy("snapshot_date"))
        .alias("point_number"),
        display.month_label(F.col("snapshot_date")).alias("month_label"),
        *("data_split", "precision", "recall", "f1_score", "pr_auc", "psi"),
        *(
            "predicted_default_rate",
            "observed_default_rate",
            "monitoring_status",
            "observation_status",
        ),
        F.when(F.bool_or(is_deployed).over(version_window), is_deployed)
        .otherwise(split.isin(*HOLDOUT_SPLITS))
        .alias("charted"),
    )


def summarize_split_periods(loans: DataFrame) -> DataFrame:
    """Return the application date range, month count and loan count of each split."""
    return (
        loans.groupBy("data_split")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count_distinct("snapshot_date").alias("month_count"),
            F.count("*").alias("loan_count"),
        )
        .withColumn(
            "period_label", display.period_label(F.col("start_date"), F.col("end_date"))
        )
    )


def evaluate_alert_rules(summary: DataFrame) -> DataFrame:
    """Evaluate the six alert rules for each row of :func:`build_month_summary`."""

    def build_alert(value: Column | str, tone: Column | str) -> Column:
        return F.struct(F.lit(value).alias("alert_value"), F.lit(tone).alias("tone"))

    def build_psi_alert(threshold: float, tone: str) -> Column:
        return F.when(
            F.col("psi") > threshold, build_alert("Triggered", tone)
        ).otherwise(build_alert("Not triggered", STABLE))

    significant_count = F.col("significant_feature_count")
    performance_status = F.col("performance_drift_status")
    rules = {
        "psi_significant": build_psi_alert(policy.DRIFT_SIGNIFICANT_THRESHOLD, "alert"),
        "psi_watch": build_psi_alert(policy.DRIFT_WATCH_THRESHOLD, WATCH),
        "csi_significant": build_alert(
            F.format_string("%d features", significant_count),
            F.when(significant_count > 0, "alert").otherwise(STABLE),
        ),
        "performance_drift": F.when(
            performance_status == STABLE, build_alert("Not detected", STABLE)
        ).otherwise(build_alert(F.translate(performance_status, "_", " "), WATCH)),
        # The dashboard never triggers retraining, so these two outcomes are constant.
        "retraining_trigger": build_alert("Not met", STABLE),
        "action": build_alert("Investigate data drift", WATCH),
    }
    outcomes = F.explode(
        F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))
    ).alias("rule_name", "outcome")
    return summary.select(*VERSION_MONTH_KEY, outcomes).select(
        *VERSION_MONTH_KEY, "rule_name", "outcome.*"
    )


def build_decision_banner(summary: DataFrame) -> DataFrame:
    """Return one recommended action for each row of :func:`build_month_summary`."""

    def build_recommendation(action: str, title: str) -> Column:
        return F.struct(F.lit(action).alias("action"), F.lit(title).alias("title"))

    psi_status = F.col("data_drift_status")
    has_feature_drift = F.col("significant_feature_count") > 0
    population_status = (
        F.when(psi_status == SIGNIFICANT, "Significant")
        .when(psi_status == WATCH, "Watch")
        .otherwise("Stable")
    )
    escalate = build_recommendation(
        "Escalate Performance Review", "Performance review required."
    )
    investigate = build_recommendation(
        "Investigate data drift; retraining trigger not met",
        "Performance stable, but data drift requires investigation.",
    )
    banner = (
        F.when(F.col("performance_drift_status") != STABLE, escalate)
        .when((population_status != "Stable") | has_feature_drift, investigate)
        .otherwise(
            build_recommendation(
                "Continue Monitoring", "Model operating within expected range."
            )
        )
    )
    significant_metrics = F.concat_ws(
        "/", F.when(psi_status == SIGNIFICANT, "PSI"), F.when(has_feature_drift, "CSI")
    )
    drift_note = F.when(
        significant_metrics == "", "No significant feature drift"
    ).otherwise(F.format_string("Significant %s detected", significant_metrics))
    return summary.select(
        *VERSION_MONTH_KEY,
        population_status.alias("population"),
        has_feature_drift.alias("feature_alert"),
        banner["action"].alias("action"),
        drift_note.alias("drift_note"),
        banner["title"].alias("title"),
    )
