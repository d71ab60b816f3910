"""DuckDB SQL equivalents of the dashboard report queries."""

from riskloom.queries import monitoring_sql
from riskloom.queries.monitoring_sql import confusion_counts_sql
from riskloom.queries.preprocessing_sql import drift_status
from riskloom.queries.sql_steps import build_select_list, build_query


def _round_to_four_decimals(value: str) -> str:
    return f"round_even(round(({value}) * 10000, 8), 0) / 10000"


CTES = monitoring_sql.STEPS | {
    "month_summary": f"""
        SELECT model_version, snapshot_date, model_name, monitoring_status, data_drift_status,
            performance_drift_status, observation_status, record_count AS prediction_count,
            {_round_to_four_decimals("recall")} AS p0_value, {_round_to_four_decimals("pr_auc")} AS p1_value,
            {build_select_list(["psi", "predicted_default_rate", "observed_default_rate"], _round_to_four_decimals)},
            {build_select_list(["significant_feature_count", "watch_feature_count"], "coalesce({}, 0)".format)},
            snapshot_date = max(snapshot_date) OVER (PARTITION BY model_version) AS is_latest
        FROM monitoring LEFT JOIN drift_counts USING (model_version, snapshot_date)""",
}

MONTH_SUMMARY = build_query(CTES, "SELECT * FROM month_summary")

CONFUSION_MATRIX_BY_MONTH = build_query(
    CTES,
    f"""
    SELECT model_version, snapshot_date, tp IS NOT NULL AS available, tn, fp, fn, tp,
        {_round_to_four_decimals("decision_threshold")} AS decision_threshold,
        {_round_to_four_decimals("tp / nullif(tp + fp, 0)")} AS "precision",
        {_round_to_four_decimals("tp / nullif(tp + fn, 0)")} AS recall,
        {_round_to_four_decimals("2 * nullif(tp, 0) / (2 * tp + fp + fn)")} AS f1_score,
        {build_select_list(["predicted_default_rate", "observed_default_rate"], _round_to_four_decimals)}
    FROM (SELECT DISTINCT model_version, snapshot_date, decision_threshold FROM current_predictions) LEFT JOIN (
        SELECT model_version, snapshot_date, {confusion_counts_sql("predicted_label = 1")},
            avg(predicted_label) AS predicted_default_rate, avg(label) AS observed_default_rate
        FROM current_predictions JOIN label_store USING (loan_id, snapshot_date) GROUP BY ALL
    ) USING (model_version, snapshot_date)""",
)

TOP_DRIFT_FEATURES = build_query(
    CTES,
    """
    SELECT model_version, snapshot_date, feature_name, row_number() OVER (
            PARTITION BY model_version, snapshot_date ORDER BY round(csi, 9) DESC, feature_name
        )::INTEGER AS drift_rank, csi, drift_status, baseline_mean, current_mean, baseline_stddev, current_stddev
    FROM feature_drift QUALIFY drift_rank <= 15""",
)

MAX_CSI_FEATURES = build_query(
    CTES,
    f"""
    SELECT model_version, feature_name, row_number() OVER (
            PARTITION BY model_version ORDER BY round(max_csi, 9) DESC, feature_name
        )::INTEGER AS drift_rank, max_csi, {drift_status("max_csi")} AS drift_status
    FROM (SELECT model_version, feature_name, max(csi) AS max_csi FROM feature_drift GROUP BY ALL)
    QUALIFY drift_rank <= 15""",
)

PERFORMANCE_SERIES = build_query(
    CTES,
    """
    SELECT model_version, snapshot_date,
        row_number() OVER (PARTITION BY model_version ORDER BY snapshot_date)::INTEGER AS point_number,
        strftime(snapshot_date, '%b %Y') AS month_label, data_split, "precision", recall, f1_score, pr_auc, psi,
        predicted_default_rate, observed_default_rate, monitoring_status, observation_status,
        lower(data_split) IN ('oot', 'prediction') OR lower(data_split) IN ('validation', 'test')
            AND model_version NOT IN (
                SELECT model_version FROM monitoring WHERE lower(data_split) IN ('oot', 'prediction')
            ) AS charted
    FROM monitoring""",
)

MONITORING_ALERTS = build_query(
    CTES,
    """
    SELECT model_version, snapshot_date, rule_name, outcome[1] AS alert_value, outcome[2] AS tone
    FROM (
        SELECT model_version, snapshot_date,
            CASE WHEN psi > 0.25 THEN ['Triggered', 'alert'] ELSE ['Not triggered', 'stable'] END AS psi_significant,
            CASE WHEN psi > 0.10 THEN ['Triggered', 'watch'] ELSE ['Not triggered', 'stable'] END AS psi_watch,
            [significant_feature_count || ' features', if(significant_feature_count > 0, 'alert', 'stable')]
                AS csi_significant,
            CASE WHEN performance_drift_status = 'stable' THEN ['Not detected', 'stable']
                ELSE [replace(performance_drift_status, '_', ' '), 'watch'] END AS performance_drift,
            ['Not met', 'stable'] AS retraining_trigger, ['Investigate data drift', 'watch'] AS action
        FROM month_summary
    ) UNPIVOT (outcome FOR rule_name IN (
        psi_significant, psi_watch, csi_significant, performance_drift, retraining_trigger, action
    ))""",
)

DECISION_BANNER = build_query(
    CTES,
    """
    SELECT model_version, snapshot_date, population, feature_alert,
        ['Escalate Performance Review', 'Investigate data drift; retraining trigger not met',
            'Continue Monitoring'][advice] AS action,
        CASE WHEN population = 'Significant' AND feature_alert THEN 'Significant PSI/CSI detected'
            WHEN population = 'Significant' THEN 'Significant PSI detected'
            WHEN feature_alert THEN 'Significant CSI detected' ELSE 'No significant feature drift' END AS drift_note,
        ['Performance review required.', 'Performance stable, but data drift requires investigation.',
            'Model operating within expected range.'][advice] AS title
    FROM (
        SELECT *, significant_feature_count > 0 AS feature_alert,
            CASE data_drift_status WHEN 'stable' THEN 'Stable' WHEN 'watch' THEN 'Watch' ELSE 'Significant' END
                AS population,
            CASE WHEN performance_drift_status <> 'stable' THEN 1 WHEN population <> 'Stable' OR feature_alert THEN 2
                ELSE 3 END AS advice
        FROM month_summary
    )""",
)
