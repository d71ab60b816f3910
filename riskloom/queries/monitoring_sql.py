"""DuckDB SQL queries for score drift, delayed-label performance and feature drift."""

from riskloom.queries import gold_sql
from riskloom.queries.preprocessing_sql import (
    IN_BIN,
    bins_sql,
    decile_cuts_sql,
    drift_status,
    stability_term_sql,
)
from riskloom.queries.sql_steps import build_select_list, build_query

METRICS = ("roc_auc", "pr_auc", '"precision"', "recall", "f1_score")
DECISION_METRICS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""


def confusion_counts_sql(predicted_positive: str) -> str:
    """Return SQL aggregates for the confusion matrix counts of rows with a non-null ``label``."""
    return f"""
        count(*) FILTER ({predicted_positive} AND label = 1) AS tp, count(*) FILTER ({predicted_positive} AND label = 0) AS fp,
        count(*) FILTER (NOT {predicted_positive} AND label = 1) AS fn, count(*) FILTER (NOT {predicted_positive} AND label = 0) AS tn"""


def ranking_metrics_sql(scores_table: str, keys: str) -> str:
    """Return a query for ROC-AUC (rank-sum formula) and average precision per group of labelled scores."""
    return f"""
        SELECT {keys}, count(*) AS loan_count, count(*) FILTER (label = 1) AS default_count,
            (sum(mid_rank * label) - default_count * (default_count + 1) / 2)
                / nullif(default_count * (loan_count - default_count), 0) AS roc_auc,
            CASE WHEN default_count < loan_count THEN avg(precision_here) FILTER (label = 1) END AS pr_auc
        FROM (
            SELECT {keys}, label, avg(label) OVER (PARTITION BY {keys} ORDER BY default_probability DESC)
                    AS precision_here,
                (rank() OVER upward + count(*) OVER upward) / 2 AS mid_rank
            FROM {scores_table} WHERE label IS NOT NULL WINDOW upward AS (PARTITION BY {keys} ORDER BY default_probability)
        ) GROUP BY {keys}"""


def build_monitoring_ctes(
    name: str, predictions_table: str, keys: str, labels_table: str = "label_store"
) -> dict[str, str]:
    """Build the monitoring CTEs for ``predictions_table``. The final CTE is called ``name``."""
    return {
        f"{name}_bins": f"""
            SELECT {keys}, bin_number, count(*) FILTER ({IN_BIN}) AS record_count,
                record_count / count(*) AS actual_share, any_value(score_shares[bin_number]) AS expected_share,
                {stability_term_sql("actual_share", "expected_share")} AS psi_term
            FROM (SELECT *, default_probability AS value FROM {predictions_table}) JOIN score_bins USING (model_version)
            GROUP BY {keys}, bin_number""",
        f"{name}_psi": f"""
            SELECT {keys}, sum(record_count)::BIGINT AS record_count, sum(psi_term) AS psi,
                {drift_status("psi")} AS data_drift_status
            FROM {name}_bins GROUP BY {keys}""",
        f"{name}_outcomes": f"SELECT scored.*, label FROM {predictions_table} AS scored LEFT JOIN {labels_table} USING (loan_id)",
        f"{name}_performance": f"""
            SELECT {keys}, first_split, record_count, labelled_record_count, predicted_default_rate,
                observed_default_rate, {build_select_list(METRICS, "CASE WHEN roc_auc IS NOT NULL THEN {} END".format)}
            FROM (
                SELECT {keys}, min(data_split) AS first_split, count(*) AS record_count,
                    count(label) AS labelled_record_count, avg(predicted_label) AS predicted_default_rate,
                    avg(label) AS observed_default_rate, {confusion_counts_sql("predicted_label = 1")}, {DECISION_METRICS}
                FROM {name}_outcomes GROUP BY {keys}
            ) LEFT JOIN ({ranking_metrics_sql(f"{name}_outcomes", keys)}) USING ({keys})""",
        name: f"""
            SELECT model_version, snapshot_date, model_name, first_split AS data_split,
                CASE WHEN first_split = 'train' THEN 'in_sample_reference' WHEN roc_auc IS NULL THEN 'labels_pending'
                    ELSE 'observed' END AS observation_status,
                record_count, labelled_record_count,
                {build_select_list(METRICS, "CASE WHEN observation_status = 'observed' THEN {} END".format)},
                predicted_default_rate, observed_default_rate, train_default_rate AS training_default_rate,
                observed_default_rate - train_default_rate AS default_rate_shift, psi, data_drift_status,
                CASE WHEN observation_status <> 'observed' THEN observation_status
                    WHEN recall < 0.70 OR pr_auc < baseline_pr_auc - 0.10 THEN 'significant_drift'
                    WHEN recall < baseline_recall - 0.05 OR pr_auc < baseline_pr_auc - 0.05 THEN 'watch'
                    ELSE 'stable' END AS performance_drift_status,
                CASE WHEN performance_drift_status = 'significant_drift'
                        OR performance_drift_status = 'watch' AND data_drift_status = 'stable'
                    THEN performance_drift_status ELSE data_drift_status END AS monitoring_status
            FROM {name}_performance JOIN {name}_psi USING ({keys}, record_count)
            JOIN model_bank USING (model_version)""",
    }


def latest_scores_sql(score_log: str) -> str:
    """Return a query for the latest valid score per model version and loan in ``score_log``."""
    return f"""
        SELECT loan_id, customer_id, snapshot_date, data_split, model_name, model_version, default_probability,
            decision_threshold, (default_probability >= decision_threshold)::INTEGER AS predicted_label
        FROM {score_log} JOIN model_bank USING (model_version) WHERE default_probability BETWEEN 0 AND 1
        QUALIFY row_number() OVER (
            PARTITION BY model_version, loan_id ORDER BY prediction_created_at_utc DESC, default_probability DESC,
                snapshot_date DESC, data_split DESC, customer_id DESC
        ) = 1"""


STEPS = gold_sql.CTES | {
    "current_predictions": latest_scores_sql("score_log"),
    "served_predictions": latest_scores_sql(
        "(FROM score_log UNION ALL FROM champion_score_log)"
    ),
    "score_bins": bins_sql(
        "(SELECT model_version, score_cuts AS cuts, score_shares FROM model_bank)"
    ),
    "early_labels": "SELECT * FROM label_store WHERE label_observation_date <= DATE '2024-09-01'",
    **build_monitoring_ctes(
        "monitoring", "current_predictions", "model_version, snapshot_date"
    ),
    **build_monitoring_ctes(
        "split_monitoring",
        "current_predictions",
        "model_version, snapshot_date, data_split",
    ),
    **build_monitoring_ctes(
        "early_monitoring",
        "current_predictions",
        "model_version, snapshot_date",
        "early_labels",
    ),
    **build_monitoring_ctes(
        "served_monitoring", "served_predictions", "model_version, snapshot_date"
    ),
    "train_scores": """
        SELECT model_version, default_probability AS value FROM current_predictions WHERE data_split = 'train'""",
    "train_score_cuts": decile_cuts_sql("train_scores", "model_version"),
    "input_values": """
        SELECT input.model_version, input.feature_name, input.coefficient, loan.loan_id, loan.snapshot_date,
            CASE WHEN texts.loan_id IS NOT NULL
                THEN (coalesce(texts.value, 'Unknown') IS NOT DISTINCT FROM category_value)::DOUBLE
                ELSE (least(greatest(coalesce(numbers.value, fill_value), lower_cap), upper_cap) - center) / spread
            END AS value
        FROM feature_store AS loan JOIN model_inputs AS input ON true
        LEFT JOIN text_cells AS texts ON texts.loan_id = loan.loan_id AND texts.feature_name = source_column
        LEFT JOIN numeric_cells AS numbers
            ON numbers.loan_id = loan.loan_id AND numbers.feature_name = source_column""",
    "input_bins": bins_sql(
        "(SELECT model_version, feature_name, baseline_cuts AS cuts FROM model_inputs)"
    ),
    "feature_drift": f"""
        SELECT model_version, snapshot_date, feature_name, any_value(model_name) AS model_name,
            sum({stability_term_sql("share", "baseline_shares[bin_number]")}) AS csi, {drift_status("csi")} AS drift_status,
            {build_select_list(["baseline_mean", "current_mean", "baseline_stddev", "current_stddev"], "any_value({})".format)}
        FROM (
            SELECT model_version, snapshot_date, feature_name, bin_number,
                count(*) FILTER ({IN_BIN}) / count(*) AS share, avg(value) AS current_mean,
                stddev_pop(value) AS current_stddev
            FROM input_values JOIN input_bins USING (model_version, feature_name) GROUP BY ALL
        ) JOIN model_inputs USING (model_version, feature_name) JOIN model_bank USING (model_version)
        WHERE promoted GROUP BY 1, 2, 3""",
    "drift_counts": """
        SELECT model_version, snapshot_date,
            count(*) FILTER (drift_status = 'significant_drift') AS significant_feature_count,
            count(*) FILTER (drift_status = 'watch') AS watch_feature_count
        FROM feature_drift GROUP BY ALL""",
}

SCORE_DISTRIBUTION_BY_MONTH = build_query(STEPS, "SELECT * FROM monitoring_bins")
SCORE_PSI_BY_MONTH = build_query(STEPS, "SELECT * FROM monitoring_psi")
MONTHLY_PERFORMANCE = build_query(
    STEPS, "SELECT * EXCLUDE (first_split) FROM monitoring_performance"
)
MODEL_MONITORING = build_query(STEPS, "SELECT * FROM monitoring")
MONITORING_BY_SPLIT = build_query(STEPS, "SELECT * FROM split_monitoring")
FEATURE_DRIFT_MONITORING = build_query(STEPS, "SELECT * FROM feature_drift")

SCORE_BASELINE = build_query(
    STEPS,
    f"""
    SELECT model_version, bin_number, lower_edge, upper_edge, count(*) FILTER ({IN_BIN}) AS value_count,
        value_count / count(*) AS share
    FROM ({bins_sql("train_score_cuts")}) JOIN train_scores USING (model_version) GROUP BY 1, 2, 3, 4""",
)

MATURED_LABEL_REFRESH = build_query(
    STEPS,
    """
    SELECT latest.*, latest.snapshot_date IN (
            SELECT scored.snapshot_date FROM current_predictions AS scored JOIN label_store USING (loan_id)
            WHERE label_observation_date > DATE '2024-09-01'
        ) AS refreshed,
        earlier.observation_status AS earlier_observation_status,
        earlier.labelled_record_count AS earlier_labelled_count
    FROM monitoring AS latest JOIN early_monitoring AS earlier USING (model_version, snapshot_date)""",
)

GOVERNANCE_REVIEW = build_query(
    STEPS,
    """
    SELECT * EXCLUDE (degraded, marks), len(regexp_extract(marks, '1*$'))::INTEGER AS adverse_streak,
        CASE WHEN source_incident THEN 'repair_source' WHEN adverse_streak >= 3 THEN 'refresh'
            WHEN degraded THEN 'review_performance' WHEN tone = 'alert' THEN 'review_drift'
            WHEN tone = 'watch' THEN 'watch' ELSE 'continue' END AS action
    FROM (
        SELECT *, string_agg((degraded AND tone <> 'stable' AND NOT source_incident)::INTEGER, '') OVER (
            PARTITION BY model_version ORDER BY snapshot_date
        ) AS marks
        FROM (
            SELECT model_version, snapshot_date, recall, performance_drift_status,
                CASE WHEN significant_feature_count > 0 THEN 'significant_drift'
                    WHEN watch_feature_count > 0 AND data_drift_status = 'stable' THEN 'watch'
                    ELSE data_drift_status END AS drift_status,
                replace(drift_status, 'significant_drift', 'alert') AS tone,
                snapshot_date IN (SELECT snapshot_date FROM source_incidents WHERE incident) AS source_incident,
                coalesce(recall < 0.70, false) AS escalate,
                performance_drift_status IN ('watch', 'significant_drift') AS degraded
            FROM served_monitoring LEFT JOIN drift_counts USING (model_version, snapshot_date)
            WHERE model_version IN (SELECT model_version FROM model_bank WHERE promoted)
        )
    )""",
)

DRIFT_STREAKS = build_query(
    STEPS,
    """
    SELECT model_version, snapshot_date, data_drift_status, performance_drift_status,
        len(regexp_extract(drifting, '1*$'))::INTEGER AS drift_streak,
        len(regexp_extract(degraded, '1*$'))::INTEGER AS degraded_streak,
        least(drift_streak, degraded_streak) AS joint_streak
    FROM (
        SELECT *, string_agg((data_drift_status <> 'stable')::INTEGER, '') OVER months AS drifting,
            string_agg((performance_drift_status IN ('watch', 'significant_drift'))::INTEGER, '') OVER months
                AS degraded
        FROM monitoring WINDOW months AS (PARTITION BY model_version ORDER BY snapshot_date)
    )""",
)
