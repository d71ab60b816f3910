"""DuckDB queries for scoring with a linear champion model."""

from riskloom.queries import gold_sql, monitoring_sql
from riskloom.queries.preprocessing_sql import IN_BIN, stability_term_sql
from riskloom.queries.sql_steps import build_query

CTES = monitoring_sql.STEPS | {
    "champion": "SELECT * FROM model_bank WHERE promoted ORDER BY model_version DESC LIMIT 1",
    "linear_scores": """
        SELECT loan.loan_id, customer_id, snapshot_date, data_split, model_name, model.model_version,
            1 / (1 + exp(-coalesce(intercept, 0) - coalesce(weighted, 0))) AS default_probability,
            decision_threshold, (default_probability >= decision_threshold)::INTEGER AS predicted_label
        FROM feature_store AS loan JOIN model_bank AS model ON true LEFT JOIN (
            SELECT model_version, loan_id, sum(coefficient * value) AS weighted FROM input_values GROUP BY ALL
        ) USING (model_version, loan_id)""",
    "champion_scores": "SELECT * FROM linear_scores SEMI JOIN champion USING (model_version)",
    **monitoring_sql.build_monitoring_ctes(
        "champion_monitoring", "champion_scores", "model_version, snapshot_date"
    ),
    "champion_months": """
        SELECT month.*, coalesce(significant_feature_count, 0) AS significant_feature_count,
            coalesce(watch_feature_count, 0) AS watch_feature_count
        FROM champion_monitoring AS month LEFT JOIN drift_counts USING (model_version, snapshot_date)""",
    "later_scores": "SELECT * FROM linear_scores WHERE data_split = 'oot'",
    **monitoring_sql.build_monitoring_ctes(
        "later", "later_scores", "model_version, snapshot_date"
    ),
    "champion_cells": """
        SELECT feature_name, input_values.snapshot_date, data_split,
            CASE WHEN filled.loan_id IS NOT NULL THEN input_values.value END AS value
        FROM input_values SEMI JOIN champion USING (model_version)
        JOIN model_inputs USING (model_version, feature_name) JOIN loan_split USING (loan_id)
        LEFT JOIN (
            SELECT loan_id, feature_name AS source_column FROM numeric_cells WHERE value IS NOT NULL
            UNION ALL SELECT loan_id, feature_name FROM text_cells WHERE value IS NOT NULL
        ) AS filled USING (loan_id, source_column)""",
    "present_shares": f"""
        SELECT feature_name, snapshot_date, bin_number, avg((value IS NULL)::INTEGER) AS missing_share,
            count(value) FILTER ({IN_BIN}) / nullif(count(value), 0) AS share
        FROM (
            SELECT feature_name, snapshot_date, value FROM champion_cells
            UNION ALL SELECT feature_name, NULL, value FROM champion_cells WHERE data_split = 'train'
        ) JOIN (FROM input_bins SEMI JOIN champion USING (model_version)) USING (feature_name) GROUP BY ALL""",
}

CURRENT_PREDICTIONS = build_query(CTES, "SELECT * FROM current_predictions")
BATCH_INFERENCE = build_query(CTES, "SELECT * FROM champion_scores")

MONTHLY_INFERENCE_UPSERT = build_query(
    CTES,
    """
    SELECT * FROM current_predictions WHERE snapshot_date <> DATE '2024-12-01'
    UNION ALL SELECT * FROM champion_scores WHERE snapshot_date = DATE '2024-12-01'""",
)

SHADOW_MODEL_COMPARISON = build_query(
    CTES,
    f"""
    SELECT changes.*, own.recall, own.pr_auc, deployed.recall AS champion_recall, deployed.pr_auc AS champion_pr_auc
    FROM (
        SELECT shadow.model_version, shadow.snapshot_date, count(*) AS loan_count,
            count(*) FILTER (shadow.predicted_label > live.predicted_label) AS newly_flagged,
            count(*) FILTER (shadow.predicted_label < live.predicted_label) AS newly_cleared,
            count(*) FILTER (shadow.predicted_label > live.predicted_label AND label = 1) AS defaults_gained,
            count(*) FILTER (shadow.predicted_label < live.predicted_label AND label = 1) AS defaults_lost,
            avg(abs(shadow.default_probability - live.default_probability)) AS mean_score_gap
        FROM later_outcomes AS shadow JOIN champion_scores AS live USING (loan_id)
        WHERE shadow.model_version <> live.model_version AND shadow.model_version IN (
            SELECT model_version FROM model_bank
            WHERE intercept IS NOT NULL AND model_family IS NOT NULL AND governance_score IS NOT NULL
            EXCEPT SELECT model_version FROM model_inputs
            WHERE source_column NOT IN {(*gold_sql.NUMERIC_FEATURES, *gold_sql.CATEGORICAL_FEATURES)}
        ) GROUP BY ALL
    ) AS changes JOIN later_performance AS own USING (model_version, snapshot_date)
    JOIN (FROM later_performance SEMI JOIN champion USING (model_version)) AS deployed USING (snapshot_date)""",
)

DRIFT_ROOT_CAUSE = build_query(
    CTES,
    f"""
    SELECT snapshot_date, feature_name, drift_status, missing_share, train_missing_share,
        {stability_term_sql("missing_share", "train_missing_share")}
            + {stability_term_sql("(1 - missing_share)", "(1 - train_missing_share)")} AS missing_csi,
        present_csi,
        CASE WHEN drift_status = 'stable' THEN 'none'
            WHEN present_csi IS NULL OR round(present_csi, 9) < round(missing_csi, 9) THEN 'missing_values'
            ELSE 'changed_values' END AS cause
    FROM (
        SELECT feature_name, month.snapshot_date, month.missing_share, train.missing_share AS train_missing_share,
            sum({stability_term_sql("month.share", "train.share")}) FILTER (month.share + train.share IS NOT NULL)
                AS present_csi
        FROM present_shares AS month JOIN present_shares AS train USING (feature_name, bin_number)
        WHERE train.snapshot_date IS NULL GROUP BY ALL
    ) JOIN (FROM feature_drift SEMI JOIN champion USING (model_version)) USING (snapshot_date, feature_name)""",
)

MONTHLY_BACKFILL = build_query(
    CTES,
    "SELECT * FROM champion_months WHERE year(snapshot_date) = 2024 AND day(snapshot_date) = 1",
)
