"""DuckDB queries for candidate evaluation, selection and promotion."""

from riskloom.models.promotion import NOT_COMPARABLE, OUTRANKED, RETAINED
from riskloom.queries import scoring_sql
from riskloom.queries.gold_sql import NUMERIC_FEATURES, CATEGORICAL_FEATURES
from riskloom.queries.monitoring_sql import (
    DECISION_METRICS,
    METRICS,
    confusion_counts_sql,
    ranking_metrics_sql,
)
from riskloom.queries.sql_steps import build_select_list, build_query


def _promotion_key_sql(table_alias: str) -> str:
    metric_exprs = (
        f"coalesce(round({table_alias}.{metric}, 9), -9)"
        for metric in ("governance_score", "pr_auc", "recall")
    )
    return f'[{table_alias}.p0_pass::DOUBLE, {", ".join(metric_exprs)}, round({table_alias}."precision", 9)]'


STEPS = scoring_sql.CTES | {
    "scored_loans": """
        SELECT model_name, dataset, loan_id, label, max(default_probability) AS default_probability
        FROM holdout_scores JOIN model_candidates USING (model_name) JOIN label_store USING (loan_id)
        WHERE default_probability BETWEEN 0 AND 1 GROUP BY ALL""",
    "sweep": f"""
        SELECT model_name, dataset, threshold_percent,
            {confusion_counts_sql("default_probability >= threshold_percent / 100")}, {DECISION_METRICS}
        FROM (SELECT *, unnest(range(10, 91))::INTEGER AS threshold_percent FROM scored_loans) GROUP BY 1, 2, 3""",
    "chosen": """
        SELECT *, recall >= 0.70 AS meets_recall_floor FROM sweep WHERE dataset = 'validation'
        QUALIFY row_number() OVER (
            PARTITION BY model_name
            ORDER BY meets_recall_floor DESC, f1_score DESC, "precision" DESC, recall DESC, threshold_percent
        ) = 1""",
    "holdout_ranking": ranking_metrics_sql("scored_loans", "model_name, dataset"),
    "evaluation": """
        SELECT model_name, dataset, base_model_name, model_family, feature_set_name, feature_count, simplicity_tier,
            hyperparameters, threshold_percent / 100 AS decision_threshold, roc_auc, pr_auc, "precision", recall,
            f1_score, 5e-3 * (simplicity_tier - 1) AS simplicity_penalty, 5e-5 * feature_count AS feature_count_penalty,
            pr_auc - simplicity_penalty - feature_count_penalty AS governance_score, recall >= 0.70 AS p0_pass,
            dataset = 'validation' AS used_for_champion_selection
        FROM sweep SEMI JOIN chosen USING (model_name, threshold_percent)
        JOIN holdout_ranking USING (model_name, dataset) JOIN model_candidates USING (model_name)
        WHERE dataset IN ('validation', 'test')""",
    "selection": """
        SELECT model_name, row_number() OVER (
                ORDER BY round(governance_score, 9) DESC NULLS LAST, round(pr_auc, 9) DESC NULLS LAST,
                    round(recall, 9) DESC, round("precision", 9) DESC, model_name
            )::INTEGER AS selection_rank, selection_rank = 1 AS is_challenger,
            model_family, feature_count, decision_threshold, governance_score, pr_auc, recall, "precision"
        FROM evaluation WHERE dataset = 'validation' AND p0_pass""",
    "incumbent_scores": """
        SELECT model_version, linear_scores.default_probability, predicted_label, label
        FROM scored_loans JOIN selection USING (model_name) JOIN linear_scores USING (loan_id)
        WHERE is_challenger AND dataset = 'validation'""",
    "incumbent_results": f"""
        SELECT model_version, model_family IS NOT NULL AND model_bank.governance_score IS NOT NULL
                AND model_version NOT IN (
                    SELECT model_version FROM model_inputs WHERE source_column NOT IN {NUMERIC_FEATURES + CATEGORICAL_FEATURES}
                ) AS usable,
            coalesce(loan_count, 0) AS loan_count, roc_auc, pr_auc, {DECISION_METRICS},
            pr_auc - 5e-3 * (simplicity_tier - 1) - 5e-5 * feature_count AS governance_score, recall >= 0.70 AS p0_pass
        FROM model_bank LEFT JOIN ({ranking_metrics_sql("incumbent_scores", "model_version")}) USING (model_version)
        LEFT JOIN (
            SELECT model_version, {confusion_counts_sql("predicted_label = 1")} FROM incumbent_scores GROUP BY ALL
        ) USING (model_version) WHERE intercept IS NOT NULL""",
    "rescoring": f"""
        SELECT model_version, usable,
            {build_select_list(["loan_count", *METRICS, "governance_score", "p0_pass"], "CASE WHEN usable THEN {} END".format)}
        FROM incumbent_results""",
}

THRESHOLD_SWEEP = build_query(STEPS, "SELECT * FROM sweep")
RANKING_METRICS = build_query(STEPS, "SELECT * FROM holdout_ranking")
MODEL_EVALUATION = build_query(STEPS, "SELECT * FROM evaluation")
CHAMPION_SELECTION = build_query(STEPS, "SELECT * FROM selection")
INCUMBENT_RESCORING = build_query(STEPS, "SELECT * FROM rescoring")

BEST_THRESHOLD = build_query(
    STEPS,
    """
    SELECT model_name, threshold_percent / 100 AS decision_threshold, "precision", recall, f1_score, meets_recall_floor
    FROM chosen""",
)

PRECISION_RECALL_CURVE = build_query(
    STEPS,
    """
    SELECT DISTINCT model_name, dataset, dense_rank() OVER downward AS point_number, default_probability AS score,
        (sum(label) OVER downward)::BIGINT AS tp, (sum(1 - label) OVER downward)::BIGINT AS fp,
        tp / (tp + fp) AS "precision", tp / nullif(sum(label) OVER whole, 0) AS recall,
        fp / nullif(sum(1 - label) OVER whole, 0) AS false_positive_rate
    FROM scored_loans
    WINDOW whole AS (PARTITION BY model_name, dataset), downward AS (whole ORDER BY default_probability DESC)""",
)

FEATURE_COUNT_ELBOW = build_query(
    STEPS,
    """
    SELECT feature_count, model_name, feature_set_name, pr_auc, governance_score, count(*) OVER budget AS eligible_count
    FROM evaluation WHERE dataset = 'validation' AND p0_pass WINDOW budget AS (PARTITION BY feature_count)
    QUALIFY row_number() OVER (budget ORDER BY round(governance_score, 9) DESC NULLS LAST, model_name) = 1""",
)

FAMILY_LEADERBOARD = build_query(
    STEPS,
    """
    SELECT model_family, row_number() OVER (ORDER BY round(governance_score, 9) DESC, model_name)::INTEGER
            AS leaderboard_rank, model_name,
        array_to_string(list_transform(split(model_family, '_'), lambda word: upper(word[1]) || lower(word[2:])), ' ')
            AS display_name, recall, pr_auc, governance_score
    FROM (
        SELECT * FROM evaluation WHERE dataset = 'validation' AND governance_score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY model_family ORDER BY round(governance_score, 9) DESC, model_name) = 1
    ) QUALIFY leaderboard_rank <= 4""",
)

CHAMPION_METRICS = build_query(
    STEPS,
    """
    SELECT model_version, champion.model_name, validation.recall AS validation_recall,
        validation.pr_auc AS validation_pr_auc, validation.governance_score, test.recall AS test_recall,
        test.pr_auc AS test_pr_auc
    FROM champion
    LEFT JOIN (SELECT * FROM evaluation WHERE dataset = 'validation') AS validation USING (model_name)
    LEFT JOIN (SELECT * FROM evaluation WHERE dataset = 'test') AS test USING (model_name)""",
)

CHAMPION_PROMOTION = build_query(
    STEPS,
    f"""
    SELECT incumbent_version, incumbent_version IN (SELECT model_version FROM champion) AS is_current,
        challenger_model, won AS promoted, deployed.model_name AS deployed_model, deployed.decision_threshold,
        (SELECT count(*) FROM model_candidates) AS candidate_count,
        CASE WHEN NOT usable THEN '{NOT_COMPARABLE}' WHEN won THEN '{OUTRANKED}' ELSE '{RETAINED}' END
            AS promotion_reason
    FROM (
        SELECT model_version AS incumbent_version, usable, challenger.model_name AS challenger_model,
            NOT usable OR {_promotion_key_sql("challenger")} > {_promotion_key_sql("incumbent")} AS won,
            CASE WHEN won THEN struct_pack(challenger.model_name, challenger.decision_threshold)
                ELSE struct_pack(model_bank.model_name, model_bank.decision_threshold) END AS deployed
        FROM rescoring AS incumbent JOIN model_bank USING (model_version)
        JOIN (SELECT *, true AS p0_pass FROM selection) AS challenger ON is_challenger
    )""",
)
