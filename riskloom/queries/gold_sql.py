"""DuckDB SQL queries for loans, labels, data splits and the feature store."""

from riskloom.queries import silver_sql
from riskloom.queries.silver_sql import NUMERIC_COLUMNS, WHITESPACE_PATTERN
from riskloom.queries.sql_steps import (
    build_select_list,
    unpivot_sql,
    build_query,
    union,
)
from riskloom.queries.xxh64_sql import with_hash
from riskloom.sources.schemas import BEHAVIOUR_MEASURES, FEATURE_SOURCES

DERIVED_FEATURES = (
    "credit_history_months",
    "num_loan_types",
    "debt_to_income_ratio",
    "emi_to_monthly_income_ratio",
    "investment_to_monthly_income_ratio",
    "balance_to_debt_ratio",
    "inquiries_per_loan",
    "repayment_ability",
)
NUMERIC_FEATURES = (
    "tenure",
    "loan_amt",
    "age",
    *NUMERIC_COLUMNS["financials"],
    *DERIVED_FEATURES,
    *BEHAVIOUR_MEASURES,
    "loan_to_income_ratio",
)
CATEGORICAL_FEATURES = (
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
)

CTES = silver_sql.STEPS | {
    "repayment_status": """
        SELECT loan_id, customer_id, snapshot_date, installment_num AS mob,
            CASE WHEN due_amt > 0 AND overdue_amt > 0 THEN least(ceil(overdue_amt / due_amt), 1200)::INTEGER
                ELSE 0 END AS installments_missed,
            CASE WHEN installments_missed > 0 THEN (snapshot_date - to_months(installments_missed))::DATE END
                AS first_missed_date,
            coalesce(snapshot_date - first_missed_date, 0)::INTEGER AS dpd
        FROM silver_lms""",
    "applications": """
        SELECT loan_id, customer_id, loan_start_date, snapshot_date, tenure, loan_amt
        FROM silver_lms WHERE installment_num = 0
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) = 1
            AND snapshot_date <= DATE '2024-12-01'""",
    "financial_features": f"""
        SELECT customer_id, snapshot_date,
            try_cast(12 * ('0' || regexp_extract(credit_history_age, '([0-9]+){WHITESPACE_PATTERN}+Year', 1))::DOUBLE
                + ('0' || regexp_extract(credit_history_age, '([0-9]+){WHITESPACE_PATTERN}+Month', 1))::DOUBLE AS INTEGER)
                AS credit_history_months,
            coalesce(len(string_split_regex(type_of_loan, ',|{WHITESPACE_PATTERN}+and{WHITESPACE_PATTERN}+')), 0)::INTEGER AS num_loan_types,
            outstanding_debt / nullif(annual_income, 0) AS debt_to_income_ratio,
            total_emi_per_month / nullif(monthly_inhand_salary, 0) AS emi_to_monthly_income_ratio,
            amount_invested_monthly / nullif(monthly_inhand_salary, 0) AS investment_to_monthly_income_ratio,
            monthly_balance / nullif(outstanding_debt, 0) AS balance_to_debt_ratio,
            num_credit_inquiries / nullif(num_of_loan, 0) AS inquiries_per_loan,
            monthly_inhand_salary - total_emi_per_month AS repayment_ability
        FROM silver_financials""",
    "clickstream_features": f"""
        SELECT customer_id, snapshot_date, count(*) AS row_count, {build_select_list(BEHAVIOUR_MEASURES, "avg({})".format)}
        FROM silver_clickstream GROUP BY ALL""",
    "label_store": """
        SELECT loan_id, outcome.customer_id, application.snapshot_date,
            outcome.snapshot_date AS label_observation_date, (dpd >= 30)::INTEGER AS label, '30dpd_6mob' AS label_def
        FROM applications AS application JOIN repayment_status AS outcome USING (loan_id) WHERE mob = 6
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY outcome.snapshot_date) = 1""",
    "loan_split": f"""
        SELECT loan_id, label,
            CASE WHEN start_year > 2023 THEN 'oot' WHEN place < 0.8 THEN 'train' WHEN place < 0.9 THEN 'validation'
                ELSE 'test' END AS data_split
        FROM (
            SELECT loan_id, label, year(coalesce(loan_start_date, loan.snapshot_date)) AS start_year,
                (row_number() OVER (PARTITION BY start_year, label ORDER BY hash, loan_id) - 1)
                    / count(*) OVER (PARTITION BY start_year, label) AS place
            FROM ({with_hash("applications", "loan_id", 42)}) AS loan LEFT JOIN label_store USING (loan_id)
        ) WHERE start_year >= 2023""",
    "feature_store": f"""
        SELECT loan_id, customer_id, loan_start_date, snapshot_date, tenure, loan_amt, age, occupation,
            {", ".join([*NUMERIC_COLUMNS["financials"], *CATEGORICAL_FEATURES[1:], *DERIVED_FEATURES, *BEHAVIOUR_MEASURES])},
            loan_amt / nullif(annual_income, 0) AS loan_to_income_ratio, data_split
        FROM loan_split JOIN applications USING (loan_id)
        LEFT JOIN silver_attributes USING (customer_id, snapshot_date)
        LEFT JOIN silver_financials USING (customer_id, snapshot_date)
        LEFT JOIN financial_features USING (customer_id, snapshot_date)
        LEFT JOIN clickstream_features USING (customer_id, snapshot_date)""",
    "numeric_cells": unpivot_sql(
        "feature_store",
        "loan_id, snapshot_date, data_split",
        NUMERIC_FEATURES,
        "feature_name",
    ),
    "text_cells": unpivot_sql(
        "feature_store",
        "loan_id, snapshot_date, data_split",
        CATEGORICAL_FEATURES,
        "feature_name",
        "VARCHAR",
    ),
    "source_coverage": union(f"""
        SELECT snapshot_date, '{source}' AS table_name, count(*) AS application_count,
            count(*) FILTER (is_matched) AS matched_count,
            count(*) FILTER (is_known AND NOT is_matched) AS other_date_count,
            count(*) FILTER (NOT is_known) AS unknown_customer_count, matched_count / application_count AS coverage
        FROM (
            SELECT snapshot_date, customer_id IN (SELECT customer_id FROM silver_{source}) AS is_known,
                EXISTS (
                    SELECT 1 FROM silver_{source} AS source
                    WHERE source.customer_id = loan.customer_id AND source.snapshot_date = loan.snapshot_date
                ) AS is_matched
            FROM applications AS loan
        ) GROUP BY snapshot_date""" for source in FEATURE_SOURCES),
    "source_incidents": """
        SELECT *, coalesce(coverage < usual_coverage * 0.8, false) AS incident FROM (
            SELECT snapshot_date, table_name, application_count, coverage, (
                SELECT sum(matched_count) / sum(application_count) FROM source_coverage AS usual
                WHERE usual.table_name = month.table_name AND year(usual.snapshot_date) = 2023
                    AND year(month.snapshot_date) >= 2023
            ) AS usual_coverage
            FROM source_coverage AS month
        )""",
    "months_on_book": """
        SELECT loan_id, mob, arg_min(dpd, snapshot_date) >= 30 AS bad FROM repayment_status WHERE mob >= 0
        GROUP BY ALL""",
    "split_periods": """
        SELECT data_split, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
            count(DISTINCT snapshot_date) AS month_count, count(*) AS loan_count,
            strftime(start_date, '%b %Y') || CASE WHEN strftime(start_date, '%b %Y') = strftime(end_date, '%b %Y')
                THEN '' ELSE strftime(end_date, '-%b %Y') END AS period_label
        FROM loan_split JOIN applications USING (loan_id) GROUP BY data_split""",
}

LOAN_REPAYMENT_STATUS = build_query(CTES, "SELECT * FROM repayment_status")
LOAN_APPLICATIONS = build_query(CTES, "SELECT * FROM applications")
FINANCIAL_FEATURES = build_query(CTES, "SELECT * FROM financial_features")
CLICKSTREAM_FEATURES = build_query(CTES, "SELECT * FROM clickstream_features")
LABEL_STORE = build_query(CTES, "SELECT * FROM label_store")
LOAN_SPLIT = build_query(CTES, "SELECT * FROM loan_split")
SPLIT_PERIOD_SUMMARY = build_query(CTES, "SELECT * FROM split_periods")
FEATURE_STORE = build_query(CTES, "SELECT * FROM feature_store")
FEATURE_SOURCE_COVERAGE = build_query(CTES, "SELECT * FROM source_coverage")
FEATURE_SOURCE_INCIDENTS = build_query(CTES, "SELECT * FROM source_incidents")

LABEL_MATURITY = build_query(
    CTES,
    """
    SELECT loan_id, loan.snapshot_date, CASE WHEN label IS NULL THEN 'pending' ELSE 'matured' END AS label_status,
        label, label_observation_date
    FROM applications AS loan LEFT JOIN label_store USING (loan_id)""",
)

VINTAGE_DEFAULT_CURVES = build_query(
    CTES,
    """
    SELECT application_date, mob, any_value(cohort_count) AS cohort_count, count(*) AS observed_count,
        count(*) FILTER (bad) AS bad_count, count(*) FILTER (first_bad <= mob) AS ever_bad_count,
        count(*) FILTER (first_bad = mob) AS first_bad_count, count(*) FILTER (was_bad AND NOT bad) AS cured_count,
        bad_count / observed_count AS bad_rate
    FROM (
        SELECT month.*, earlier.bad AS was_bad,
            min(month.mob) FILTER (month.bad) OVER (PARTITION BY month.loan_id) AS first_bad
        FROM months_on_book AS month
        ASOF LEFT JOIN months_on_book AS earlier ON month.loan_id = earlier.loan_id AND month.mob > earlier.mob
    ) JOIN (
        SELECT loan_id, snapshot_date AS application_date, count(*) OVER (PARTITION BY snapshot_date) AS cohort_count
        FROM applications
    ) USING (loan_id) GROUP BY 1, 2""",
)

SPLIT_CLASS_BALANCE = build_query(
    CTES,
    """
    SELECT data_split, count(*) AS loan_count, count(label) AS labelled_count,
        count(*) FILTER (label = 1) AS default_count, avg(label) AS default_rate,
        count(*) FILTER (label = 0) / greatest(default_count, 1) AS imbalance_ratio,
        labelled_count / nullif(2 * count(*) FILTER (label = 0), 0) AS weight_0,
        labelled_count / nullif(2 * default_count, 0) AS weight_1
    FROM loan_split GROUP BY data_split""",
)

DEFAULT_RATE_BY_OCCUPATION = build_query(
    CTES,
    """
    SELECT snapshot_date, coalesce(occupation, 'Unknown') AS occupation, count(*) AS loan_count,
        count(*) FILTER (label = 1) AS default_count, avg(label) AS default_rate
    FROM label_store LEFT JOIN silver_attributes USING (customer_id, snapshot_date) GROUP BY 1, 2""",
)

GOLD_BUILD = build_query(
    CTES,
    """
    SELECT store_name, data_split, store.snapshot_date, count(*) AS loan_count, count(label) AS labelled_count,
        count(*) FILTER (label = 1) AS default_count
    FROM (
        SELECT unnest(['feature_store', 'model_feature_store']) AS store_name, loan_id, data_split, snapshot_date
        FROM feature_store
        UNION ALL SELECT 'label_store', loan_id, 'all', snapshot_date FROM label_store
    ) AS store LEFT JOIN label_store USING (loan_id) GROUP BY ALL""",
)
