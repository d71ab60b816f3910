"""Explicit schemas for every input, so the library never relies on schema inference."""

from pyspark.sql.types import StringType, StructField, StructType

BEHAVIOUR_MEASURES = tuple(f"fe_{number}" for number in range(1, 21))

# Required columns for each source extract.
SOURCE_COLUMNS = {
    "attributes": ("customer_id", "name", "age", "ssn", "occupation", "snapshot_date"),
    "financials": (
        "customer_id",
        "annual_income",
        "monthly_inhand_salary",
        "num_bank_accounts",
        "num_credit_card",
        "interest_rate",
        "num_of_loan",
        "type_of_loan",
        "delay_from_due_date",
        "num_of_delayed_payment",
        "changed_credit_limit",
        "num_credit_inquiries",
        "credit_mix",
        "outstanding_debt",
        "credit_utilization_ratio",
        "credit_history_age",
        "payment_of_min_amount",
        "total_emi_per_month",
        "amount_invested_monthly",
        "payment_behaviour",
        "monthly_balance",
        "snapshot_date",
    ),
    "clickstream": (*BEHAVIOUR_MEASURES, "customer_id", "snapshot_date"),
    "lms": (
        "loan_id",
        "customer_id",
        "loan_start_date",
        "tenure",
        "installment_num",
        "loan_amt",
        "due_amt",
        "paid_amt",
        "overdue_amt",
        "balance",
        "snapshot_date",
    ),
}
SOURCES = tuple(SOURCE_COLUMNS)
FEATURE_SOURCES = ("attributes", "financials", "clickstream")

SCORE_LOG_SCHEMA = """
    loan_id string, customer_id string, snapshot_date date, data_split string, model_version string,
    default_probability double, prediction_created_at_utc timestamp
"""
HOLDOUT_SCORES_SCHEMA = (
    "model_name string, loan_id string, dataset string, default_probability double"
)
MODEL_CANDIDATES_SCHEMA = """
    model_name string, base_model_name string, model_family string, feature_set_name string,
    feature_count int, simplicity_tier int, hyperparameters string
"""
MODEL_VERSIONS_SCHEMA = """
    model_version string, model_name string, model_family string, simplicity_tier int, feature_count int,
    promoted boolean, decision_threshold double, intercept double, governance_score double,
    baseline_recall double, baseline_pr_auc double, train_default_rate double,
    score_cuts array<double>, score_shares array<double>
"""
MODEL_INPUTS_SCHEMA = """
    model_version string, feature_name string, source_column string, category_value string,
    fill_value double, lower_cap double, upper_cap double, center double, spread double, coefficient double,
    baseline_mean double, baseline_stddev double, baseline_cuts array<double>, baseline_shares array<double>
"""


def build_string_schema(columns: tuple[str, ...] | list[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string."""
    return StructType.fromDDL(schema).names
