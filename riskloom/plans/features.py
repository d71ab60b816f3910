"""Point-in-time features. To prevent leakage, they must not use data from after the loan application."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.errors import GovernanceError
from riskloom.functions import credit
from riskloom.operators.frames import get_numeric_columns
from riskloom.operators.joins import look_up
from riskloom.plans.loans import APPLICATION_COLUMNS
from riskloom.plans.silver import CUSTOMER_MONTH_KEY
from riskloom.sources.schemas import BEHAVIOUR_MEASURES

# Repayment outcome columns, which would leak the target.
OUTCOME_COLUMNS = (
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "installments_missed",
    "first_missed_date",
    "dpd",
)
# Identifiers, metadata, the label and PII, which are never model inputs.
NON_FEATURE_COLUMNS = (
    "loan_id",
    "customer_id",
    "loan_start_date",
    "snapshot_date",
    "data_split",
    "label",
    "name",
    "ssn",
)

# Affordability ratios, as (numerator, denominator) column pairs.
RATIOS = {
    "debt_to_income_ratio": ("outstanding_debt", "annual_income"),
    "emi_to_monthly_income_ratio": ("total_emi_per_month", "monthly_inhand_salary"),
    "investment_to_monthly_income_ratio": (
        "amount_invested_monthly",
        "monthly_inhand_salary",
    ),
    "balance_to_debt_ratio": ("monthly_balance", "outstanding_debt"),
    "inquiries_per_loan": ("num_credit_inquiries", "num_of_loan"),
}
CREDIT_CATEGORIES = ("credit_mix", "payment_of_min_amount", "payment_behaviour")


def _derived_financial_columns() -> list[Column]:
    return [
        credit.parse_history_months(F.col("credit_history_age")).alias(
            "credit_history_months"
        ),
        credit.list_length(F.col("type_of_loan")).alias("num_loan_types"),
        *[F.try_divide(*operands).alias(name) for name, operands in RATIOS.items()],
        (F.col("monthly_inhand_salary") - F.col("total_emi_per_month")).alias(
            "repayment_ability"
        ),
    ]


def build_financial_features(financials: DataFrame) -> DataFrame:
    """Derive credit history length, loan type count and affordability features for each financial record."""
    return financials.select(*CUSTOMER_MONTH_KEY, *_derived_financial_columns())


def build_clickstream_features(clickstream: DataFrame) -> DataFrame:
    """Average each clickstream measure per customer and snapshot."""
    means = [F.avg(name).alias(name) for name in BEHAVIOUR_MEASURES]
    return clickstream.groupBy(*CUSTOMER_MONTH_KEY).agg(
        F.count("*").alias("row_count"), *means
    )


def build_customer_features(silver_tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Build a feature DataFrame from each Silver source, with one row per customer and snapshot."""
    financials = silver_tables["financials"]
    return [
        silver_tables["attributes"].select(*CUSTOMER_MONTH_KEY, "age", "occupation"),
        financials.select(
            *CUSTOMER_MONTH_KEY,
            *get_numeric_columns(financials),
            *CREDIT_CATEGORIES,
            *_derived_financial_columns(),
        ),
        build_clickstream_features(silver_tables["clickstream"]).drop("row_count"),
    ]


def with_features(applications: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Join :func:`build_customer_features` output for the application month, with no fallback to other months."""
    feature_columns = [
        name
        for source in sources
        for name in source.columns
        if name not in CUSTOMER_MONTH_KEY
    ]
    joined = look_up(applications, sources, CUSTOMER_MONTH_KEY, "loan_id")
    loan_to_income = F.try_divide("loan_amt", "annual_income").alias(
        "loan_to_income_ratio"
    )
    return check_target_leakage(
        joined.select(*applications.columns, *feature_columns, loan_to_income)
    )


def feature_store(split_loans: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Build the feature store, with one row per loan in ``split_loans``. Missing values are not imputed."""
    features = with_features(
        split_loans.select(*APPLICATION_COLUMNS, "data_split"), sources
    )
    return features.selectExpr("* EXCEPT (data_split)", "data_split")


def check_target_leakage(features: DataFrame) -> DataFrame:
    """Return ``features`` unchanged, or raise ``GovernanceError`` if it contains a repayment outcome column."""
    leaked_columns = [
        name for name in features.columns if name.lower() in OUTCOME_COLUMNS
    ]
    if leaked_columns:
        raise GovernanceError(
            f"Repayment outcomes must not be features: {', '.join(leaked_columns)}"
        )
    return features


def get_numeric_features(features: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return [
        name
        for name in get_numeric_columns(features)
        if name.lower() not in NON_FEATURE_COLUMNS
    ]


def get_categorical_features(features: DataFrame) -> list[str]:
    """Return the names of the categorical feature columns."""
    string_columns = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, StringType)
    ]
    return [name for name in string_columns if name.lower() not in NON_FEATURE_COLUMNS]
