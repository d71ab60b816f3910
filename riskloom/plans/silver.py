"""Bronze-to-Silver transformations: type casting, deduplication by key and an audit log of cleaned values."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import cleaning
from riskloom.operators.frames import union_named
from riskloom.operators.ranking import deduplicate_by_min
from riskloom.sources.schemas import SOURCE_COLUMNS

CUSTOMER_MONTH_KEY = ("customer_id", "snapshot_date")

# Valid (min, max) range per column, inclusive.
VALID_RANGES = {
    "age": (18, 100),
    "num_bank_accounts": (0, 50),
    "num_credit_card": (0, 100),
    "interest_rate": (0, 100),
    "num_of_loan": (0, 100),
    "num_of_delayed_payment": (0, 100),
}


def _clean_number(name: str) -> Column:
    if name in VALID_RANGES:
        return cleaning.clean_number_between(name, *VALID_RANGES[name])
    return cleaning.clean_number(name)


def _clean_integer(name: str) -> Column:
    return _clean_number(name).cast("int")


# Cleaning function per column, shared by all sources. Unlisted columns are parsed as numbers.
COLUMN_RULES: dict[str, Callable[[str], Column]] = {
    "loan_id": cleaning.clean_text,
    "customer_id": cleaning.clean_text,
    "snapshot_date": cleaning.clean_date,
    "loan_start_date": cleaning.clean_date,
    "name": cleaning.clean_text,
    "age": _clean_integer,
    "ssn": cleaning.clean_ssn,
    "occupation": cleaning.clean_display_text,
    "type_of_loan": cleaning.clean_list,
    "credit_mix": cleaning.clean_text,
    "credit_history_age": cleaning.clean_text,
    "payment_of_min_amount": cleaning.clean_text,
    "payment_behaviour": cleaning.clean_text,
    "tenure": cleaning.clean_integer,
    "installment_num": cleaning.clean_integer,
}


def _out_of_range_reasons(*names: str) -> dict[str, str]:
    return {
        name: "The value is not a number from {} to {}.".format(*VALID_RANGES[name])
        for name in names
    }


@dataclass(frozen=True)
class SourceRules:
    """A source's required columns, deduplication key and audited columns, with the reason to log for each."""

    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    logged_when_rejected: Mapping[str, str] = field(default_factory=dict)
    logged_when_changed: Mapping[str, str] = field(default_factory=dict)


_TEXT_CLEANUP_REASON = (
    "Outer spaces were trimmed, or a placeholder was read as a missing value."
)

RULES = {
    "attributes": SourceRules(
        required=CUSTOMER_MONTH_KEY,
        key=CUSTOMER_MONTH_KEY,
        logged_when_rejected=_out_of_range_reasons("age")
        | {"ssn": "The identity number is not of the form ddd-dd-dddd."},
        logged_when_changed={
            "occupation": "Underscores became spaces, or padding or a placeholder was removed."
        },
    ),
    "financials": SourceRules(
        required=CUSTOMER_MONTH_KEY,
        key=CUSTOMER_MONTH_KEY,
        logged_when_rejected=_out_of_range_reasons(
            "num_bank_accounts",
            "num_credit_card",
            "interest_rate",
            "num_of_loan",
            "num_of_delayed_payment",
        ),
        logged_when_changed={
            "type_of_loan": "List separators were made uniform, or padding or a placeholder was removed.",
            "credit_mix": _TEXT_CLEANUP_REASON,
            "payment_of_min_amount": _TEXT_CLEANUP_REASON,
            "payment_behaviour": _TEXT_CLEANUP_REASON,
        },
    ),
    "clickstream": SourceRules(required=CUSTOMER_MONTH_KEY),
    "lms": SourceRules(
        required=("loan_id", *CUSTOMER_MONTH_KEY),
        key=("loan_id", "installment_num", "snapshot_date"),
    ),
}
AUDITED_SOURCES = ("attributes", "financials")
AUDIT_COLUMNS = (
    "data_file",
    "snapshot_date",
    "customer_id",
    "loan_id",
    "column_name",
    "original_value",
    "changed_to",
    "rationale",
)


def cleaned(name: str) -> Column:
    """Return an expression that cleans and casts a Bronze column."""
    return COLUMN_RULES.get(name, _clean_number)(name)


def conform(bronze: DataFrame, source: str) -> DataFrame:
    """Clean and cast columns, then drop rows with a null in any required column. Supports streaming DataFrames."""
    typed = bronze.select(
        *[cleaned(name).alias(name) for name in SOURCE_COLUMNS[source]]
    )
    return typed.dropna(subset=list(RULES[source].required))


def deduplicate(conformed: DataFrame, source: str) -> DataFrame:
    """Keep the row that sorts first for each key. Sources without a key are returned unchanged."""
    key_columns = RULES[source].key
    return deduplicate_by_min(conformed, key_columns) if key_columns else conformed


def build_silver_table(bronze: DataFrame, source: str) -> DataFrame:
    """Conform and deduplicate a Bronze source into its Silver table."""
    return deduplicate(conform(bronze, source), source)


def build_audit_log(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per audited cell changed by cleaning, including cells in rows dropped from Silver."""
    audited_sources = [source for source in AUDITED_SOURCES if source in bronze]
    return union_named(
        {
            source: _find_changed_cells(bronze[source], source)
            for source in audited_sources
        },
        "data_file",
    )


def _find_changed_cells(bronze: DataFrame, source: str) -> DataFrame:
    rules = RULES[source]
    reasons = {**rules.logged_when_rejected, **rules.logged_when_changed}

    def build_audit_entry(name: str) -> Column:
        original_value = F.col(name)
        cleaned_value = F.col(f"clean_{name}")
        should_log = (
            cleaned_value.isNull()
            if name in rules.logged_when_rejected
            else ~cleaned_value.eqNullSafe(original_value)
        )
        change = F.struct(
            F.lit(name).alias("column_name"),
            original_value.alias("original_value"),
            F.coalesce(cleaned_value.cast("string"), F.lit("NULL")).alias("changed_to"),
            F.lit(reasons[name]).alias("rationale"),
        )
        return F.when((original_value != "") & should_log, change)

    return (
        bronze.withColumns({f"clean_{name}": cleaned(name) for name in reasons})
        .select(
            cleaned("snapshot_date").cast("string").alias("snapshot_date"),
            cleaned("customer_id").alias("customer_id"),
            F.explode(F.array(*map(build_audit_entry, reasons))).alias("change"),
        )
        .filter(F.isnotnull("change"))
        .select(
            "snapshot_date",
            "customer_id",
            F.lit(None).cast("string").alias("loan_id"),
            "change.*",
        )
    )
