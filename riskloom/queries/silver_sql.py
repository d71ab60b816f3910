"""DuckDB queries for the cleaned Silver tables and their data quality reports."""

from riskloom.plans.silver import RULES
from riskloom.queries.sql_steps import (
    build_select_list,
    unpivot_sql,
    build_query,
    union,
)
from riskloom.sources.schemas import BEHAVIOUR_MEASURES, SOURCE_COLUMNS, SOURCES

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
CREDIT_TEXT_COLUMNS = (
    "type_of_loan",
    "credit_mix",
    "credit_history_age",
    "payment_of_min_amount",
    "payment_behaviour",
)
CREDIT_UPPER_BOUNDS = {
    "num_bank_accounts": 50,
    "num_credit_card": 100,
    "interest_rate": 100,
    "num_of_loan": 100,
    "num_of_delayed_payment": 100,
}
AMOUNT_COLUMNS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
NUMERIC_COLUMNS = {
    "attributes": ("age",),
    "financials": tuple(
        name
        for name in SOURCE_COLUMNS["financials"][1:-1]
        if name not in CREDIT_TEXT_COLUMNS
    ),
    "clickstream": BEHAVIOUR_MEASURES,
    "lms": ("tenure", "installment_num", *AMOUNT_COLUMNS),
}


def text(value: str) -> str:
    """Build an expression that trims a string and converts blanks and missing-value placeholders to NULL."""
    is_missing = f"regexp_full_match(trim({value}, ' '), '_*|!@9#%8|nan|None|null')"
    return f"CASE WHEN NOT {is_missing} THEN trim({value}, ' ') END"


def _parse_number(value: str) -> str:
    decimal_pattern = rf"^{WHITESPACE_PATTERN}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WHITESPACE_PATTERN}*$"
    parsed = f"try_cast(regexp_extract(regexp_replace({value}, '[_,]', '', 'g'), '{decimal_pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def _parse_integer(value: str) -> str:
    return f"try_cast(trunc({_parse_number(value)}) AS INTEGER)"


def _parse_number_in_range(value: str, low: int, high: int) -> str:
    return f"CASE WHEN {_parse_number(value)} BETWEEN {low} AND {high} THEN {_parse_number(value)} END"


def parse_date(value: str) -> str:
    """Build an expression that parses a date, or yields NULL if invalid. A missing month or day defaults to 1."""
    pattern = rf"(?s)^{WHITESPACE_PATTERN}*([0-9]{{4}})(?:-([0-9][0-9]?)(?:-([0-9][0-9]?)(?:[ T].*)?)?)?{WHITESPACE_PATTERN}*$"
    year, month, day = (
        f"try_cast(regexp_extract({value}, '{pattern}', {group}) AS INTEGER)"
        for group in (1, 2, 3)
    )
    date_string = f"printf('%04d-%d-%d', nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1))"
    return f"try_cast({date_string} AS DATE)"


def _clean_column(name: str) -> str:
    if name == "age":
        return f"trunc({_parse_number_in_range(name, 18, 100)})::INTEGER"
    if name == "ssn":
        return "CASE WHEN regexp_full_match(trim(ssn, ' '), '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN trim(ssn, ' ') END"
    if name == "occupation":
        return f"replace({text(name)}, '_', ' ')"
    if name == "type_of_loan":
        return f"""regexp_replace(regexp_replace(regexp_replace({text(name)},
            ',{WHITESPACE_PATTERN}+and{WHITESPACE_PATTERN}+', ', ', 'g'), '{WHITESPACE_PATTERN}+and{WHITESPACE_PATTERN}+', ', ', 'g'), '{WHITESPACE_PATTERN}*,{WHITESPACE_PATTERN}*', ', ', 'g')"""
    if name in CREDIT_UPPER_BOUNDS:
        return _parse_number_in_range(name, 0, CREDIT_UPPER_BOUNDS[name])
    if name in ("loan_id", "customer_id", "name", *CREDIT_TEXT_COLUMNS):
        return text(name)
    if name in ("snapshot_date", "loan_start_date"):
        return parse_date(name)
    return (
        _parse_integer(name)
        if name in ("tenure", "installment_num")
        else _parse_number(name)
    )


def _conform_sql(source: str, *required_columns: str) -> str:
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ("customer_id", "snapshot_date", *required_columns)
    )
    return f"SELECT * FROM (SELECT {build_select_list(SOURCE_COLUMNS[source], _clean_column)} FROM raw_{source}) WHERE {not_null_filter}"


def _deduplicate_sql(source: str, key: str) -> str:
    order_by = ", ".join(f"{name} NULLS LAST" for name in SOURCE_COLUMNS[source])
    return f"SELECT * FROM keyed_{source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def _audit_log_sql(source: str, name: str, predicate: str, rationale: str) -> str:
    return f"""
        SELECT '{source}' AS data_file, {parse_date("snapshot_date")}::VARCHAR AS snapshot_date,
            {text("customer_id")} AS customer_id, NULL::VARCHAR AS loan_id, '{name}' AS column_name,
            {name} AS original_value, coalesce(({_clean_column(name)})::VARCHAR, 'NULL') AS changed_to,
            '{rationale}' AS rationale
        FROM raw_{source} WHERE {name} <> '' AND ({_clean_column(name)}) {predicate}"""


STEPS = {
    "keyed_attributes": _conform_sql("attributes"),
    "keyed_financials": _conform_sql("financials"),
    "keyed_clickstream": _conform_sql("clickstream"),
    "keyed_lms": _conform_sql("lms", "loan_id"),
    "silver_attributes": _deduplicate_sql("attributes", "customer_id, snapshot_date"),
    "silver_financials": _deduplicate_sql("financials", "customer_id, snapshot_date"),
    "silver_clickstream": "SELECT * FROM keyed_clickstream",
    "silver_lms": _deduplicate_sql("lms", "loan_id, installment_num, snapshot_date"),
    "audit_log": union(
        _audit_log_sql(
            source,
            name,
            (
                "IS NULL"
                if name in rules.logged_when_rejected
                else f"IS DISTINCT FROM {name}"
            ),
            reason,
        )
        for source, rules in RULES.items()
        for name, reason in {
            **rules.logged_when_rejected,
            **rules.logged_when_changed,
        }.items()
    ),
    "silver_numbers": union(
        unpivot_sql(
            f"silver_{source}",
            f"'{source}' AS table_name, snapshot_date",
            NUMERIC_COLUMNS[source],
            "column_name",
        )
        for source in SOURCES
    ),
}

SILVER_CLICKSTREAM = build_query(STEPS, "SELECT * FROM silver_clickstream")
SILVER_ATTRIBUTES = build_query(STEPS, "SELECT * FROM silver_attributes")
SILVER_FINANCIALS = build_query(STEPS, "SELECT * FROM silver_financials")
SILVER_LMS = build_query(STEPS, "SELECT * FROM silver_lms")
CLEANING_AUDIT_LOG = build_query(STEPS, "SELECT * FROM audit_log")

SILVER_BUILD = build_query(
    STEPS,
    union(f"""
        SELECT '{source}' AS table_name, (SELECT count(*) FROM raw_{source}) AS rows_in,
            (SELECT count(*) FROM raw_{source}) - (SELECT count(*) FROM keyed_{source}) AS rows_missing_key,
            (SELECT count(*) FROM keyed_{source}) - count(*) AS rows_repeated, count(*) AS rows_out,
            (SELECT count(*) FROM audit_log WHERE data_file = '{source}') AS audit_rows
        FROM silver_{source}""" for source in SOURCES),
)

NULL_BLANK_PROFILE = union(f"""
    SELECT '{source}' AS table_name, day AS snapshot_date, column_name, count(*) AS row_count,
        count(*) FILTER (value IS NULL OR trim(value, ' ') = '') AS null_or_blank_count
    FROM ({unpivot_sql(f"raw_{source}", f"{parse_date('snapshot_date')} AS day", columns, "column_name", "VARCHAR")})
    GROUP BY ALL""" for source, columns in SOURCE_COLUMNS.items())

DUPLICATE_KEY_CHECK = build_query(
    STEPS,
    union(
        f"""
        SELECT '{source}' AS table_name, {entity} AS entity_id, {installment} AS installment_num, snapshot_date,
            count(*) AS row_count, count(DISTINCT whole_row) AS variant_count
        FROM keyed_{source} AS whole_row GROUP BY ALL HAVING count(*) > 1"""
        for source, entity, installment in [
            ("attributes", "customer_id", "NULL::INTEGER"),
            ("financials", "customer_id", "NULL::INTEGER"),
            ("lms", "loan_id", "installment_num"),
        ]
    ),
)

NUMERIC_MOMENTS_PROFILE = build_query(
    STEPS,
    """
    SELECT table_name, snapshot_date, column_name, count(*) AS row_count, count(value) AS value_count,
        avg(value) AS mean, stddev_samp(value) AS stddev
    FROM silver_numbers GROUP BY ALL""",
)

MONTH_CALENDAR_COVERAGE = build_query(
    STEPS,
    union(
        f"""
        SELECT '{source}' AS table_name, day::DATE AS snapshot_date, count(customer_id) AS row_count,
            count(DISTINCT customer_id) AS customer_count, count(customer_id) > 0 AS delivered
        FROM generate_series(DATE '2023-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS calendar(day)
        LEFT JOIN silver_{source} AS delivery ON delivery.snapshot_date = day GROUP BY day"""
        for source in SOURCES
    ),
)
