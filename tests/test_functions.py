"""Unit tests for column expressions. All malformed values and SSNs are synthetic."""

import math
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom.functions import classification, cleaning, credit, display, stability
from riskloom.operators.frames import create_local_frame
from riskloom.plans.silver import cleaned


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against a mapping of input values to expected results."""

    def assert_expression(expression, types, cases, names=("a", "b")):
        inputs = [
            dict(zip(names, case if isinstance(case, tuple) else (case,)))
            for case in cases
        ]
        df = create_local_frame(
            spark,
            inputs,
            ", ".join(f"{name} {dtype}" for name, dtype in zip(names, types.split())),
        )
        assert (
            dict(zip(cases, [row[0] for row in df.select(expression).collect()]))
            == cases
        )

    return assert_expression


def test_clean_text_trims_spaces_and_nulls_placeholders(check):
    null_cases = dict.fromkeys(
        ["", "  ", "____", " _ ", "!@9#%8", "nan", " None ", "null", None]
    )
    valid_cases = {
        "  Good ": "Good",
        "NaN": "NaN",
        "_ _": "_ _",
        "\tx": "\tx",
        "Media_Manager": "Media_Manager",
    }
    check(cleaning.clean_text("a"), "string", null_cases | valid_cases)
    check(
        cleaning.clean_display_text("a"),
        "string",
        {"_Bee_keeper": " Bee keeper", "__": None},
    )


def test_clean_number_handles_padding_and_separators(check):
    valid_cases = {
        "1,234_": 1234.0,
        " 5 ": 5.0,
        "__-333.5__": -333.5,
        "1.2e+04": 12000.0,
        "+.5": 0.5,
        "\t7\n": 7.0,
    }
    invalid_inputs = [
        "_",
        "abc",
        "NaN",
        "Infinity",
        "1e999",
        "12..5",
        "7 000",
        "1d",
        "0x1p3",
        "8\x01",
        "٣",
        None,
    ]
    check(
        cleaning.clean_number("a"),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_clean_number_fast_path_matches_regex_on_random_strings(check):
    def parse_with_regex(text):
        stripped = re.sub("[_,]", "", text).strip(" \t\n")
        match = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
        )
        return float(stripped) if match and math.isfinite(float(stripped)) else None

    rng = random.Random(1)
    texts = {
        "".join(rng.choices("0001199.-+eE_, \t\x01xXpdf/", k=rng.randint(1, 6)))
        for _ in range(30_000)
    }
    check(
        cleaning.clean_number("a"),
        "string",
        {text: parse_with_regex(text) for text in texts},
    )


@pytest.mark.parametrize(
    ("column", "cases"),
    [
        (
            "tenure",
            {
                "6.9": 6,
                "-0.9": 0,
                "2147483647.5": 2147483647,
                "2147483648": None,
                "x": None,
            },
        ),
        (
            "age",
            {
                "17.9": None,
                "18": 18,
                "41.7_": 41,
                "100": 100,
                "100.5": None,
                "NaN": None,
            },
        ),
        (
            "num_bank_accounts",
            {"-1": None, "0": 0.0, "50": 50.0, "51": None, None: None},
        ),
    ],
)
def test_integer_casts_and_range_validation(check, column, cases):
    check(cleaned(column), "string", cases, names=[column])


def test_clean_date_parses_supported_formats(check):
    first_of_may = dict.fromkeys(
        ["2023-05-01", "2023-5-1", "2023-05", " 2023-05-01T09:30"], date(2023, 5, 1)
    )
    invalid_cases = dict.fromkeys(
        [
            "01/11/2023",
            "2024-02-30",
            "2023-05 1",
            "+2023-05-01",
            "12023-05-01",
            "0000",
            "",
            None,
        ]
    )
    check(
        cleaning.clean_date("a"),
        "string",
        first_of_may | {"2023": date(2023, 1, 1)} | invalid_cases,
    )


def test_ssn_validation_and_list_parsing(check):
    check(
        cleaning.clean_ssn("a"),
        "string",
        {" 000-12-3456": "000-12-3456", "000-12-345": None, "000-12-3456\n": None},
    )
    list_cases = {
        "A, B, and C": "A, B, C",
        "A and B": "A, B",
        "A ,B": "A, B",
        "A And B": "A And B",
        "_": None,
    }
    check(cleaning.clean_list("a"), "string", list_cases)
    check(
        credit.list_length(F.col("a")),
        "string",
        {None: 0, "A": 1, "A, B, A": 3, "A, ": 2, "A and B": 2},
    )


def test_parse_history_months(check):
    cases = {
        "22 Years and 3 Months": 267,
        "1 Year": 12,
        "7 Months": 7,
        "NA": 0,
        "999999999 Years": None,
        None: None,
    }
    check(credit.parse_history_months(F.col("a")), "string", cases)


def test_installments_missed(check):
    cases = {
        (150.0, 100.0): 2,
        (100.0, 100.0): 1,
        (0.0, 100.0): 0,
        (50.0, 0.0): 0,
        (50.0, None): 0,
    }
    cases[1e300, 1e-9] = credit.MAX_INSTALLMENTS_MISSED
    check(credit.installments_missed(F.col("a"), F.col("b")), "double double", cases)


def test_days_past_due_accounts_for_month_length(check):
    cases = {
        (date(2023, 3, 1), 1): 28,
        (date(2024, 3, 1), 1): 29,
        (date(2023, 7, 1), 1): 30,
        (date(2023, 3, 31), 1): 31,
        (date(2023, 3, 31), 0): 0,
    }
    check(credit.days_past_due(F.col("a"), F.col("b")), "date int", cases)


def test_drift_status_at_threshold_boundaries(check):
    cases = {
        0.0999: "stable",
        0.10: "watch",
        0.25: "watch",
        0.2501: "significant_drift",
        None: "significant_drift",
    }
    check(stability.drift_status(F.col("a")), "double", cases)
    worst_status_cases = {
        ("stable", "watch"): "watch",
        ("significant_drift", "watch"): "significant_drift",
        ("labels_pending", None): "stable",
    }
    check(
        stability.worst_status(F.col("a"), F.col("b")),
        "string string",
        worst_status_cases,
    )


def test_performance_status_against_baseline(check):
    cases = {
        (0.80, 0.60): "stable",
        (0.74, 0.60): "watch",
        (0.80, 0.54): "watch",
        (0.69, 0.60): "significant_drift",
        (0.80, 0.49): "significant_drift",
    }
    check(
        stability.performance_status(F.col("a"), F.col("b"), F.lit(0.8), F.lit(0.6)),
        "double double",
        cases,
    )


def test_stability_index(check):
    index = stability.stability_index(
        F.array("a", "b"), F.col("a") + F.col("b"), F.lit([0.5, 0.5])
    )
    check(F.round(index, 4), "int int", {(5, 5): 0.0, (9, 1): 0.8789, (10, 0): 6.9077})


def test_governance_score_subtracts_both_penalties(spark):
    df = spark.sql(
        "SELECT 0.644D pr_auc, 0.7D recall, 4 simplicity_tier, 60 feature_count"
    )
    result = df.withColumns(classification.governance_metrics()).first()
    assert (result.governance_score, result.p0_pass) == (pytest.approx(0.626), True)


def test_report_rounding_and_period_labels(check):
    rounding_cases = {
        1 / 160: 0.0062,
        3 / 160: 0.0188,
        math.nan: None,
        -math.inf: None,
        None: None,
    }
    check(display.round_for_report(F.col("a")), "double", rounding_cases)
    period_cases = {
        (date(2023, 1, 1), date(2023, 1, 9)): "Jan 2023",
        (date(2023, 1, 1), date(2023, 12, 1)): "Jan 2023-Dec 2023",
    }
    check(display.period_label(F.col("a"), F.col("b")), "date date", period_cases)
