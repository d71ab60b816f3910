"""Build a copy of the sample tables with edge-case rows for every rule.

All added values, including names and identity numbers, are synthetic and deliberately corrupted.
"""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NUMBERS = [
    *(
        "1d",
        "2F",
        "0x1p3",
        "0X1P3",
        "1e400",
        "-1e400",
        "1e-400",
        "+7",
        "-0",
        ".5",
        "5.",
        ".",
        "1e",
        "1e+2",
        "--1",
    ),
    *(
        "\t8\n",
        "\x018",
        "8\x01",
        " 8",
        "٣",
        "１２",
        "1_0",
        "_ 4 _",
        ",",
        "1,2,3",
        "inf",
        "-Infinity",
        "+NaN",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "100.5",
        "17.99",
        "6.9",
        "-0.9",
        "1e-9",
        "9e15",
        "",
        None,
    ),
]
EDGE_CASE_DATES = [
    *(
        "2023",
        "2023-7",
        "2023-07-1T",
        "2023-07-01 x\ny",
        "\t2023-07-01\n",
        "2023-07-01\tx",
        "2023-07 1",
        "2023-07T",
    ),
    *(
        "2023-02-29",
        "2024-02-29",
        "2023-08-31",
        "2023-13-01",
        "2023-00-01",
        "2023-007-01",
        "+2023-07-01",
    ),
    *(
        "12023-07-01",
        "0000-01-01",
        "\x012023-07-01",
        "2023-07-01x",
        "!@9#%8",
        "a=b/c",
        "null",
        " ",
        "",
        None,
    ),
    *("2023-07-01 " + "x" * 300, "2023\x00", "二月", "2023._COPYING_"),
]
EDGE_CASE_TEXTS = [
    *(
        " _ ",
        "___",
        "NaN",
        "NULL",
        " None ",
        "\tnan",
        "a and b",
        "A,and B",
        ",,",
        "A, and and B",
        "A and\tB ,C,",
    ),
    *(
        "Unknown",
        "Other",
        "😀",
        "￿",
        'say "hi"',
        "back\\",
        "one\r\ntwo",
        "#note",
        " 123-45-6789 ",
        "123-45-6789\n",
    ),
    *(
        "3 Months 99999999999 Years",
        "007 Year",
        "2\tYears and 1Month",
        "x1 2 Months 3 Months",
        "",
        None,
    ),
]
DATE_COLUMNS = {"snapshot_date", "loan_start_date"}
TEXT_COLUMNS = {
    *(
        "loan_id",
        "customer_id",
        "name",
        "ssn",
        "occupation",
        "type_of_loan",
        "credit_mix",
        "credit_history_age",
    ),
    *("payment_of_min_amount", "payment_behaviour"),
}
# Categories that normalize to duplicate or empty column names.
COLLIDING_CATEGORIES = ["Good!", "GOOD", "Good 2", "良い", "std", "y" * 90, "y" * 91]
EDGE_CASE_PROBABILITIES = [
    None,
    float("nan"),
    float("inf"),
    -0.1,
    1.1,
    0.0,
    1.0,
    0.29,
    0.57,
    0.58,
    0.35,
    0.46,
]


def _make_corrupted_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    """Build a duplicate-key row and a unique-key row per column and edge-case value, plus one all-null row."""
    extra_rows = []
    for column in rows[0]:
        values = (
            EDGE_CASE_TEXTS
            if column in TEXT_COLUMNS
            else EDGE_CASE_DATES if column in DATE_COLUMNS else EDGE_CASE_NUMBERS
        )
        for index, value in enumerate(values):
            unique_ids = {
                name: f"{column}-{index}"
                for name in ("loan_id", "customer_id")
                if name in rows[0]
            }
            extra_rows += [
                rng.choice(rows) | {column: value},
                rng.choice(rows) | unique_ids | {column: value},
            ]
    return extra_rows + [dict.fromkeys(rows[0])]


def _make_loans_with_long_ids(template: dict) -> list[dict]:
    """Build loans with IDs of every length from 3 to 80 bytes and an observation window that includes February."""
    rows = []
    for length in range(1, 79):
        loan = template | {
            "loan_id": "é" + "x" * length,
            "customer_id": f"long-{length}",
            "due_amt": "100",
        }
        loan["loan_start_date"] = None if length % 9 == 0 else "2023-09-01"
        overdue_amount = ["0", "100", "100.01", "1e12", None][length % 5]
        rows += [
            loan | {"installment_num": "0", "snapshot_date": "2023-09-01"},
            loan
            | {
                "installment_num": "6",
                "snapshot_date": "2024-03-01",
                "overdue_amt": overdue_amount,
            },
        ]
    return rows


def _make_extra_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    if table_name.startswith(("model_", "champion_")):
        return []
    if table_name == "holdout_scores":
        extra_rows = [
            rng.choice(rows) | {"default_probability": value}
            for value in EDGE_CASE_PROBABILITIES * 20
        ]
        return extra_rows + [rng.choice(rows) | {"dataset": "Validation"}]
    if table_name == "score_log":
        later_timestamp = {
            "prediction_created_at_utc": datetime(2030, 1, 1, tzinfo=UTC)
        }
        extra_rows = [
            rng.choice(rows) | later_timestamp | {"default_probability": value}
            for value in EDGE_CASE_PROBABILITIES * 5
        ]
        overrides = {
            "snapshot_date": date(2025, 5, 17),
            "data_split": "PREDICTION",
            "default_probability": 0.5,
        }
        return extra_rows + [
            rng.choice(rows) | later_timestamp | overrides,
            rng.choice(rows) | {"model_version": "unsaved"},
        ]
    extra_rows = _make_corrupted_rows(rows, rng)
    if table_name == "raw_lms":
        extra_rows += _make_loans_with_long_ids(rows[0])
    if table_name == "raw_financials":
        template = rows[0] | {"snapshot_date": "2023-09-01"}
        extra_rows += [
            template
            | {
                "customer_id": f"long-{n}",
                "credit_mix": COLLIDING_CATEGORIES[n % len(COLLIDING_CATEGORIES)],
            }
            for n in range(79)
        ]
    return extra_rows


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for pattern in ("raw_*", "*score_log*", "holdout_scores*", "model_*"):
        for path in sorted(Path(source_dir).glob(pattern)):
            table = pq.read_table(path)
            rows = table.to_pylist()
            rows += _make_extra_rows(path.stem, rows, rng)
            pq.write_table(
                pa.Table.from_pylist(rows, table.schema), target_dir / path.name
            )
