"""Delinquency calculations and parsers for credit-file text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cap at 100 years of monthly installments so that dates stay valid when the due amount is extremely small.
MAX_INSTALLMENTS_MISSED = 1200


def installments_missed(overdue_amount: Column, due_amount: Column) -> Column:
    """Return the number of missed installments implied by the overdue amount, rounded up."""
    missed_count = F.ceil(
        F.least(
            F.try_divide(overdue_amount, due_amount), F.lit(MAX_INSTALLMENTS_MISSED)
        )
    )
    return (
        F.when((due_amount > 0) & (overdue_amount > 0), missed_count)
        .otherwise(0)
        .cast("int")
    )


def first_missed_date(snapshot_date: Column, missed_count: Column) -> Column:
    """Return the due date of the oldest unpaid installment, or null if there is none."""
    return F.when(missed_count > 0, F.add_months(snapshot_date, -missed_count))


def days_past_due(snapshot_date: Column, missed_count: Column) -> Column:
    """Return calendar days since the oldest unpaid installment. A single missed February gives fewer than 30."""
    return F.datediff(snapshot_date, F.add_months(snapshot_date, -missed_count))


def parse_history_months(text: Column) -> Column:
    """Parse a duration such as ``7 Years and 2 Months`` into months. A missing component counts as 0."""

    def extract_quantity(unit: str) -> Column:
        digits = F.regexp_extract(text, rf"(?<!\d)(\d++)\s++{unit}", 1)
        return F.concat(F.lit("0"), digits).cast("double")

    return (extract_quantity("Year") * 12 + extract_quantity("Month")).try_cast("int")


def list_length(text: Column) -> Column:
    """Count the items in a list delimited by commas or ``and``. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r",|\s+and\s+")) + 1, F.lit(0))
