"""Formatting helpers for report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.stability import SIGNIFICANT, STABLE, WATCH


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def round_for_report(value: Column) -> Column:
    """Round half to even at four decimal places. Non-finite values become null."""
    return F.bround(finite_or_null(value), 4)


def month_label(date_col: Column) -> Column:
    """Format a date as a month label, e.g. ``Jan 2024``."""
    return F.date_format(date_col, "MMM yyyy")


def period_label(start: Column, end: Column) -> Column:
    """A period, as in ``Jan 2023-Dec 2023``; a single month is written once."""
    return F.array_join(
        F.array_distinct(F.array(month_label(start), month_label(end))), "-"
    )


def status_tone(status: Column) -> Column:
    """Map a drift status or ``pass``/``fail`` result to a highlight style, defaulting to ``neutral``."""
    return (
        F.when(status.isin(STABLE, "pass"), STABLE)
        .when(status == WATCH, WATCH)
        .when(status.isin(SIGNIFICANT, "fail"), "alert")
        .otherwise("neutral")
    )


def display_name(raw_name: Column) -> Column:
    """Convert a snake_case name to title case, e.g. ``Random Forest``."""
    words = F.trim(F.translate(raw_name, "_", " "))
    return F.when(words != "", F.initcap(words)).otherwise("Unnamed")
