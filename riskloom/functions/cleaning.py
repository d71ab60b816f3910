"""Cleaning rules that parse raw strings into typed values. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.sql_text import identifier

# Sentinel strings that the source systems use for missing values.
NULL_PLACEHOLDERS = ("!@9#%8", "nan", "None", "null")
UNKNOWN = "Unknown"

DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
DATE_PATTERN = r"\A\s*+(?!0000)\d{4}(?:(?:-\d\d?){0,2}\s*+\z|-\d\d?-\d\d?[ T])"
SSN_PATTERN = r"\A\d{3}-\d{2}-\d{4}\z"
# List delimiter patterns, in replacement order.
LIST_SEPARATORS = (r",\s+and\s+", r"\s+and\s+", r"\s*,\s*")


def _cast_string_sql(name: str) -> str:
    return f"string({identifier(name)})"


def is_blank(name: str) -> Column:
    """Return whether the value is null, empty or only spaces."""
    return F.expr(f"coalesce(trim({_cast_string_sql(name)}), '') = ''")


def clean_text(name: str) -> Column:
    """Trim surrounding spaces. Return null if the result is empty, only underscores or a null placeholder."""
    trimmed = f"trim({_cast_string_sql(name)})"
    return F.expr(
        f"if(replace({trimmed}, '_') = '' OR {trimmed} IN {NULL_PLACEHOLDERS}, NULL, {trimmed})"
    )


def clean_display_text(name: str) -> Column:
    """Clean the text and replace underscores with spaces."""
    return F.translate(clean_text(name), "_", " ")


def text_or_unknown(name: str) -> Column:
    """Clean the text and fill missing values with the ``UNKNOWN`` category."""
    return F.coalesce(clean_text(name), F.lit(UNKNOWN))


def clean_ssn(name: str) -> Column:
    """Return the SSN if it is well formed, otherwise null."""
    return F.regexp_substr(clean_text(name), F.lit(SSN_PATTERN))


def clean_list(name: str) -> Column:
    """Normalize list delimiters, e.g. ``A, B, and C`` becomes ``A, B, C``."""
    normalized = clean_text(name)
    for separator in LIST_SEPARATORS:
        normalized = F.regexp_replace(normalized, separator, ", ")
    return normalized


def _parse_decimal_sql(name: str) -> str:
    """Build SQL that parses a decimal string as a double, yielding NaN for invalid input."""
    raw = _cast_string_sql(name)
    stripped = f"replace(replace({raw}, '_'), ',')"
    # Spark's cast also accepts "1d", "0x1p3" and "NaN". These cheap checks rule those out for nearly
    # every value, so the much slower regex only runs on dirty data.
    fast_path_check = (
        f"{raw} >= '-' AND {raw} < ':' AND ascii(substring({raw}, -1)) IN {tuple(b'0123456789')}"
        f" AND NOT contains({raw}, 'x') AND NOT contains({raw}, 'X')"
    )
    validated = f"if(({fast_path_check}) OR {stripped} RLIKE r'{DECIMAL_PATTERN}', {stripped}, NULL)"
    return f"coalesce(try_cast({validated} AS DOUBLE), double('NaN'))"


def clean_number(name: str) -> Column:
    """Parse a finite decimal number after stripping underscores and thousands separators."""
    value = _parse_decimal_sql(name)
    # 0 * value is NaN on overflow and 0 otherwise. Repeating the parse expression also makes subexpression
    # elimination compile it as a separate method, keeping code for wide tables within the JIT size limit.
    return F.expr(f"nanvl({value} - 0 * {value}, NULL)")


def clean_integer(name: str) -> Column:
    """Parse a number and truncate it to an integer. Return null on 32-bit overflow."""
    return F.expr(f"try_cast(nanvl({_parse_decimal_sql(name)}, NULL) AS INT)")


def clean_number_between(name: str, low: float, high: float) -> Column:
    """Parse a number. Return null if it is outside the inclusive range ``[low, high]``."""
    value = F.expr(_parse_decimal_sql(name))
    return F.when(value.between(low, high), value + 0)


def clean_date(name: str) -> Column:
    """Parse a year-month-day date. A missing month or day defaults to 1, and any time component is ignored."""
    raw = _cast_string_sql(name)
    return F.expr(f"try_cast(if({raw} RLIKE r'{DATE_PATTERN}', {raw}, NULL) AS DATE)")
