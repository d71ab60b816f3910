"""Text column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract the words of a text in order. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract lowercased alphanumeric terms, so that matching ignores case and punctuation."""
    return words(F.lower(text), r"[\p{L}\p{M}\p{N}]+")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A lambda would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is stable across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def is_held_out(num_folds: int, fold: int = 2) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to the evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
