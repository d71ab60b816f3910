"""Top-N and deduplication operators.

Spark applies a limit on ``row_number`` within each task before the shuffle, like a partial ``min``
aggregation, so even a skewed key that holds a third of the table shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql_text import identifier


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Null keys are treated as equal."""
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def deduplicate_by_min(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the minimum row per key, comparing non-key columns from left to right with nulls last.

    Unlike ``dropDuplicates``, the result is deterministic regardless of row order or task retries.
    """
    order_by = [
        F.asc_nulls_last(identifier(name)) for name in df.columns if name not in keys
    ]
    return deduplicate_by_order(df, keys, order_by) if order_by else df.distinct()


def nulls_last_struct(columns: Sequence[str]) -> Column:
    """Pack ``columns`` into a struct that sorts nulls last, so its ``min`` matches :func:`deduplicate_by_min`."""
    fields = [
        f"{identifier(name)} IS NULL AS {identifier('no_' + name)}, {identifier(name)}"
        for name in columns
    ]
    return F.expr(f"struct({', '.join(fields)})")
