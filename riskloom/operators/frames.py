"""DataFrame helpers for reshaping and for size-checked collects and broadcasts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from riskloom.errors import InvalidDataError
from riskloom.functions.arrays import literal_array, double_array

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_CELLS = 2_000_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small result, such as model parameters, raising ``InvalidDataError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InvalidDataError(
            f"Expected at most {limit} {description}, but there are more."
        )
    return rows


def broadcast_if_small(df: DataFrame, cells: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise return it unchanged.

    Triggers a count unless ``cells`` is given. Callers must pass ``cells`` when columns contain arrays.
    """
    if cells is None:
        cells = df.count() * len(df.columns)
    return F.broadcast(df) if cells <= MAX_BROADCAST_CELLS else df


def create_local_frame(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of records, filling missing fields with null.

    Converting through Arrow produces a local relation of known size that needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [record.get(name) for record in records] for name in struct_type.names
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_named(dfs_by_name: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(name_col), "*") for name, df in dfs_by_name.items()
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def melt(
    df: DataFrame, id_cols: Sequence[str], cells: Sequence[str] | Column
) -> DataFrame:
    """Unpivot numeric columns or an array into rows of ``id_cols``, ``slot`` (zero-based position) and ``value``.

    Aggregating by slot in long format is about three times as fast as a wide aggregation over the columns,
    and the extra rows are always partially aggregated before the shuffle.
    """
    arrays_df = df.select(
        *id_cols,
        (cells if isinstance(cells, Column) else double_array(cells)).alias("_cells"),
    )
    # A plain explode would make Catalyst add a filter on the array's size, which recomputes the array.
    return arrays_df.select(
        *id_cols, F.posexplode_outer("_cells").alias("slot", "value")
    ).filter(F.isnotnull("slot"))


def slot_name(names: Sequence[str]) -> Column:
    """Map the ``slot`` index produced by :func:`melt` to its name."""
    return literal_array(names, "string")[F.col("slot")]
