"""Running totals and exact quantiles over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arrays import search_sorted
from riskloom.operators.frames import broadcast_if_small
from riskloom.sources.scratch import materialize

SLICES_PER_PARTITION = 8


def _with_slice_ids(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Split each group into ranges numbered by ``_slice``. Boundaries are sampled by hash to avoid a full sort."""
    df = materialize(df)
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = df.filter(
        F.xxhash64(*keys, order_col) % (df.count() // num_slices + 1) == 0
    )
    cuts_df = sample_df.groupBy(F.struct(*keys).alias("_group")).agg(
        F.sort_array(F.collect_list(order_col)).alias("_cuts")
    )
    joined_df = df.join(
        broadcast_if_small(cuts_df, num_slices * (len(keys) + 1)),
        F.struct(*keys) == F.col("_group"),
        "left",
    )
    return joined_df.withColumn(
        "_slice", search_sorted(F.col("_cuts"), F.col(order_col))
    ).drop("_group", "_cuts")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` sums for each of ``sum_cols``, ordered by ``order_col``.

    ``order_col`` must be unique within a group, so aggregate ties first. A window partitioned only by ``keys``
    would put a whole group in one task. Instead, rows are shuffled once by group and slice, and each
    slice starts with an offset row containing the sums of the preceding slices.
    """
    sliced_df = _with_slice_ids(df, keys, order_col)
    sort_order = F.desc if descending else F.asc

    slice_window = Window.partitionBy(*keys).orderBy(sort_order("_slice"))
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
        .select(
            *keys,
            "_slice",
            F.lit(True).alias("_carried"),
            *[
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in sum_cols
            ],
            *[F.sum(name).over(preceding_window).alias(name) for name in sum_cols],
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(F.asc_nulls_last("_carried"), sort_order(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    group_totals = {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(F.isnull("_carried"))
        .drop("_slice", "_carried")
    )


def compute_order_statistics(
    values: DataFrame, keys: Sequence[str], get_positions: Callable[[Column], Column]
) -> DataFrame:
    """Return the values at exact sorted positions in each group, ignoring nulls in the ``value`` column.

    ``get_positions`` maps a group's size to an array of 1-based positions. The result has ``keys``,
    ``value_count``, ``distinct_count`` and ``value_at``, a map from position to value.
    """
    counts_df = (
        values.filter(F.isnotnull("value"))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("rows"))
    )
    ranked_df = with_running_totals(
        counts_df.withColumn("distinct", F.lit(1)), keys, "value", ["rows", "distinct"]
    )
    position = F.col("position")
    return (
        ranked_df.withColumn("position", F.explode(get_positions(F.col("total_rows"))))
        .filter(
            (position > F.col("running_rows") - F.col("rows"))
            & (position <= F.col("running_rows"))
        )
        .groupBy(*keys)
        .agg(
            F.max("total_rows").alias("value_count"),
            F.max("total_distinct").alias("distinct_count"),
            F.map_from_entries(
                F.array_distinct(F.collect_list(F.struct("position", "value")))
            ).alias("value_at"),
        )
    )


def exact_percentiles(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute ``value_count`` and exact ``percentiles`` per group using the nearest-rank method."""

    def get_positions(size: Column) -> Column:
        return F.array(
            *[
                F.call_function("div", size * percent + 99, F.lit(100))
                for percent in percents
            ]
        )

    percentiles = F.transform(
        get_positions(F.col("value_count")),
        lambda position: F.col("value_at")[position],
    )
    return compute_order_statistics(values, keys, get_positions).select(
        *keys, "value_count", percentiles.alias("percentiles")
    )


def approximate_percentiles(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Approximate :func:`exact_percentiles` using mergeable sketches with a rank error of at most 0.1%."""
    sketch = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy=1000
    )
    return (
        values.filter(F.isnotnull("value"))
        .groupBy(*keys)
        .agg(F.count("*").alias("value_count"), sketch.alias("percentiles"))
    )
