"""Quantile binning and histograms.

A baseline is an ascending array of ``cuts``. A value equal to a cut falls in the lower bin and the outer
bins are unbounded, so n cuts define n + 1 bins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.operators.frames import broadcast_if_small
from riskloom.operators.ordered import compute_order_statistics
from riskloom.sources.scratch import materialize

# Cut point for columns with at most two distinct values, such as 0/1 indicators.
INDICATOR_CUT = 0.5


def compute_quantile_cuts(
    df: DataFrame, keys: Sequence[str], num_bins: int = policy.BASELINE_BINS
) -> DataFrame:
    """Compute ``cuts`` per group: the distinct, exact, interpolated inner quantiles, falling back to the median."""

    def lower_rank(size: Column, step: int, steps: int) -> Column:
        return F.call_function("div", (size - 1) * step, F.lit(steps)) + 1

    def interpolation_ranks(size: Column) -> Column:
        lower_ranks = [
            lower_rank(size, step, num_bins) for step in range(num_bins + 1)
        ] + [lower_rank(size, 1, 2)]
        return F.array(*lower_ranks, *[rank + 1 for rank in lower_ranks])

    def quantile(step: Column | int, steps: int) -> Column:
        size = F.col("value_count")
        value_at = F.col("value_at")
        low = value_at[lower_rank(size, step, steps)]
        high = value_at[lower_rank(size, step, steps) + 1]
        fraction = ((size - 1) * step % steps) / steps
        return F.when((fraction == 0) | (low == high), low).otherwise(
            low + (high - low) * fraction
        )

    edges = F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.lit(num_bins)), lambda step: quantile(step, num_bins)
        )
    )
    cuts = (
        F.when(F.col("distinct_count") <= 2, F.lit([INDICATOR_CUT]))
        .when(F.size(edges) >= 3, F.slice(edges, 2, F.size(edges) - 2))
        .otherwise(F.array(quantile(1, 2)))
    )
    return compute_order_statistics(df, keys, interpolation_ranks).select(
        *keys, cuts.alias("cuts")
    )


def compute_histogram(
    df: DataFrame,
    baselines_df: DataFrame,
    join_keys: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Bin the ``value`` column per ``group_keys`` group, using the baseline matched on ``join_keys``.

    Returns the baseline columns plus ``group_keys``, ``value_count``, ``mean``, population ``stddev`` and
    ``bin_counts``, an array that includes empty bins. Nulls count only towards ``row_count``. All statistics
    come from a single aggregation, so each task shuffles one row per group regardless of input size.
    """
    num_baselines, max_cuts = baselines_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("cuts")), F.lit(0))
    ).first()
    baselines_df = broadcast_if_small(
        baselines_df, num_baselines * (2 * max_cuts + len(baselines_df.columns))
    )
    # There is no upper edge after a baseline's last cut, so the cumulative count includes all non-null values.
    cumulative_counts = [
        f"count_if(coalesce(value <= get(cuts, {index}), value IS NOT NULL))"
        for index in range(max_cuts + 1)
    ]
    counts_df = (
        df.join(baselines_df, list(join_keys))
        .groupBy(*join_keys, *group_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
            F.expr(f"array(0L, {', '.join(cumulative_counts)})").alias("_through"),
        )
    )
    bin_counts = F.expr(
        "transform(sequence(0, size(cuts)), bin -> _through[bin + 1] - _through[bin])"
    )
    return (
        counts_df.join(baselines_df, list(join_keys))
        .withColumn("bin_counts", bin_counts)
        .drop("_through")
    )


def fit_baselines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's histogram using its own cuts from :func:`compute_quantile_cuts`. Scans ``df`` twice."""
    return compute_histogram(df, materialize(compute_quantile_cuts(df, keys)), keys)


def explode_bins(histograms_df: DataFrame) -> DataFrame:
    """Return one row per bin, adding ``bin_number``, ``lower_edge``, ``upper_edge``, ``bin_count`` and ``share``."""
    index = F.col("bin_number")
    return histograms_df.select(
        "*", F.posexplode("bin_counts").alias("bin_number", "bin_count")
    ).withColumns(
        {
            "lower_edge": F.get("cuts", index - 1),
            "upper_edge": F.get("cuts", index),
            "share": F.try_divide("bin_count", "value_count"),
            "bin_number": index + 1,
        }
    )
