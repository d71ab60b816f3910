"""Exact, deterministic stratified splitting by hash order, without a full sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.arrays import literal_array
from riskloom.operators.frames import collect_bounded

BUCKET_BITS = 14


def stratified_split(
    df: DataFrame,
    id_column: str,
    stratum_column: str,
    strata: Sequence[object],
    percents: Mapping[str, int],
) -> Column:
    """Return an expression that assigns each row to a split, dividing each of ``strata`` by ``percents``.

    Each stratum is ordered by the hash of its unique ids. The row at 0-based position r of n is assigned
    to the first split whose cumulative percentage exceeds 100r/n. Only the boundary rows are collected,
    so applying the split is a comparison against literals and needs no shuffle.
    """
    stratum_conditions = [F.col(stratum_column).eqNullSafe(value) for value in strata]
    stratum_index = F.coalesce(
        *[
            F.when(condition, index)
            for index, condition in enumerate(stratum_conditions)
        ]
    )
    sort_key = F.struct(
        F.xxhash64(id_column).alias("hash"), F.col(id_column).cast("string").alias("id")
    )
    keyed_df = df.select(
        stratum_index.alias("stratum"), sort_key.alias("place")
    ).filter(F.isnotnull("stratum"))

    boundaries: list[list[dict]] = [[] for _ in strata]
    for row in _find_split_boundaries(
        keyed_df, list(accumulate(percents.values()))[:-1]
    ):
        boundaries[row.stratum].append(row.place.asDict())
    crossed_boundaries = F.filter(
        literal_array(boundaries, "array<struct<hash bigint, id string>>")[
            stratum_index
        ],
        lambda boundary: boundary <= sort_key,
    )
    return literal_array(percents, "string")[F.array_size(crossed_boundaries)]


def _find_split_boundaries(
    keyed_df: DataFrame, cumulative_percents: Sequence[int]
) -> list[Row]:
    """Collect the first row at or after each cumulative percentage in each stratum.

    Counting rows by the leading bits of their hash identifies the bucket containing each boundary. Only
    those buckets are sorted; hashes are uniform, so each holds about 2 ** -BUCKET_BITS of a stratum.
    """
    bucketed = keyed_df.withColumn(
        "bucket", F.shiftright("place.hash", 64 - BUCKET_BITS)
    )
    cumulative_window = Window.partitionBy("stratum").orderBy("bucket")
    stratum_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_buckets = (
        bucketed.groupBy("stratum", "bucket")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "through": F.sum("rows").over(cumulative_window),
                "size": F.sum("rows").over(stratum_window),
            }
        )
        .select(
            "*",
            F.posexplode(literal_array(cumulative_percents, "int")).alias(
                "boundary", "percent"
            ),
        )
        .withColumn(
            "wanted", F.expr("(size * percent + 99) div 100 - (through - rows) + 1")
        )
        .filter("wanted BETWEEN 1 AND rows")
        .select("stratum", "bucket", "boundary", "wanted")
    )
    # Safe to broadcast and collect: at most one row per stratum and boundary, both listed by the caller.
    boundary_rows = (
        bucketed.join(F.broadcast(boundary_buckets), ["stratum", "bucket"])
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("stratum", "boundary").orderBy("place")
            ),
        )
        .filter("position = wanted")
        .select("stratum", "place")
    )
    return collect_bounded(boundary_rows, "split boundaries")
