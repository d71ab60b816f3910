"""Streaming aggregation of clickstream behaviour averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans.silver import CUSTOMER_MONTH_KEY, conform
from riskloom.sources.datamart import Datamart
from riskloom.sources.merging import MergeOnReadTable
from riskloom.sources.schemas import BEHAVIOUR_MEASURES
from riskloom.streaming.arrivals import Progress

_AGGREGATE_COLUMNS = (
    "row_count",
    *[f"{name}_{stat}" for name in BEHAVIOUR_MEASURES for stat in ("sum", "count")],
)


def _sum_by_customer_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CUSTOMER_MONTH_KEY).agg(
        *[F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS]
    )


def get_behaviour_table(mart: Datamart) -> MergeOnReadTable:
    """Return the table of sums and counts per customer and month, used to compute means across batches."""
    return mart.live_table(
        "clickstream_features", _sum_by_customer_month, *CUSTOMER_MONTH_KEY
    )


def aggregate_behaviour(
    clickstream_df: DataFrame, mart: Datamart, progress: Progress
) -> StreamingQuery:
    """Aggregate incoming clickstream rows into the table returned by :func:`get_behaviour_table`."""
    increments_df = conform(clickstream_df, "clickstream").selectExpr(
        *CUSTOMER_MONTH_KEY,
        "1L AS row_count",
        *[f"{name} AS {name}_sum" for name in BEHAVIOUR_MEASURES],
        *[f"bigint({name} IS NOT NULL) AS {name}_count" for name in BEHAVIOUR_MEASURES],
    )
    return progress.for_each_batch(increments_df, get_behaviour_table(mart).merge)


def compute_behaviour_means(mart: Datamart) -> DataFrame:
    """Compute the mean of each measure per customer and month over all ingested rows."""
    means = [
        F.try_divide(f"{name}_sum", f"{name}_count").alias(name)
        for name in BEHAVIOUR_MEASURES
    ]
    return (
        get_behaviour_table(mart)
        .read()
        .select(*CUSTOMER_MONTH_KEY, "row_count", *means)
    )
