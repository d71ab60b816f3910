"""Data-quality reports across the sources. Sources are passed as a mapping from source name to DataFrame."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.operators import profile
from riskloom.operators.calendar import month_starts
from riskloom.operators.frames import (
    create_local_frame,
    get_numeric_columns,
    union_named,
)
from riskloom.plans import silver
from riskloom.plans.features import get_numeric_features
from riskloom.session import run_concurrently


def _get_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def count_blank_cells(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count null or blank cells per source, snapshot and column. Unparseable dates are grouped under null."""
    reports = {
        source: profile.blank_counts(
            df.withColumn("_date", silver.cleaned("snapshot_date")), "_date", df.columns
        )
        for source, df in bronze.items()
    }
    return union_named(reports, "table_name").withColumnRenamed(
        "_date", "snapshot_date"
    )


def find_duplicate_keys(
    bronze: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Find duplicate business keys. A ``variant_count`` above 1 means the duplicates have conflicting values.

    With ``strict``, raise on the first source that contains a duplicate key instead.
    """
    reports = {}
    for source, df in bronze.items():
        key_columns = silver.RULES[source].key
        if not key_columns:
            continue
        conformed = silver.conform(df, source)
        if strict:
            profile.check_unique(conformed, source, key_columns)
        installment = (
            F.col("installment_num")
            if "installment_num" in key_columns
            else F.lit(None).cast("int")
        )
        reports[source] = profile.repeated_keys(conformed, key_columns).select(
            F.col(key_columns[0]).alias("entity_id"),
            installment.alias("installment_num"),
            "snapshot_date",
            "row_count",
            "variant_count",
        )
    return union_named(reports, "table_name")


def profile_numeric_moments(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the mean and dispersion of each numeric Silver column per snapshot."""
    reports = {
        name: profile.moments(df, "snapshot_date", get_numeric_columns(df))
        for name, df in tables.items()
    }
    return union_named(reports, "table_name")


def profile_numeric_outliers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute quartiles, outlier bounds and outlier counts per snapshot for each non-empty numeric Silver column."""
    tasks = [
        partial(
            profile.distribution_profile, df, "snapshot_date", get_numeric_columns(df)
        )
        for df in tables.values()
    ]
    reports = dict(zip(tables, run_concurrently(_get_session(tables), tasks)))
    return (
        union_named(reports, "table_name")
        .filter(F.col("value_count") > 0)
        .drop("row_count", "mean", "stddev")
    )


def compute_calendar_coverage(
    conformed: Mapping[str, DataFrame],
    date_range: tuple[date, date] = policy.DELIVERY_CALENDAR,
) -> DataFrame:
    """Count Silver rows and customers per source and calendar month, including months with no data."""
    calendar_rows = [
        {"table_name": name, "snapshot_date": month}
        for name in conformed
        for month in month_starts(*date_range)
    ]
    calendar = create_local_frame(
        _get_session(conformed), calendar_rows, "table_name string, snapshot_date date"
    )

    def count_by_snapshot(source: str, df: DataFrame) -> DataFrame:
        # customer_id is the first tie-breaker in deduplication, so the other non-key columns can be pruned.
        projected = df.select(
            *dict.fromkeys(silver.RULES[source].key + silver.CUSTOMER_MONTH_KEY)
        )
        return (
            silver.deduplicate(projected, source)
            .groupBy("snapshot_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("customer_id").alias("customer_count"),
            )
        )

    counts = union_named(
        {source: count_by_snapshot(source, df) for source, df in conformed.items()},
        "table_name",
    )
    return (
        calendar.join(counts, ["table_name", "snapshot_date"], "left")
        .fillna(0, ["row_count", "customer_count"])
        .withColumn("delivered", F.col("row_count") > 0)
    )


def compute_source_coverage(
    applications: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count applications per month and source whose customer appears on that date, only on other dates, or never.

    Applications and sources are unioned and aggregated to one row per customer and month, which avoids
    skew from customers with many rows.
    """
    source_keys = union_named(
        {name: df.select(*silver.CUSTOMER_MONTH_KEY) for name, df in tables.items()},
        "source",
    )
    customer_window = Window.partitionBy("customer_id")
    match_flags = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.col(name).alias("matched"),
            F.col(f"any_{name}").alias("known"),
        )
        for name in tables
    ]

    def count_applications_where(condition: str) -> Column:
        return F.expr(f"sum(if({condition}, applications, 0))")

    return (
        source_keys.unionByName(
            applications.select(*silver.CUSTOMER_MONTH_KEY), allowMissingColumns=True
        )
        .groupBy(*silver.CUSTOMER_MONTH_KEY)
        .agg(
            F.count_if(F.isnull("source")).alias("applications"),
            *[
                F.bool_or(F.col("source").eqNullSafe(name)).alias(name)
                for name in tables
            ],
        )
        .withColumns(
            {f"any_{name}": F.bool_or(name).over(customer_window) for name in tables}
        )
        .filter(F.col("applications") > 0)
        .select("snapshot_date", "applications", F.inline(F.array(*match_flags)))
        .groupBy("snapshot_date", "table_name")
        .agg(
            F.sum("applications").alias("application_count"),
            count_applications_where("matched").alias("matched_count"),
            count_applications_where("known AND NOT matched").alias("other_date_count"),
            count_applications_where("NOT known").alias("unknown_customer_count"),
        )
        .withColumn("coverage", F.col("matched_count") / F.col("application_count"))
    )


def profile_features(features: DataFrame) -> DataFrame:
    """Profile nulls, moments, quartiles and outliers per split and feature. Warn on duplicate loan IDs."""
    profile.check_unique(features, "feature_store", ["loan_id"], strict=False)
    return profile.distribution_profile(
        features, "data_split", get_numeric_features(features)
    ).select(
        "data_split",
        F.col("column_name").alias("feature_name"),
        F.col("row_count").alias("loan_count"),
        (F.col("row_count") - F.col("value_count")).alias("null_count"),
        *("mean", "stddev", "q1", "median", "q3", "outlier_count"),
    )
