"""Streaming ingestion, labelling and scoring jobs for the loan ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.errors import InvalidDataError
from riskloom.models.saved import SavedModel
from riskloom.operators.calendar import on_dates, snapshot_dates
from riskloom.operators.joins import build_key_filter
from riskloom.operators.ranking import deduplicate_by_order
from riskloom.plans import features, loans, silver
from riskloom.sources.datamart import Datamart
from riskloom.sources.merging import MergeOnReadTable
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import LandingTable
from riskloom.streaming.arrivals import Progress

DECISION_COLUMNS = (
    "model_version",
    "default_probability",
    "decision_threshold",
    "predicted_label",
)


def append_to_bronze(
    df: DataFrame, table: LandingTable, progress: Progress
) -> StreamingQuery:
    """Append raw incoming rows to a Bronze table, processing each file exactly once."""
    if table.exists() and not table.is_streamed():
        raise InvalidDataError(
            f"The table {table.path} was built in a batch, and a stream would hide its rows."
        )
    bronze_df = table.stored_form(df)
    query = (
        progress.writer(bronze_df)
        .partitionBy(*table.partition_by)
        .format("parquet")
        .start(table.path)
    )
    table.declare(bronze_df.schema)
    return query


def upsert_silver(
    df: DataFrame, source: str, mart: Datamart, progress: Progress
) -> StreamingQuery:
    """Clean incoming rows from a keyed source and upsert them into its Silver table."""
    if not silver.RULES[source].key:
        raise InvalidDataError(f"The {source} source has no key to merge by.")
    return progress.for_each_batch(
        silver.conform(df, source), mart.silver[source].merge
    )


def get_label_table(mart: Datamart) -> MergeOnReadTable:
    """Return the table with one row per loan, holding its deduplicated application, outcome and label.

    The application and the outcome may arrive in either order.
    """
    return mart.live_table("label_maturity", loans.first_milestones, "loan_id")


def upsert_labels(
    ledger: DataFrame, mart: Datamart, progress: Progress
) -> StreamingQuery:
    """Upsert incoming applications and outcomes into the table returned by :func:`get_label_table`."""
    return progress.for_each_batch(
        loans.extract_milestones(silver.conform(ledger, "lms")),
        get_label_table(mart).merge,
    )


def get_label_maturity(mart: Datamart) -> DataFrame:
    """Return the label status (pending or matured) of each ingested application."""
    applications_df = get_label_table(mart).read().filter(F.isnotnull("application"))
    return applications_df.select(
        "loan_id",
        "application.snapshot_date",
        F.when(F.isnull("label"), "pending").otherwise("matured").alias("label_status"),
        "label",
        F.col("outcome.snapshot_date").alias("label_observation_date"),
    )


def get_prediction_table(mart: Datamart) -> MergeOnReadTable:
    """Return the prediction table, deduplicated per loan by application order, then highest model version."""
    order_by = [F.asc_nulls_last(name) for name in loans.APPLICATION_ORDER] + [
        F.desc("model_version")
    ]
    return mart.live_table(
        "application_scores",
        lambda df: deduplicate_by_order(df, ["loan_id"], order_by),
        "loan_id",
    )


def score_applications(
    ledger: DataFrame,
    silver_tables: Mapping[str, DataFrame],
    champion: SavedModel,
    mart: Datamart,
    progress: Progress,
) -> StreamingQuery:
    """Score incoming applications against static Silver tables and upsert them into :func:`get_prediction_table`."""

    def score_batch(batch_df: DataFrame, writer_id: str, batch_id: int) -> None:
        applications_df = materialize(loans.get_applications(batch_df, end=None))
        months = snapshot_dates(applications_df)
        key_filter = build_key_filter(applications_df, silver.CUSTOMER_MONTH_KEY)
        filtered_tables = {
            name: key_filter(on_dates(df, months), silver.CUSTOMER_MONTH_KEY)
            for name, df in silver_tables.items()
        }
        scored_df = champion.predict(
            features.with_features(
                applications_df, features.build_customer_features(filtered_tables)
            )
        )
        get_prediction_table(mart).merge(
            scored_df.select(*loans.APPLICATION_COLUMNS, *DECISION_COLUMNS),
            writer_id,
            batch_id,
        )

    return progress.for_each_batch(silver.conform(ledger, "lms"), score_batch)
