"""Build the Bronze, Silver and Gold layers.

A layer is skipped when all its tables are complete, and otherwise fully rebuilt. All its tables are marked stale
before the first is overwritten, so an interrupted build never leaves a mix of old and new tables that looks complete.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from riskloom import policy
from riskloom.models.preprocessing import Preprocessor
from riskloom.operators.joins import build_key_filter
from riskloom.plans import features, loans, silver
from riskloom.session import run_concurrently
from riskloom.sources import extracts, files
from riskloom.sources.datamart import Datamart
from riskloom.sources.schemas import FEATURE_SOURCES, SOURCES
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Table, unsorted_writes

BUILT, SKIPPED = "built", "skipped"


def all_tables_complete(tables: Iterable[Table]) -> bool:
    """Return whether all the tables are complete."""
    return all(table.exists() for table in tables)


def retire(tables: Iterable[Table]) -> None:
    """Mark all the tables as stale."""
    for table in tables:
        table.retire()


def build_bronze(
    mart: Datamart,
    extract_folder: str,
    force: bool = False,
    monthly_files: bool = False,
    **csv_options: bool,
) -> str:
    """Ingest the CSV extracts unchanged, as strings. All headers are validated before anything is written."""
    if not force and all_tables_complete(mart.bronze.values()):
        return SKIPPED
    delivery = extracts.read_delivery(
        mart.spark, extract_folder, mart.batch_sources(), **csv_options
    )
    write_bronze(mart, delivery, monthly_files)
    return BUILT


def write_bronze(
    mart: Datamart, delivery: Mapping[str, DataFrame], monthly_files: bool = False
) -> None:
    """Overwrite each delivered source's Bronze table. ``monthly_files`` hold few dates each and need no shuffle."""
    retire(mart.bronze[source] for source in delivery)
    writes = [
        partial(mart.bronze[source].overwrite, df, monthly_files)
        for source, df in delivery.items()
    ]
    with unsorted_writes(mart.spark):
        run_concurrently(mart.spark, writes)


def build_silver(mart: Datamart, force: bool = False) -> str:
    """Clean the stored Bronze tables into Silver."""
    if not force and all_tables_complete(mart.silver.values()):
        return SKIPPED
    write_silver(mart, {source: table.read() for source, table in mart.bronze.items()})
    return BUILT


def write_silver(mart: Datamart, bronze_dfs: Mapping[str, DataFrame]) -> None:
    """Write the four Silver tables and the cleaning audit log from string-typed Bronze data."""

    def write_source(source: str) -> None:
        # Write the audit log before one of the tables, so that a complete layer always has its log.
        if source == silver.AUDITED_SOURCES[0]:
            extracts.write_csv(silver.build_audit_log(bronze_dfs), mart.audit_log_path)
            files.write_json(
                mart.spark, mart.audited_deliveries_path, mart.deliveries()
            )
        # A source without a key is never shuffled, so its rows are still in Bronze's date order.
        in_date_order = not silver.RULES[source].key
        mart.silver[source].overwrite(
            silver.build_silver_table(bronze_dfs[source], source),
            clustered=in_date_order,
        )

    retire([*mart.silver.values(), mart.loan_milestones])
    run_concurrently(mart.spark, [partial(write_source, source) for source in SOURCES])


def _get_gold_tables(mart: Datamart, model_store: bool) -> list[Table]:
    return [
        table
        for table in mart.gold.values()
        if model_store or table is not mart.model_feature_store
    ]


def build_gold(
    mart: Datamart,
    start: date | None = None,
    end: date | None = policy.MODELLING_END,
    model_store: bool = True,
    force: bool = False,
) -> str:
    """Build the feature and label stores from stored Silver and, with ``model_store``, the model-ready store."""
    if not force and all_tables_complete(_get_gold_tables(mart, model_store)):
        return SKIPPED
    silver_dfs = {source: table.read() for source, table in mart.silver.items()}
    loan_book = materialize(loans.build_loan_book(silver_dfs["lms"], start, end))
    sources = {
        source: loans.filter_date_range(silver_dfs[source], start, end)
        for source in FEATURE_SOURCES
    }
    write_gold(
        mart,
        build_features_from_silver(loans.with_split(loan_book), sources),
        loans.labels(loan_book),
        model_store,
    )
    return BUILT


def build_features_from_silver(
    split_loans: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Build feature store rows for loans from a materialized loan book, pre-filtering Silver to their join keys."""
    key_filter = build_key_filter(split_loans, silver.CUSTOMER_MONTH_KEY)
    filtered_sources = {
        name: key_filter(df, silver.CUSTOMER_MONTH_KEY) for name, df in sources.items()
    }
    return features.feature_store(
        split_loans, features.build_customer_features(filtered_sources)
    )


def write_gold(
    mart: Datamart,
    feature_store: DataFrame,
    labels: DataFrame,
    model_store: bool = True,
) -> None:
    """Write the feature and label stores and, with ``model_store``, the derived model-ready store."""
    stores = [
        (mart.feature_store, features.check_target_leakage(feature_store)),
        (mart.label_store, labels),
    ]
    retire([*mart.gold.values(), mart.numeric_stats, mart.category_mappings])
    run_concurrently(mart.spark, [partial(table.overwrite, df) for table, df in stores])
    if model_store:
        write_model_store(mart, mart.feature_store.read(), clustered=True)


def write_model_store(
    mart: Datamart, feature_store: DataFrame, clustered: bool = False
) -> Preprocessor:
    """Fit the preprocessor on the training split, then write its two metadata tables and the model-ready store.

    A stored feature store is already ``clustered`` by the same partitions, which avoids a shuffle.
    """
    preprocessor = Preprocessor.fit(feature_store)
    mart.model_feature_store.retire()
    run_concurrently(
        mart.spark,
        [
            lambda: mart.numeric_stats.overwrite(preprocessor.stats_table(mart.spark)),
            lambda: mart.category_mappings.overwrite(
                preprocessor.vocabulary_table(mart.spark)
            ),
        ],
    )
    mart.model_feature_store.overwrite(preprocessor.transform(feature_store), clustered)
    return preprocessor


def build_layers(
    mart: Datamart,
    extract_folder: str,
    start: date | None = None,
    end: date | None = policy.MODELLING_END,
    model_store: bool = True,
    force: bool = False,
    monthly_files: bool = False,
    **csv_options: bool,
) -> dict[str, str]:
    """Build the incomplete layers in order, or all layers with ``force``, and return the status of each."""
    # Mark downstream layers stale before a rebuild, in case the job stops before reaching them.
    bronze_status = SKIPPED
    if force or not all_tables_complete(mart.bronze.values()):
        delivery = extracts.read_delivery(
            mart.spark, extract_folder, mart.batch_sources(), **csv_options
        )
        retire([*mart.gold.values(), *mart.silver.values()])
        write_bronze(mart, delivery, monthly_files)
        bronze_status = BUILT
    elif not all_tables_complete(mart.silver.values()):
        retire(mart.gold.values())
    return {
        "bronze": bronze_status,
        "silver": build_silver(mart),
        "gold": build_gold(mart, start, end, model_store),
    }
