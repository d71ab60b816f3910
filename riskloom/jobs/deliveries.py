"""Incrementally load a delivery of extracts into the medallion layers, with the same result as a full rebuild.

The delivery is appended to Bronze, Silver is rebuilt for the affected dates, and only changed Gold partitions are
rewritten. Every step is idempotent, and a write-ahead journal records what is stale before any data is modified, so
the next load can complete an interrupted one.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.jobs import medallion
from riskloom.models.preprocessing import Preprocessor
from riskloom.operators.calendar import on_dates
from riskloom.operators.fingerprint import changed_groups, joint_fingerprint
from riskloom.plans import loans, silver
from riskloom.session import run_concurrently
from riskloom.sources import extracts, files
from riskloom.sources.datamart import Datamart
from riskloom.sources.schemas import FEATURE_SOURCES
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import Table, unsorted_writes

LOADED = "loaded"
ALREADY_LOADED = "already_loaded"


class _RefreshJournal:
    """Write-ahead journal of stale dates and partitions awaiting refresh, stored as lists of strings keyed by name."""

    def __init__(self, mart: Datamart):
        self.spark = mart.spark
        self.path = mart.journal_path
        self.entries = files.read_json(self.spark, self.path) or {}

    def note(self, **stale_entries: list[str]) -> None:
        for name, items in stale_entries.items():
            self.entries[name] = sorted({*self.entries.get(name, ()), *items})
        files.write_json(self.spark, self.path, self.entries)

    def dates(self, *names: str) -> set[date]:
        return {
            date.fromisoformat(day)
            for name in names
            for day in self.entries.get(name, ())
        }

    def close(self) -> None:
        files.write_json(self.spark, self.path, {})


def _update_audit_log(mart: Datamart) -> None:
    """Write the audit log for each unaudited delivery to its own directory, which is overwritten on retry."""
    delivered = mart.deliveries()
    audited = files.read_json(mart.spark, mart.audited_deliveries_path) or {}
    for source in silver.AUDITED_SOURCES:
        for delivery_id in set(delivered[source]).difference(audited.get(source, ())):
            audit_df = silver.build_audit_log(
                {source: mart.bronze[source].delivery(delivery_id).read()}
            )
            extracts.write_csv(
                audit_df, f"{mart.audit_log_path}/{source}-{delivery_id}"
            )
    files.write_json(mart.spark, mart.audited_deliveries_path, delivered)


def _update_silver(mart: Datamart, journal: _RefreshJournal) -> None:
    def rebuild_stale_partitions(source: str) -> None:
        if stale_dates := journal.dates(source):
            bronze_df = mart.bronze[source].read(
                silver.cleaned("snapshot_date").isin(*stale_dates)
            )
            mart.silver[source].replace_partitions(
                silver.build_silver_table(bronze_df, source)
            )

    rebuild_tasks = [
        partial(rebuild_stale_partitions, source) for source in mart.silver
    ]
    run_concurrently(mart.spark, [partial(_update_audit_log, mart), *rebuild_tasks])


def _build_current_loan_book(
    mart: Datamart, journal: _RefreshJournal, start: date | None, end: date | None
) -> DataFrame:
    """Update the stored loan milestones with the ledger rows for stale dates, then build the loan book."""
    ledger = mart.silver["lms"]
    milestones = mart.loan_milestones
    # Streaming writes may have changed the ledger for any date, so they force a full rebuild of the milestones.
    if milestones.exists() and not ledger.manifest().get("batches"):
        updates_df = loans.extract_milestones(
            on_dates(ledger.read(), journal.dates("lms"))
        )
        milestones.merge(
            updates_df, "deliveries", milestones.manifest().get("batches", 0)
        )
    else:
        milestones.overwrite(
            loans.first_milestones(loans.extract_milestones(ledger.read()))
        )
    return materialize(
        loans.build_loan_book_from_milestones(milestones.read(), start, end)
    )


def _filter_partitions(
    df: DataFrame, table: Table, partitions: set[tuple]
) -> DataFrame:
    partition_keys = ["/".join(map(str, values)) for values in partitions]
    return df.filter(F.concat_ws("/", *table.partition_by).isin(partition_keys))


def _overwrite_partitions(table: Table, df: DataFrame, partitions: set[tuple]) -> None:
    if partitions:
        table.replace_content(_filter_partitions(df, table, partitions), partitions)


def _update_gold(
    mart: Datamart, journal: _RefreshJournal, start: date | None, end: date | None
) -> None:
    loan_book_df = _build_current_loan_book(mart, journal, start, end)
    store = mart.feature_store
    labels_df = loans.labels(loan_book_df)
    split_df = loans.with_split(loan_book_df)
    _overwrite_partitions(
        mart.label_store,
        labels_df,
        changed_groups(mart.label_store.read(), labels_df, ["snapshot_date"]),
    )

    # One new or newly labelled loan can move others across a split boundary, so all applications are compared.
    compare_cols = [*loans.APPLICATION_COLUMNS, "data_split"]
    changed_dates = changed_groups(
        store.read().select(*compare_cols),
        split_df.select(*compare_cols),
        ["snapshot_date"],
    )
    stale_dates = journal.dates(*FEATURE_SOURCES, "features") | {
        day for (day,) in changed_dates
    }
    sources = {
        source: on_dates(mart.silver[source].read(), stale_dates)
        for source in FEATURE_SOURCES
    }
    features_df = materialize(
        medallion.build_features_from_silver(on_dates(split_df, stale_dates), sources)
    )

    changed = changed_groups(
        on_dates(store.read(), stale_dates), features_df, store.partition_by
    )
    journal.note(
        features=[str(day) for _, day in changed],
        partitions=[f"{split}/{day}" for split, day in changed],
    )
    _overwrite_partitions(store, features_df, changed)

    pending_entries = (entry.split("/") for entry in journal.entries["partitions"])
    stale_partitions = {
        (split, date.fromisoformat(day)) for split, day in pending_entries
    }
    if (
        any(split == "train" for split, _ in stale_partitions)
        or not mart.model_feature_store.exists()
    ):
        medallion.write_model_store(mart, store.read(), clustered=True)
    elif stale_partitions:
        preprocessor = Preprocessor.from_tables(
            mart.numeric_stats.read(), mart.category_mappings.read()
        )
        _overwrite_partitions(
            mart.model_feature_store,
            preprocessor.transform(store.read()),
            stale_partitions,
        )


def load_delivery(
    mart: Datamart,
    extract_dir: str,
    start: date | None = None,
    end: date | None = policy.MODELLING_END,
    monthly_files: bool = False,
    **csv_options: bool,
) -> str:
    """Ingest the extracts in ``extract_dir`` into the datamart, which may be empty, and update Silver and Gold.

    All headers are validated before any write. Deliveries are identified by content hash, so loading the same one
    again through this function does not duplicate it. The preprocessor is refit only if a train partition changed.
    """
    delivery = extracts.read_delivery(
        mart.spark, extract_dir, mart.batch_sources(), **csv_options
    )
    date_col = silver.cleaned("snapshot_date").cast("string")
    digest, dates = joint_fingerprint(
        list(delivery.values()), "snapshot_date", date_col
    )
    delivery_id = digest[:32]
    journal = _RefreshJournal(mart)
    if not journal.entries and all(
        delivery_id in mart.bronze[source].deliveries() for source in delivery
    ):
        return ALREADY_LOADED

    journal.note(**dict(zip(delivery, dates)))
    append_tasks = [
        partial(mart.bronze[source].add, df, delivery_id, monthly_files)
        for source, df in delivery.items()
    ]
    with unsorted_writes(mart.spark):
        run_concurrently(mart.spark, append_tasks)

    if medallion.all_tables_complete(mart.silver.values()):
        _update_silver(mart, journal)
    else:
        medallion.retire(mart.gold.values())
        medallion.build_silver(mart)
    if medallion.all_tables_complete([mart.feature_store, mart.label_store]):
        _update_gold(mart, journal, start, end)
    else:
        medallion.build_gold(mart, start, end)
    journal.close()
    return LOADED
