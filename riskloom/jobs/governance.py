"""Review monitoring results and retrain challenger models when the governance rules require it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.stability import IN_SAMPLE, LABELS_PENDING
from riskloom.jobs.reports import source_coverage
from riskloom.jobs.training import train_champion
from riskloom.models.bank import ModelBank
from riskloom.models.candidates import CANDIDATES, Candidate
from riskloom.plans import governance
from riskloom.plans.drift import DRIFT_SCHEMA
from riskloom.sources.datamart import Datamart


def write_review(
    mart: Datamart, sustained_months: int = policy.SUSTAINED_MONTHS
) -> DataFrame:
    """Write and return the governance review for all monitored months, without training or promoting a model."""
    input_dfs = (
        mart.monitoring.read(),
        mart.feature_drift.read_or_empty(DRIFT_SCHEMA),
        source_coverage(mart),
    )
    mart.governance_review.overwrite(
        governance.build_governance_review(*input_dfs, sustained_months)
    )
    return mart.governance_review.read()


def _get_latest_observed_month(bank: ModelBank, review_df: DataFrame) -> Row | None:
    """Return the review row for the champion's latest observed month, falling back to the last monitored champion."""
    champion = bank.champion_version() if bank.has_pointer() else None
    promoted = (
        [model.model_version for model in bank.describe(F.col("promoted"))]
        if bank.versions.exists()
        else []
    )
    version = F.col("model_version")
    is_unobserved = F.col("performance_drift_status").isin(IN_SAMPLE, LABELS_PENDING)
    sort_cols = [
        version.eqNullSafe(champion).desc(),
        version.desc(),
        is_unobserved,
        F.desc("snapshot_date"),
    ]
    return (
        review_df.filter(version.isin(champion, *promoted)).orderBy(*sort_cols).first()
    )


def retrain_if_required(
    bank: ModelBank, review_df: DataFrame, retrain: Callable[..., dict]
) -> DataFrame:
    """Call ``retrain`` if the current month of a stored or materialized review requires a refresh.

    ``retrain`` receives metadata to record in the registry and returns the updated registry, which prevents the same
    month from triggering twice. The returned review flags that month as ``is_current``, and as ``refreshed`` if this
    call retrained or ``refreshed_before`` if an earlier call did. It also includes the promotion outcome and the
    resulting champion.
    """
    current_row = _get_latest_observed_month(bank, review_df)
    registry = bank.registry() or {}
    refresh_key = (
        current_row and f"{current_row.model_version}/{current_row.snapshot_date}"
    )
    needs_refresh = current_row is not None and current_row.action == governance.REFRESH
    already_refreshed = (
        needs_refresh and registry.get("refresh_evidence") == refresh_key
    )
    if needs_refresh and not already_refreshed:
        registry = retrain(refresh_evidence=refresh_key)

    is_current = F.concat_ws("/", "model_version", "snapshot_date").eqNullSafe(
        refresh_key
    )
    return review_df.withColumns(
        {
            "is_current": is_current,
            "refreshed": is_current & (needs_refresh and not already_refreshed),
            "refreshed_before": is_current & already_refreshed,
            "promoted": F.when(
                is_current & needs_refresh,
                bool(registry.get("latest_challenger_promoted")),
            ),
            "champion_model": F.lit(registry.get("champion_model")).cast("string"),
        }
    )


def refresh_on_drift(
    mart: Datamart,
    bank: ModelBank,
    sustained_months: int = policy.SUSTAINED_MONTHS,
    candidates: Sequence[Candidate] = CANDIDATES,
) -> DataFrame:
    """Run :func:`write_review` and pass the result to :func:`retrain_if_required`."""
    return retrain_if_required(
        bank,
        write_review(mart, sustained_months),
        partial(train_champion, mart, bank, candidates),
    )
