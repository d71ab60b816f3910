"""Test that fitted models are evaluated on holdout loans and promoted only under the governance rule."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.errors import GovernanceError
from riskloom.plans import evaluation
from riskloom.queries import selection, selection_sql
from tests.support import roc_auc, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


XFAIL_LOW_ROC_AUC = pytest.mark.xfail(
    reason="ROC-AUC is 0.69 on this sample; MLlib does not shrink its first tree."
)


def test_next_version_sorts_after_adopted_versions_with_custom_names(bank, portfolio):
    bank.adopt(
        portfolio.versions.withColumn(
            "model_version", F.concat(F.lit("v"), "model_version")
        ),
        portfolio.inputs,
    )
    assert (
        bank.next_version()
        > bank.versions.read().agg(F.max("model_version")).first()[0]
    )


@pytest.mark.parametrize("outcome", ["promoted", "retained", "first"])
def test_promotion_from_stored_scores_updates_registry_and_champion_pointer(
    spark, data_dir, bank, portfolio, tmp_path, outcome
):
    if outcome == "retained":
        data_dir = str(shutil.copytree(data_dir, tmp_path / "tables"))
        constant_scores = run_sql(
            "SELECT * REPLACE (0.5::DOUBLE AS default_probability) FROM holdout_scores",
            data_dir,
        )
        pq.write_table(constant_scores, f"{data_dir}/holdout_scores.parquet")
    comparisons = run_sql(selection_sql.CHAMPION_PROMOTION, data_dir).to_pylist()
    comparison = next(
        row for row in comparisons if row["promoted"] == (outcome != "retained")
    )
    if outcome != "first":
        bank.adopt(portfolio.versions, portfolio.inputs)
        bank.point_to(comparison["incumbent_version"])
    selection.champion_promotion(spark, data_dir, bank)

    registry = bank.registry()
    assert (registry["champion_model"], registry["model_version"]) == (
        comparison["deployed_model"],
        bank.champion_version(),
    )
    assert (registry["incumbent_current_validation"] is None) == (outcome == "first")
    champion_changed = bank.champion_version() != comparison["incumbent_version"]
    assert (
        registry["latest_challenger_promoted"]
        == registry["champion_is_scores_only"]
        == champion_changed
        == comparison["promoted"]
    )
    assert (bank.working_champion() is None) == champion_changed


def test_selection_fails_when_no_candidate_meets_minimum_recall(portfolio):
    low_scores_df = portfolio.holdout_scores.withColumn(
        "default_probability", F.col("default_probability") / 20
    )
    with pytest.raises(GovernanceError, match="0.70"):
        evaluation.select_challenger(
            evaluation.evaluate_candidates(low_scores_df, portfolio.candidates)
        )
