"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest
from riskloom.plans import loans
from riskloom.plans.monitoring import PREDICTION_SCHEMA
from riskloom.queries import gold_sql, scoring_sql
from riskloom.queries.portfolio import Portfolio
from riskloom.sources.schemas import SOURCES, column_names
from tests.support import assert_matches_sql, get_executed_plan

JIT_METHOD_LIMIT = 8000


@pytest.mark.parametrize(
    "name", ["features", "feature_drift", "evaluation", "monitoring"]
)
def test_core_plans_avoid_python_udfs_and_single_partition_shuffles(portfolio, name):
    plan = get_executed_plan(getattr(portfolio, name))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition|from_json", plan
    )


def test_keys_are_partially_deduplicated_before_single_shuffle(portfolio):
    plan = get_executed_plan(portfolio.silver("lms"))
    _, below_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search("WindowGroupLimit .* Partial", below_shuffle)


def test_loan_book_uses_one_shuffle_and_no_join(portfolio):
    plan = get_executed_plan(loans.build_loan_book(portfolio.conformed("lms")))
    assert (plan.count("Exchange"), plan.count("Join"), plan.count("partial_min")) == (
        1,
        0,
        2,
    )


def test_categorical_features_do_not_scan_clickstream(portfolio):
    assert (
        get_executed_plan(portfolio.features.select("occupation", "credit_mix")).count(
            "FileScan"
        )
        == 2
    )


def test_features_and_scores_are_unchanged_when_applications_exceed_broadcast_limit(
    spark, data_dir, no_auto_broadcast
):
    large_portfolio = Portfolio(spark, data_dir, max_broadcast_keys=0)
    assert_matches_sql(large_portfolio.features, gold_sql.FEATURE_STORE, data_dir)
    assert "Broadcast" not in get_executed_plan(large_portfolio.features)
    predictions_df = (
        large_portfolio.champion()
        .predict(large_portfolio.features)
        .select(*column_names(PREDICTION_SCHEMA))
    )
    assert_matches_sql(predictions_df, scoring_sql.BATCH_INFERENCE, data_dir)


def test_generated_code_stays_below_jit_method_limit(portfolio, capsys):
    scored_df = portfolio.champion().predict(portfolio.features)
    for df in [*map(portfolio.silver, SOURCES), scored_df, portfolio.feature_drift]:
        df.collect()
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            < JIT_METHOD_LIMIT
        )
