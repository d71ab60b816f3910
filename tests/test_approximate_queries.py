"""Tests that sketch-based queries meet their error bounds and that values derived from the estimates are exact."""

import numpy as np
import pytest

from riskloom.queries import (
    gold,
    monitoring,
    monitoring_sql,
    preprocessing,
    preprocessing_sql,
)
from riskloom.queries.sql_steps import build_query
from tests.support import assert_approx_quantile, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of a dataset large enough to force the sketches to discard values."""
    return f"{data_root}/sf0.1"


def get_sorted_values_by_group(data_dir, group_keys, source):
    """Return the sorted values of each group, with nulls last as NaN."""
    table = run_sql(
        build_query(
            preprocessing_sql.STEPS,
            f"SELECT {', '.join(group_keys)}, value FROM {source}",
        ),
        data_dir,
    )
    return {
        key: np.sort(group.value.to_numpy())
        for key, group in table.to_pandas().groupby(group_keys)
    }


def drop_nans(values):
    return values[~np.isnan(values)]


def assert_quartiles(row, values):
    assert row.q1 <= row.median <= row.q3
    for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        assert_approx_quantile(estimate, values, quantile, slack=0.05)
    outlier_margin = 1.5 * (row.q3 - row.q1)
    assert (
        row.outlier_count
        == (
            (values < row.q1 - outlier_margin) | (values > row.q3 + outlier_margin)
        ).sum()
    )


def test_feature_store_profile(spark, large_dir):
    groups = get_sorted_values_by_group(
        large_dir, ["data_split", "feature_name"], "numeric_cells"
    )
    rows = {
        row[:2]: row for row in gold.feature_store_profile(spark, large_dir).collect()
    }
    assert rows.keys() == groups.keys()
    for key, row in rows.items():
        values = drop_nans(groups[key])
        assert (row.loan_count, row.null_count) == (
            len(groups[key]),
            len(groups[key]) - len(values),
        )
        assert (row.mean, row.stddev) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        assert_quartiles(row, values)


def test_approx_preprocessing_statistics(spark, large_dir):
    groups = get_sorted_values_by_group(
        large_dir, ["feature_name"], "numeric_cells WHERE data_split = 'train'"
    )
    rows = {
        row[:1]: row
        for row in preprocessing.numeric_stats_approx(spark, large_dir).collect()
    }
    assert rows.keys() == groups.keys()
    for key, row in rows.items():
        assert row.value_count == len(drop_nans(groups[key]))
        for estimate, quantile in (
            (row.lower_cap, 0.01),
            (row.train_median, 0.5),
            (row.upper_cap, 0.99),
        ):
            assert_approx_quantile(
                estimate, drop_nans(groups[key]), quantile, slack=0.01
            )
        capped = np.clip(
            np.nan_to_num(groups[key], nan=row.train_median),
            row.lower_cap,
            row.upper_cap,
        )
        assert (row.train_mean, row.train_stddev) == pytest.approx(
            (capped.mean(), capped.std())
        )


def test_approx_deciles(spark, large_dir):
    labelled_train = (
        "numeric_cells SEMI JOIN label_store USING (loan_id) WHERE data_split = 'train'"
    )
    groups = get_sorted_values_by_group(large_dir, ["feature_name"], labelled_train)
    rows = sorted(preprocessing.feature_baselines_approx(spark, large_dir).collect())
    assert [row[:2] for row in rows] == [
        (*key, decile) for key in sorted(groups) for decile in range(1, 10)
    ]
    assert rows == sorted(rows, key=lambda row: (row.feature_name, row.cut_value))
    for row in rows:
        values = drop_nans(groups[row[:1]])
        assert_approx_quantile(row.cut_value, values, row.decile / 10, slack=0.01)
        is_at_or_below = values <= row.cut_value
        assert row.value_count == len(values)
        assert (row.count_at_or_below, row.cumulative_share) == (
            is_at_or_below.sum(),
            is_at_or_below.mean(),
        )


def test_model_feature_store_is_standardised_on_train_split(spark, data_dir):
    store = preprocessing.model_feature_store(spark, data_dir).toArrow().to_pandas()
    one_hot_by_loan = (
        run_sql(preprocessing_sql.ONE_HOT_FEATURES, data_dir)
        .to_pandas()
        .groupby("loan_id")
        .encoded_column_name
    )
    assert dict(zip(store.loan_id, store.hot_columns)) == {
        loan_id: ",".join(sorted(names)) for loan_id, names in one_hot_by_loan
    }
    train_features = store[store.data_split == "train"].filter(regex="_std$")
    assert (
        train_features.shape[1] == 47
        and len(store) == one_hot_by_loan.ngroups
        and not store.isna().any().any()
    )
    np.testing.assert_allclose(train_features.mean(), 0, atol=1e-9)
    np.testing.assert_allclose(train_features.std(ddof=0), 1, atol=1e-9)


def test_approx_ranking_metrics(spark, large_dir):
    metrics_sql = monitoring_sql.ranking_metrics_sql(
        "monitoring_outcomes", "model_version, data_split"
    )
    exact_rows = (
        run_sql(build_query(monitoring_sql.STEPS, metrics_sql), large_dir)
        .to_pandas()
        .itertuples(index=False)
    )
    approx_metrics = {
        row[:2]: row[2:]
        for row in monitoring.ranking_metrics_approx(spark, large_dir).collect()
    }
    assert approx_metrics == {
        row[:2]: pytest.approx(row[2:], abs=0.01) for row in exact_rows
    }
