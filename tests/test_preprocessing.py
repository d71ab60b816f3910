"""Test that preprocessing fits on the train split only and tolerates feature store changes."""

import pytest
from pyspark.sql import functions as F

from riskloom.errors import GovernanceError
from riskloom.models.inputs import ModelInput, with_input_values
from riskloom.models.preprocessing import Preprocessor
from riskloom.operators.frames import create_local_frame

SCHEMA = "loan_id string, name string, data_split string, amount double, flat double, empty int, job string"


@pytest.fixture
def features(spark):
    jobs = ["a b", "a b", "a b", "A-B", "A-B", "a b 2", " ", "通訳"]
    train_rows = [
        {"data_split": "train", "amount": float(n), "flat": 0.1, "job": job}
        for n, job in enumerate(jobs)
    ]
    oot_rows = [
        {
            "loan_id": "late",
            "data_split": "oot",
            "amount": 1e9,
            "flat": 5.0,
            "empty": 3,
            "job": "new",
        }
    ]
    return create_local_frame(
        spark,
        train_rows + oot_rows + [{"loan_id": "blank", "data_split": "test"}],
        SCHEMA,
    )


@pytest.mark.parametrize("exact", [True, False])
def test_fit_uses_only_train_split(features, exact):
    train_df = features.filter("data_split = 'train'")
    fitted_on_all, fitted_on_train = (
        Preprocessor.fit(df.coalesce(1), exact) for df in (features, train_df)
    )
    assert fitted_on_all == fitted_on_train


def test_colliding_categories_get_distinct_column_names(features):
    names = [
        (entry["category_value"], entry["encoded_column_name"])
        for entry in Preprocessor.fit(features).vocabulary
    ]
    assert names == [
        ("a b", "job_a_b"),
        ("A-B", "job_A_B_2"),
        ("Unknown", "job_Unknown"),
        ("a b 2", "job_a_b_2_2"),
        ("通訳", "job_Unknown_2"),
        ("Other", "job_Other"),
    ]


def test_transform_caps_outliers_imputes_nulls_and_zeroes_constants(spark, features):
    fitted = Preprocessor.fit(features, exact=True)
    restored = Preprocessor.from_tables(
        fitted.stats_table(spark), fitted.vocabulary_table(spark)
    )
    assert restored == fitted
    rows_by_id = {row.loan_id: row for row in restored.transform(features).collect()}
    stddev = 5.25**0.5
    assert (
        rows_by_id["late"].amount_std,
        rows_by_id["blank"].amount_std,
    ) == pytest.approx((3.5 / stddev, -0.5 / stddev))
    assert {(row.flat_std, row.empty_std) for row in rows_by_id.values()} == {
        (0.0, 0.0)
    }
    assert (
        rows_by_id["late"].job_Other,
        rows_by_id["late"].job_Unknown,
        rows_by_id["blank"].job_Unknown,
    ) == (1, 0, 1)


def test_empty_train_split_yields_default_statistics(features):
    fitted = Preprocessor.fit(features.filter("data_split = 'oot'"), exact=True)
    assert {tuple(stat.values())[1:] for stat in fitted.numeric_stats} == {
        (0, 0.0, 0.0, 0.0, 0.0, 1.0)
    }
    assert [entry["category_value"] for entry in fitted.vocabulary] == [
        "Unknown",
        "Other",
    ]


def test_fit_rejects_target_leakage(features):
    with pytest.raises(GovernanceError, match="DPD"):
        Preprocessor.fit(features.withColumn("DPD", F.lit(0)))


def test_input_with_missing_source_column_uses_fill_value(features):
    missing_input = ModelInput(
        "visits_std", "visits", fill_value=9.0, upper_cap=5.0, center=1.0, spread=2.0
    )
    inputs = [
        missing_input,
        ModelInput("job_new", "job", "new"),
        ModelInput("job_none", "job", None),
    ]
    assert with_input_values(
        features.filter("loan_id = 'late'"), inputs
    ).first().input_values == [2.0, 1.0, 0.0]
