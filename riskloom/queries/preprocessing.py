"""Preprocessing fitted on the train split, the resulting model features and their drift baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs import medallion
from riskloom.models.inputs import with_input_values
from riskloom.models.preprocessing import (
    Preprocessor,
    fit_numeric_stats,
    fit_vocabulary,
)
from riskloom.models.training import TrainingData
from riskloom.plans import drift
from riskloom.plans.features import get_numeric_features, get_categorical_features
from riskloom.queries.portfolio import Portfolio
from riskloom.sources.datamart import Datamart
from riskloom.sources.scratch import materialize, stage


def _compute_numeric_stats(
    spark: SparkSession, data_dir: str, exact: bool
) -> DataFrame:
    train_features = materialize(Portfolio(spark, data_dir).train_features)
    return Preprocessor(
        numeric_stats=fit_numeric_stats(train_features, exact)
    ).stats_table(spark)


def numeric_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each numeric feature's median, caps and scaling parameters, using approximate quantiles."""
    table = Datamart.scratch(spark).numeric_stats
    table.overwrite(_compute_numeric_stats(spark, data_dir, exact=False))
    return table.read()


def numeric_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's median, caps and scaling parameters, using exact quantiles."""
    return _compute_numeric_stats(spark, data_dir, exact=True)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, cap and standardize each loan's numeric features using exact training statistics."""
    features = stage(Portfolio(spark, data_dir).features, "data_split")
    scaler = Preprocessor(numeric_stats=fit_numeric_stats(features, exact=True))
    return scaler.transform(features).select(
        "loan_id", "snapshot_date", "data_split", *scaler.scaled_names
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each categorical feature's training vocabulary and encoded column names."""
    table = Datamart.scratch(spark).category_mappings
    encoder = Preprocessor(
        vocabulary=fit_vocabulary(Portfolio(spark, data_dir).train_features)
    )
    table.overwrite(encoder.vocabulary_table(spark))
    return table.read()


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indicators in long format, four rows per loan."""
    features = Portfolio(spark, data_dir).features
    categorical_features = materialize(
        features.select("loan_id", "data_split", *get_categorical_features(features))
    )
    encoder = Preprocessor(vocabulary=fit_vocabulary(categorical_features))
    return encoder.transform(categorical_features).select(
        "loan_id", F.inline(encoder.hot_cells())
    )


def model_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model feature store and its metadata, and return the scaled values and active one-hot column names."""
    mart = Datamart.scratch(spark)
    mart.feature_store.overwrite(Portfolio(spark, data_dir).features)
    preprocessor = medallion.write_model_store(
        mart, mart.feature_store.read(), clustered=True
    )
    hot_columns = F.array_join(
        F.sort_array(preprocessor.hot_cells()["encoded_column_name"]), ","
    )
    return mart.model_feature_store.read().select(
        "loan_id",
        "snapshot_date",
        "data_split",
        hot_columns.alias("hot_columns"),
        *preprocessor.scaled_names
    )


def build_exact_input_values(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Fit preprocessing with exact quantiles and return ``features`` with ``input_values``, plus the input names."""
    features = stage(features, "data_split")
    preprocessor = Preprocessor.fit(features, exact=True)
    return with_input_values(features, preprocessor.inputs), preprocessor.feature_names


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled loans as feature vectors with class weights. Column metadata lists the feature names in order."""
    portfolio = Portfolio(spark, data_dir)
    loans, feature_names = build_exact_input_values(portfolio.features)
    return TrainingData.prepare(loans, portfolio.labels, feature_names).matrix()


def _get_labelled_train(
    loans: DataFrame, portfolio: Portfolio, *columns: str
) -> DataFrame:
    train_loans = loans.filter(F.col("data_split") == "train")
    return materialize(
        train_loans.join(portfolio.labels, "loan_id", "left_semi").select(*columns)
    )


def feature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each model feature's drift bins, bin proportions and moments on labelled training loans."""
    portfolio = Portfolio(spark, data_dir)
    table = Datamart.scratch(spark).feature_baselines
    loans, feature_names = build_exact_input_values(portfolio.train_features)
    table.overwrite(
        drift.explode_baseline_bins(
            drift.fit_baselines(
                _get_labelled_train(loans, portfolio, "input_values"), feature_names
            )
        )
    )
    return table.read()


def feature_baselines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate decile cut points of the unscaled numeric features on labelled training loans."""
    portfolio = Portfolio(spark, data_dir)
    feature_names = get_numeric_features(portfolio.train_features)
    return drift.approximate_deciles(
        _get_labelled_train(portfolio.train_features, portfolio, *feature_names),
        feature_names,
    )


def feature_csi_against_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's monthly CSI against the labelled training loans. No trained model is required."""
    portfolio = Portfolio(spark, data_dir)
    loans, feature_names = build_exact_input_values(portfolio.features)
    baselines = materialize(
        drift.fit_baselines(
            _get_labelled_train(loans, portfolio, "input_values"), feature_names
        )
    )
    return drift.compute_monthly_drift(loans, baselines).select(
        "snapshot_date", "feature_name", "loan_count", "csi", "drift_status"
    )
