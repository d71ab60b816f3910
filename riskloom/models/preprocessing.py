"""Imputation, outlier capping, scaling and one-hot encoding, fitted on the train split only."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, count
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions.arrays import literal_array, double_array
from riskloom.functions.cleaning import UNKNOWN, text_or_unknown
from riskloom.models.inputs import OTHER, ModelInput, with_input_values
from riskloom.operators.frames import collect_bounded, create_local_frame, melt
from riskloom.operators.ordered import approximate_percentiles, exact_percentiles
from riskloom.operators.ranking import top_n_per_group
from riskloom.plans.features import (
    check_target_leakage,
    get_numeric_features,
    get_categorical_features,
)
from riskloom.session import run_concurrently

NUMERIC_STATS_SCHEMA = """
    feature_name string, value_count bigint, lower_cap double, train_median double, upper_cap double,
    train_mean double, train_stddev double
"""
VOCABULARY_SCHEMA = """
    feature_name string, category_value string, position int, train_count bigint, encoded_column_name string
"""
MAX_TOKEN_LENGTH = 80


def _filter_train_split(features_df: DataFrame) -> DataFrame:
    return features_df.filter(F.col("data_split") == "train")


def fit_numeric_stats(features_df: DataFrame, exact: bool = False) -> list[dict]:
    """Compute each numeric feature's median and caps, then its mean and stddev after imputation and capping.

    Unless ``exact`` is set, quantiles are approximated with sketches to avoid shuffling the values.
    """
    train_df = _filter_train_split(features_df)
    names = get_numeric_features(features_df)
    percentile_fn = exact_percentiles if exact else approximate_percentiles
    low, high = policy.CAP_PERCENTS
    defaults = {
        "value_count": 0,
        "lower_cap": 0.0,
        "train_median": 0.0,
        "upper_cap": 0.0,
    }
    stats = [
        {"feature_name": name, **defaults, "train_mean": 0.0, "train_stddev": 1.0}
        for name in names
    ]

    for row in collect_bounded(
        percentile_fn(melt(train_df, [], names), ["slot"], [low, 50, high]),
        "numeric features",
    ):
        stats[row.slot].update(zip(defaults, [row.value_count, *row.percentiles]))

    capped_df = melt(
        with_input_values(train_df, [_build_scaled_input(stat) for stat in stats]),
        [],
        F.col("input_values"),
    )
    moments_df = capped_df.groupBy("slot").agg(F.avg("value"), F.stddev_pop("value"))
    for slot, mean, stddev in collect_bounded(moments_df, "numeric features"):
        stat = stats[slot]
        # The computed mean may have floating-point error, but a constant feature must scale to exactly 0.
        is_constant = stat["lower_cap"] == stat["upper_cap"]
        stat.update(
            train_mean=stat["lower_cap"] if is_constant else mean,
            train_stddev=stddev or 1.0,
        )
    return stats


def _build_scaled_input(stat: Mapping) -> ModelInput:
    return ModelInput(
        feature_name=f"{stat['feature_name']}_std",
        source_column=stat["feature_name"],
        fill_value=stat["train_median"],
        lower_cap=stat["lower_cap"],
        upper_cap=stat["upper_cap"],
        center=stat["train_mean"],
        spread=stat["train_stddev"],
    )


def fit_vocabulary(features_df: DataFrame) -> list[dict]:
    """Map each categorical feature's most frequent values, followed by Unknown and Other, to safe column names."""
    names = get_categorical_features(features_df)
    if not names:
        return []
    counts_df = (
        _filter_train_split(features_df)
        .unpivot(
            [],
            [text_or_unknown(name).alias(name) for name in names],
            "feature",
            "value",
        )
        .groupBy("feature", "value")
        .agg(F.count("*").alias("loans"))
        .withColumn("reserved", F.col("value").isin(UNKNOWN, OTHER))
    )
    # Rank the two reserved values separately so their counts are retained even when they are rare.
    top_df = top_n_per_group(
        counts_df,
        ["feature", "reserved"],
        [F.desc("loans"), "value"],
        policy.MAX_CATEGORIES,
        "rank",
    )
    top_categories = sorted(
        collect_bounded(top_df, "category values"),
        key=lambda row: (-row.loans, row.value),
    )

    used_names = {
        name.lower() + suffix
        for name in features_df.columns
        for suffix in ("", "_std")
        if name not in names
    }
    vocabulary = []
    for name in names:
        loan_counts = {
            row.value: row.loans for row in top_categories if row.feature == name
        }
        values = dict.fromkeys(
            [*list(loan_counts)[: policy.MAX_CATEGORIES], UNKNOWN, OTHER]
        )
        for position, value in enumerate(values, start=1):
            column = encoded_column_name(name, value, used_names)
            used_names.add(column.lower())
            vocabulary.append(
                {
                    "feature_name": name,
                    "category_value": value,
                    "position": position,
                    "train_count": loan_counts.get(value, 0),
                    "encoded_column_name": column,
                }
            )
    return vocabulary


def encoded_column_name(feature: str, value: str, used_names: set[str]) -> str:
    """Build a column name for a category, avoiding collisions with the lowercase names in ``used_names``."""
    base_name = f"{feature}_{'_'.join(re.findall('[A-Za-z0-9]+', value))[:MAX_TOKEN_LENGTH] or UNKNOWN}"
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name.lower() not in used_names)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted statistics and vocabulary that define the model features."""

    numeric_stats: Sequence[Mapping] = ()
    vocabulary: Sequence[Mapping] = ()

    @classmethod
    def fit(cls, features_df: DataFrame, exact: bool = False) -> "Preprocessor":
        """Fit on the train split of a stored or materialized feature store."""
        check_target_leakage(features_df)
        fit_tasks = [
            lambda: fit_numeric_stats(features_df, exact),
            lambda: fit_vocabulary(features_df),
        ]
        return cls(*run_concurrently(features_df.sparkSession, fit_tasks))

    @classmethod
    def from_tables(
        cls, numeric_stats_df: DataFrame, vocabulary_df: DataFrame
    ) -> "Preprocessor":
        """Restore a fitted preprocessor from its two metadata tables."""
        tables = (numeric_stats_df, vocabulary_df)
        return cls(
            *[
                [row.asDict() for row in collect_bounded(table, "model features")]
                for table in tables
            ]
        )

    def stats_table(self, spark: SparkSession) -> DataFrame:
        """Return the numeric statistics as a metadata table."""
        return create_local_frame(spark, self.numeric_stats, NUMERIC_STATS_SCHEMA)

    def vocabulary_table(self, spark: SparkSession) -> DataFrame:
        """Return the category mappings as a metadata table."""
        return create_local_frame(spark, self.vocabulary, VOCABULARY_SCHEMA)

    @property
    def inputs(self) -> list[ModelInput]:
        """Input specs for all standardised and one-hot encoded features, sorted by name."""
        categories_by_feature: dict[str, list[str]] = {}
        for entry in self.vocabulary:
            categories_by_feature.setdefault(entry["feature_name"], []).append(
                entry["category_value"]
            )
        indicators = [
            ModelInput(
                feature_name=entry["encoded_column_name"],
                source_column=entry["feature_name"],
                category_value=entry["category_value"],
                vocabulary=categories_by_feature[entry["feature_name"]],
            )
            for entry in self.vocabulary
        ]
        return sorted(
            [*map(_build_scaled_input, self.numeric_stats), *indicators],
            key=attrgetter("feature_name"),
        )

    @property
    def feature_names(self) -> list[str]:
        """Model feature names, in the order they are passed to estimators."""
        return [model_input.feature_name for model_input in self.inputs]

    @property
    def scaled_names(self) -> list[str]:
        """Standardised column names, in source feature order."""
        return [_build_scaled_input(stat).feature_name for stat in self.numeric_stats]

    def hot_cells(self) -> Column:
        """Return an array of the vocabulary entries whose indicator is 1 in each row of the model-ready store."""
        indicators = double_array(
            entry["encoded_column_name"] for entry in self.vocabulary
        )
        entry_type = "struct<feature_name string, category_value string, encoded_column_name string>"
        entries = literal_array(self.vocabulary, entry_type)
        return F.array_compact(
            F.zip_with(
                indicators,
                entries,
                lambda indicator, entry: F.when(indicator == 1, entry),
            )
        )

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Build the model-ready store by adding one column per model feature to a feature store."""
        columns = [
            F.get("input_values", index)
            .cast("int" if spec.vocabulary else "double")
            .alias(spec.feature_name)
            for index, spec in enumerate(self.inputs)
        ]
        return (
            with_input_values(check_target_leakage(features_df), self.inputs)
            .select("*", *columns)
            .drop("input_values")
        )
