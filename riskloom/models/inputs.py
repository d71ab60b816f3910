"""Immutable preprocessing specs that convert features into numeric model inputs.

The model-ready store and every saved version are built from the same specs. This prevents
training/serving skew, and refitting the preprocessing never changes an older model's inputs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import split_codegen
from riskloom.functions.cleaning import UNKNOWN, text_or_unknown
from riskloom.functions.sql_text import double_literal, identifier
from riskloom.plans.features import get_numeric_features, get_categorical_features

OTHER = "Other"


@dataclass(frozen=True)
class ModelInput:
    """Spec for one model input: a scaled numeric feature or a 0/1 indicator for ``category_value``.

    If ``vocabulary`` is set, the source value is cleaned and mapped to it before the comparison. The
    coefficient and baseline fields are populated once the input belongs to a saved version.
    """

    feature_name: str
    source_column: str
    category_value: str | None = None
    vocabulary: list[str] | None = None
    fill_value: float = 0.0
    lower_cap: float = 0.0
    upper_cap: float = 1.0
    center: float = 0.0
    spread: float = 1.0
    coefficient: float | None = None
    baseline_mean: float | None = None
    baseline_stddev: float | None = None
    baseline_cuts: list[float] | None = None
    baseline_shares: list[float] | None = None


def _scale_numeric(value_sql: str, spec: ModelInput) -> Column:
    imputed = f"coalesce(double({value_sql}), {double_literal(spec.fill_value)})"
    capped = f"least(greatest({imputed}, {double_literal(spec.lower_cap)}), {double_literal(spec.upper_cap)})"
    return F.expr(
        f"({capped} - {double_literal(spec.center)}) / {double_literal(spec.spread)}"
    )


def _map_to_vocabulary(source_column: str, vocabulary: Sequence[str]) -> Column:
    if not vocabulary:
        return F.coalesce(identifier(source_column), F.lit(UNKNOWN))
    value = text_or_unknown(source_column)
    return F.when(value.isin(*vocabulary), value).otherwise(OTHER)


def with_input_values(
    features_df: DataFrame, inputs: Sequence[ModelInput]
) -> DataFrame:
    """Add ``input_values``, an array of preprocessed model inputs, to a feature store.

    Numeric features are imputed, capped and standardised. If the source column is missing, every value is imputed.
    """
    categorical_cols = set(get_categorical_features(features_df))
    numeric_cols = set(get_numeric_features(features_df))
    cleaned_cols: dict[tuple, str] = {}

    def build_input_column(spec: ModelInput) -> Column:
        source = spec.source_column
        if source not in categorical_cols:
            return _scale_numeric(
                identifier(source) if source in numeric_cols else "NULL", spec
            )
        # Clean each categorical feature once, in a temporary column shared by all its indicators.
        cleaned_col = cleaned_cols.setdefault(
            (source, tuple(spec.vocabulary or ())), f"_text_{len(cleaned_cols)}"
        )
        return F.equal_null(cleaned_col, F.lit(spec.category_value)).cast("double")

    values = split_codegen(
        F.array(*map(build_input_column, inputs)).cast("array<double>")
    )
    return (
        features_df.withColumns(
            {name: _map_to_vocabulary(*key) for key, name in cleaned_cols.items()}
        )
        .withColumn("input_values", values)
        .drop(*cleaned_cols.values())
    )
