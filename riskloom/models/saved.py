"""A saved model version with everything needed for scoring and monitoring."""

import logging
from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.functions.arrays import linear_combination
from riskloom.functions.classification import predict_label
from riskloom.models.inputs import ModelInput, with_input_values
from riskloom.plans.features import get_numeric_features, get_categorical_features

log = logging.getLogger(__name__)


def with_probability(
    df: DataFrame, classifier: Transformer, input_values: Column, output_col: str
) -> DataFrame:
    """Add the probability of default predicted by an MLlib classifier from an array of input values."""
    scored_df = classifier.transform(
        df.withColumn("features", array_to_vector(input_values))
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored_df.withColumn(output_col, probability).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


@dataclass(frozen=True)
class SavedModel:
    """A model version. Without a ``classifier``, it is a linear scorecard of ``intercept`` and input coefficients."""

    model_version: str
    model_name: str
    simplicity_tier: int
    feature_count: int
    decision_threshold: float
    baseline_recall: float
    baseline_pr_auc: float
    train_default_rate: float
    score_cuts: list[float]
    score_shares: list[float]
    inputs: list[ModelInput]
    classifier: Transformer | None = field(default=None, compare=False)
    classifier_path: str | None = None
    intercept: float | None = None
    promoted: bool = False
    model_family: str | None = None
    governance_score: float | None = None
    base_model_name: str | None = None
    feature_set_name: str | None = None
    hyperparameters: str | None = None
    random_seed: int | None = None
    baseline_precision: float | None = None
    baseline_roc_auc: float | None = None

    @property
    def can_score(self) -> bool:
        """Whether this version has a classifier or scorecard parameters, rather than metadata only."""
        is_scorecard = self.intercept is not None or any(
            spec.coefficient is not None for spec in self.inputs
        )
        return is_scorecard or self.classifier is not None

    def is_comparable(self, features_df: DataFrame) -> bool:
        """Return whether this version has governance metadata and all its source features are still available."""
        available_cols = {
            *get_numeric_features(features_df),
            *get_categorical_features(features_df),
        }
        has_governance = (
            self.model_family is not None and self.governance_score is not None
        )
        return has_governance and all(
            model_input.source_column in available_cols for model_input in self.inputs
        )

    def score(
        self, features_df: DataFrame, output_col: str = "default_probability"
    ) -> DataFrame:
        """Add the probability of default to each row of a feature store, without a shuffle."""
        df = with_input_values(features_df, self.inputs)
        if self.classifier is not None:
            return with_probability(
                df, self.classifier, F.col("input_values"), output_col
            ).drop("input_values")
        if self.classifier_path is not None:
            raise MissingInputError(
                f"Load version {self.model_version} from its bank before scoring with it."
            )
        weights = [model_input.coefficient or 0.0 for model_input in self.inputs]
        if not any(weights):
            log.warning(
                "Version %s has no classifier or coefficients; all loans score alike.",
                self.model_version,
            )
        margin = linear_combination("input_values", weights, self.intercept or 0.0)
        return df.withColumn(output_col, 1 / (1 + F.exp(-margin))).drop("input_values")

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add the probability of default, predicted label, decision threshold, and model name and version."""
        threshold = F.lit(self.decision_threshold)
        return self.score(features_df).withColumns(
            {
                "model_name": F.lit(self.model_name),
                "model_version": F.lit(self.model_version),
                "decision_threshold": threshold,
                "predicted_label": predict_label(
                    F.col("default_probability"), threshold
                ),
            }
        )
