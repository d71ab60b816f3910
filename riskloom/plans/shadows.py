"""Shadow scoring: measure the impact of replacing the champion with another saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import literal_array
from riskloom.functions.classification import predict_label
from riskloom.models.saved import SavedModel
from riskloom.operators.frames import melt, slot_name
from riskloom.plans.monitoring import compute_labelled_performance
from riskloom.sources.scratch import materialize


def compare_shadow_models(
    features: DataFrame,
    labels: DataFrame,
    champion: SavedModel,
    candidates: Sequence[SavedModel],
) -> DataFrame:
    """Compare each shadow model with the champion per month on predictions, detected defaults and metrics.

    Shadow models are the comparable ``candidates``, excluding the champion. All models score the loans in a single
    pass, each using its own decision threshold, and only their probabilities are joined to the labels.
    """
    shadow_models = [
        candidate
        for candidate in candidates
        if candidate.model_version != champion.model_version
    ]
    models = [
        champion,
        *[model for model in shadow_models if model.is_comparable(features)],
    ]
    score_columns = [f"_probability_{index}" for index in range(len(models))]
    for model, column in zip(models, score_columns):
        features = model.score(features, column)
    scored = features.select("loan_id", "snapshot_date", *score_columns)
    scored = materialize(
        scored.join(labels.select("loan_id", "label"), "loan_id", "left").drop(
            "loan_id"
        )
    )

    group_keys = ["slot", "snapshot_date"]
    probability = F.col("default_probability")
    champion_probability = F.col(score_columns[0])
    threshold = literal_array([model.decision_threshold for model in models], "double")[
        F.col("slot")
    ]
    predictions = melt(
        scored, ["snapshot_date", "label", score_columns[0]], score_columns
    )
    predictions = predictions.withColumnRenamed("value", "default_probability")
    predictions = predictions.withColumn(
        "predicted_label", predict_label(probability, threshold)
    )

    prediction_diff = F.col("predicted_label") - predict_label(
        champion_probability, F.lit(champion.decision_threshold)
    )
    is_default = F.col("label") == 1
    aggregates = {
        "loan_count": F.count("*"),
        "newly_flagged": F.count_if(prediction_diff > 0),
        "newly_cleared": F.count_if(prediction_diff < 0),
        "defaults_gained": F.count_if((prediction_diff > 0) & is_default),
        "defaults_lost": F.count_if((prediction_diff < 0) & is_default),
        "mean_score_gap": F.avg(F.abs(probability - champion_probability)),
    }
    metrics = materialize(
        compute_labelled_performance(predictions, group_keys).select(
            *group_keys, "recall", "pr_auc"
        )
    )
    champion_metrics = (
        metrics.filter("slot = 0")
        .drop("slot")
        .toDF("snapshot_date", "champion_recall", "champion_pr_auc")
    )
    return (
        predictions.filter("slot > 0")
        .groupBy(*group_keys)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .join(metrics, group_keys)
        .join(champion_metrics, "snapshot_date")
        .select(
            slot_name([model.model_version for model in models]).alias("model_version"),
            *(
                "snapshot_date",
                *aggregates,
                "recall",
                "pr_auc",
                "champion_recall",
                "champion_pr_auc",
            ),
        )
    )
