"""Feature drift: each model input's monthly characteristic stability index (CSI)."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import stability
from riskloom.models.inputs import with_input_values
from riskloom.models.saved import SavedModel
from riskloom.operators import binning
from riskloom.operators.frames import create_local_frame, melt, slot_name
from riskloom.operators.ordered import approximate_percentiles
from riskloom.plans.features import get_numeric_features, get_categorical_features
from riskloom.plans.monitoring import VERSION_MONTH_KEY
from riskloom.sources.schemas import column_names
from riskloom.sources.scratch import materialize

DRIFT_SCHEMA = """
    model_version string, snapshot_date date, feature_name string, model_name string, csi double,
    drift_status string, baseline_mean double, current_mean double, baseline_stddev double, current_stddev double
"""
_SAVED_BASELINE_SCHEMA = """
    slot int, model_version string, model_name string, feature_name string, baseline_mean double,
    baseline_stddev double, baseline_cuts array<double>, baseline_shares array<double>
"""


def fit_baselines(train: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute decile bins, bin shares, mean and standard deviation per ``slot`` of the training ``input_values``."""
    return (
        binning.fit_baselines(melt(train, [], F.col("input_values")), ["slot"])
        .withColumn("feature_name", slot_name(feature_names))
        .withColumn(
            "baseline_shares",
            F.transform("bin_counts", lambda count: count / F.col("value_count")),
        )
        .withColumnsRenamed(
            {
                "cuts": "baseline_cuts",
                "mean": "baseline_mean",
                "stddev": "baseline_stddev",
            }
        )
    )


def explode_baseline_bins(baselines: DataFrame) -> DataFrame:
    """Explode the output of :func:`fit_baselines` to one row per feature and bin."""
    return binning.explode_bins(
        baselines.withColumnRenamed("baseline_cuts", "cuts")
    ).select(
        *("feature_name", "bin_number", "lower_edge", "upper_edge"),
        F.col("bin_count").alias("value_count"),
        *("share", "baseline_mean", "baseline_stddev"),
    )


def approximate_deciles(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate decile cut points with exact cumulative counts, skipping columns that have no values."""
    values = melt(train, [], columns)
    percentiles = approximate_percentiles(values, ["slot"], range(10, 100, 10))
    cuts = materialize(percentiles.select("slot", F.col("percentiles").alias("cuts")))
    cumulative_count = F.aggregate(
        F.slice("bin_counts", 1, F.col("bin_number")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return (
        binning.explode_bins(binning.compute_histogram(values, cuts, ["slot"]))
        .filter(F.isnotnull("upper_edge"))
        .select(
            slot_name(columns).alias("feature_name"),
            F.col("bin_number").alias("decile"),
            "value_count",
            F.col("upper_edge").alias("cut_value"),
            cumulative_count.alias("count_at_or_below"),
            (cumulative_count / F.col("value_count")).alias("cumulative_share"),
        )
    )


def compute_monthly_drift(loans: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute monthly CSI and summary statistics for all ``input_values`` in one scan, alongside their baselines."""
    values = melt(loans, ["snapshot_date"], F.col("input_values"))
    baselines = baselines.drop(
        "row_count", "value_count", "bin_counts"
    ).withColumnRenamed("baseline_cuts", "cuts")
    csi = stability.stability_index(
        F.col("bin_counts"), F.col("value_count"), F.col("baseline_shares")
    )
    return (
        binning.compute_histogram(values, baselines, ["slot"], ["snapshot_date"])
        .withColumn("csi", F.when(F.col("value_count") > 0, csi))
        .withColumn("drift_status", stability.drift_status(F.col("csi")))
        .withColumnsRenamed(
            {
                "value_count": "loan_count",
                "mean": "current_mean",
                "stddev": "current_stddev",
            }
        )
    )


def compute_model_input_drift(
    features: DataFrame, models: Sequence[SavedModel]
) -> DataFrame:
    """Build the feature drift table, comparing each model's preprocessed inputs with their saved baselines."""
    inputs = [(model, model_input) for model in models for model_input in model.inputs]
    baselines = [
        asdict(model_input)
        | {
            "slot": slot,
            "model_version": model.model_version,
            "model_name": model.model_name,
        }
        for slot, (model, model_input) in enumerate(inputs)
    ]
    loans = with_input_values(features, [model_input for _, model_input in inputs])
    drift = compute_monthly_drift(
        loans,
        create_local_frame(features.sparkSession, baselines, _SAVED_BASELINE_SCHEMA),
    )
    return drift.select(*column_names(DRIFT_SCHEMA))


def find_root_causes(features: DataFrame, model: SavedModel) -> DataFrame:
    """Attribute each input's monthly drift to missing (imputed) values or to a shift in its non-null values.

    Relative to the training set, ``missing_csi`` measures drift in the null rate and ``present_csi`` drift in the
    non-null values; the larger determines ``cause``. ``features`` is read twice, so pass a stored feature store.
    """
    not_null_by_column = {
        name: F.isnotnull(name)
        for name in [
            *get_numeric_features(features),
            *get_categorical_features(features),
        ]
    }
    not_null_mask = F.array(
        *[
            not_null_by_column.get(model_input.source_column, F.lit(False))
            for model_input in model.inputs
        ]
    ).cast("array<boolean>")
    observed_values = F.zip_with(
        "input_values",
        not_null_mask,
        lambda value, is_present: F.when(is_present, value),
    )
    feature_names = [model_input.feature_name for model_input in model.inputs]
    loans = with_input_values(features, model.inputs)
    # Count every loan in its own month. Training loans also count under a null month, which is the baseline.
    month_keys = F.array_append(F.array("snapshot_date"), F.lit(None))
    loans = loans.withColumn(
        "month",
        F.explode(
            F.slice(month_keys, 1, 1 + (F.col("data_split") == "train").cast("int"))
        ),
    )

    cuts = [
        {"slot": slot, "cuts": model_input.baseline_cuts}
        for slot, model_input in enumerate(model.inputs)
    ]
    cuts = create_local_frame(
        features.sparkSession, cuts, "slot int, cuts array<double>"
    )
    histograms = binning.compute_histogram(
        melt(loans, ["month"], observed_values), cuts, ["slot"], ["month"]
    )
    histograms = materialize(
        histograms.withColumn(
            "missing_share", F.expr("(row_count - value_count) / row_count")
        )
    )
    baselines = histograms.filter(F.isnull("month")).select(
        "slot",
        F.col("missing_share").alias("train_missing_share"),
        F.expr(
            "if(value_count > 0, transform(bin_counts, count -> count / value_count), NULL)"
        ).alias("train_shares"),
    )

    null_rate = F.col("missing_share")
    train_null_rate = F.col("train_missing_share")
    present_csi = stability.stability_index(
        F.col("bin_counts"), F.col("value_count"), F.col("train_shares")
    )
    csi_components = histograms.join(baselines, "slot").select(
        *(
            F.col("month").alias("snapshot_date"),
            slot_name(feature_names).alias("feature_name"),
            null_rate,
            train_null_rate,
        ),
        (
            stability.stability_term(null_rate, train_null_rate)
            + stability.stability_term(1 - null_rate, 1 - train_null_rate)
        ).alias("missing_csi"),
        F.when(F.col("value_count") > 0, present_csi).alias("present_csi"),
    )
    cause = (
        F.when(F.col("drift_status") == stability.STABLE, "none")
        .when(F.round("present_csi", 9) >= F.round("missing_csi", 9), "changed_values")
        .otherwise("missing_values")
    )
    statuses = compute_model_input_drift(features, [model]).select(
        "snapshot_date", "feature_name", "drift_status"
    )
    return statuses.join(csi_components, ["snapshot_date", "feature_name"]).withColumn(
        "cause", cause
    )


def with_drift_counts(monitoring: DataFrame, drift: DataFrame) -> DataFrame:
    """Add counts of inputs with significant and watch drift status for each model version and month."""
    statuses = {
        "significant_feature_count": stability.SIGNIFICANT,
        "watch_feature_count": stability.WATCH,
    }
    counts = drift.groupBy(*VERSION_MONTH_KEY).agg(
        *[
            F.count_if(F.col("drift_status") == status).alias(name)
            for name, status in statuses.items()
        ]
    )
    return monitoring.join(counts, list(VERSION_MONTH_KEY), "left").fillna(
        0, list(statuses)
    )
