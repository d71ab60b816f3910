"""Model store for saved versions, the champion pointer and the registry of the latest promotion decision."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.models.inputs import ModelInput
from riskloom.models.saved import SavedModel
from riskloom.operators.frames import collect_bounded, create_local_frame
from riskloom.sources import files, schemas
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)

VERSIONS_SCHEMA = f"""
    {schemas.MODEL_VERSIONS_SCHEMA}, base_model_name string, feature_set_name string, hyperparameters string,
    random_seed int, baseline_precision double, baseline_roc_auc double, classifier_path string
"""
INPUTS_SCHEMA = f"{schemas.MODEL_INPUTS_SCHEMA}, vocabulary array<string>, position int"
VERSION_FORMAT = "%Y%m%dT%H%M%SZ"


def read_models(versions_df: DataFrame, inputs_df: DataFrame) -> list[SavedModel]:
    """Build models from the versions and inputs tables, oldest first."""
    metadata = {
        row.model_version: row.asDict()
        for row in collect_bounded(versions_df, "model versions")
    }
    rows = collect_bounded(
        inputs_df.filter(F.col("model_version").isin(list(metadata))), "model inputs"
    )
    inputs_by_version: dict[str, list[ModelInput]] = {
        version: [] for version in metadata
    }
    for record in sorted(
        (row.asDict() for row in rows),
        key=lambda row: (row.get("position"), row["feature_name"]),
    ):
        record.pop("position", None)
        inputs_by_version[record.pop("model_version")].append(ModelInput(**record))
    return [
        SavedModel(**metadata[version], inputs=inputs_by_version[version])
        for version in sorted(metadata)
    ]


def get_latest_promoted(versions_df: DataFrame) -> DataFrame:
    """Return the row for the latest promoted version."""
    return versions_df.filter("promoted").orderBy(F.desc("model_version")).limit(1)


def read_champion(versions_df: DataFrame, inputs_df: DataFrame) -> SavedModel:
    """Return the latest promoted model, raising ``MissingInputError`` if there is none."""
    models = read_models(get_latest_promoted(versions_df), inputs_df)
    if not models:
        raise MissingInputError("No model version has been promoted to champion.")
    return models[0]


class ModelBank:
    """Directory-backed store of model versions. Each version is fully written before it is referenced."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = Table(spark, f"{root}/versions", ("model_version",))
        self.inputs = Table(spark, f"{root}/inputs", ("model_version",))
        self.pointer_path = f"{root}/champion.json"
        self.registry_path = f"{root}/registry.json"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ModelBank":
        """Create an empty, temporary bank that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "model-bank"))

    def adopt(self, versions_df: DataFrame, inputs_df: DataFrame) -> None:
        """Import models from tables. The latest promoted one becomes champion if there is no usable champion."""
        models = read_models(versions_df, inputs_df)
        self._record(models)
        promoted = [model for model in models if model.promoted]
        if promoted and self.working_champion() is None:
            self.point_to(promoted[-1].model_version)
            self.write_registry(self.deployment(vars(promoted[-1])))

    def next_version(self) -> str:
        """Generate a version from the current UTC time, adjusted if needed to sort after all saved versions."""
        version = datetime.now(UTC).strftime(VERSION_FORMAT)
        latest = (
            self.versions.read().agg(F.max("model_version")).first()[0]
            if self.versions.exists()
            else None
        )
        if latest is None or latest < version:
            return version
        try:
            return (
                datetime.strptime(latest, VERSION_FORMAT) + timedelta(seconds=1)
            ).strftime(VERSION_FORMAT)
        except ValueError:
            # Imported versions may not follow the timestamp format.
            return f"{latest}-{version}"

    def save(self, model: SavedModel) -> None:
        """Save a version with its classifier, ordered inputs, settings and baselines."""
        if model.classifier is not None:
            model = replace(
                model,
                classifier_path=f"classifiers/{model.model_name}_{model.model_version}",
            )
            PipelineModel([model.classifier]).save(
                f"{self.root}/{model.classifier_path}"
            )
        self._record([model])

    def load(self, version: str) -> SavedModel:
        """Load a version, raising ``MissingInputError`` if it or its saved classifier is missing."""
        models = self.describe(F.col("model_version") == version)
        if not models:
            raise MissingInputError(
                f"The model bank {self.root} has no version {version}."
            )
        (model,) = models
        if model.classifier_path is None:
            return model
        if not files.exists(self.spark, f"{self._path(model)}/metadata"):
            raise MissingInputError(
                f"The classifier of version {version} is missing from {self._path(model)}."
            )
        return replace(
            model, classifier=PipelineModel.load(self._path(model)).stages[0]
        )

    def _path(self, model: SavedModel) -> str:
        return f"{self.root}/{model.classifier_path or f'inputs/model_version={model.model_version}'}"

    def path_of(self, version: str) -> str | None:
        """Return the path to a version's classifier or coefficients, or None if the version is not in the bank."""
        models = (
            self.describe(F.col("model_version") == version)
            if self.versions.exists()
            else []
        )
        return self._path(models[0]) if models else None

    def deployment(self, model: Mapping) -> dict:
        """Build the registry entries for the deployed model. A scores-only model has no path."""
        path = self.path_of(model["model_version"])
        return {
            "champion_model": model["model_name"],
            "champion_model_family": model["model_family"],
            "model_version": model["model_version"],
            "decision_threshold": model["decision_threshold"],
            "champion_model_path": path,
            "champion_is_scores_only": path is None,
        }

    def describe(self, condition: Column) -> list[SavedModel]:
        """Return matching versions with their inputs and baselines, without loading their classifiers."""
        return read_models(self.versions.read().filter(condition), self.inputs.read())

    def has_pointer(self) -> bool:
        """Return whether the champion pointer file exists."""
        return files.exists(self.spark, self.pointer_path)

    def working_champion(self) -> SavedModel | None:
        """Return the champion if it can be loaded and used for scoring, otherwise None."""
        if not self.has_pointer():
            return None
        try:
            champion = self.champion()
        except MissingInputError as error:
            log.warning("The champion cannot be loaded. %s", error)
            return None
        return champion if champion.can_score else None

    def champion_version(self) -> str:
        """Return the champion's version, raising ``MissingInputError`` if the pointer file is missing."""
        pointer = files.read_json(self.spark, self.pointer_path)
        if pointer is None:
            raise MissingInputError(
                f"The model bank {self.root} has no champion. Train one first."
            )
        return pointer["model_version"]

    def champion(self) -> SavedModel:
        """Load the current champion model."""
        return self.load(self.champion_version())

    def point_to(self, version: str) -> None:
        """Set the champion pointer to the given version."""
        files.write_json(self.spark, self.pointer_path, {"model_version": version})

    def registry(self) -> dict | None:
        """Read the record of the latest promotion decision, or return None if there is none."""
        return files.read_json(self.spark, self.registry_path)

    def write_registry(self, registry: dict) -> None:
        """Overwrite the record of the latest promotion decision."""
        files.write_json(self.spark, self.registry_path, registry)

    def _record(self, models: Sequence[SavedModel]) -> None:
        input_records = [
            asdict(model_input)
            | {"model_version": model.model_version, "position": position}
            for model in models
            for position, model_input in enumerate(model.inputs)
        ]
        self.inputs.replace_partitions(
            create_local_frame(self.spark, input_records, INPUTS_SCHEMA)
        )
        self.versions.replace_partitions(
            create_local_frame(
                self.spark, [vars(model) for model in models], VERSIONS_SCHEMA
            )
        )
