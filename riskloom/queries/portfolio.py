"""Access to a lender's Parquet tables and the DataFrames derived from them."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom import policy
from riskloom.jobs.medallion import write_gold
from riskloom.models.bank import ModelBank, read_champion, read_models
from riskloom.models.saved import SavedModel
from riskloom.operators.joins import MAX_FILTERED_KEYS, build_key_filter
from riskloom.plans import (
    drift,
    evaluation,
    features,
    loans,
    monitoring,
    quality,
    silver,
)
from riskloom.session import run_concurrently
from riskloom.sources import files, schemas
from riskloom.sources.datamart import Datamart
from riskloom.sources.scratch import materialize


class Portfolio:
    """Reader for a directory of ``<name>.parquet`` tables. Derived DataFrames are built lazily, once per instance.

    A missing table raises an error unless ``missing_as_empty`` is set. When there are at most ``max_broadcast_keys``
    applications, their join keys are broadcast as a Bloom filter to prefilter the sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        missing_as_empty: bool = False,
        max_broadcast_keys: int = MAX_FILTERED_KEYS,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.missing_as_empty = missing_as_empty
        self.max_broadcast_keys = max_broadcast_keys

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        path = f"{self.data_dir}/{name}.parquet"
        read_as_empty = self.missing_as_empty and not files.exists(self.spark, path)
        return self.spark.read.schema(schema).parquet(
            *([] if read_as_empty else [path])
        )

    def raw(self, source: str) -> DataFrame:
        """Read a raw source table with all columns as strings."""
        return self._table(
            f"raw_{source}", schemas.build_string_schema(schemas.SOURCE_COLUMNS[source])
        )

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all raw tables, keyed by source name."""
        return {source: self.raw(source) for source in schemas.SOURCES}

    def conformed(self, source: str) -> DataFrame:
        """Return a source's typed rows before deduplication."""
        return silver.conform(self.raw(source), source)

    def silver(self, source: str) -> DataFrame:
        """Build the Silver table for a source."""
        return silver.build_silver_table(self.raw(source), source)

    def silver_tables(
        self, sources: Iterable[str] = schemas.SOURCES
    ) -> dict[str, DataFrame]:
        """Build the Silver tables for ``sources``, keyed by source name."""
        return {source: self.silver(source) for source in sources}

    @cached_property
    def score_log(self) -> DataFrame:
        """The scores logged by deployed models."""
        return self._table("score_log", schemas.SCORE_LOG_SCHEMA)

    @cached_property
    def champion_score_log(self) -> DataFrame:
        """The champion scores logged by the serving system."""
        return self._table("champion_score_log", schemas.SCORE_LOG_SCHEMA)

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate models from the latest challenger search."""
        return self._table("model_candidates", schemas.MODEL_CANDIDATES_SCHEMA)

    @cached_property
    def versions(self) -> DataFrame:
        """The saved model versions."""
        return self._table("model_bank", schemas.MODEL_VERSIONS_SCHEMA)

    @cached_property
    def inputs(self) -> DataFrame:
        """The inputs of the saved model versions."""
        return self._table("model_inputs", schemas.MODEL_INPUTS_SCHEMA)

    def champion(self) -> SavedModel:
        """Load the most recently promoted model version."""
        return read_champion(self.versions, self.inputs)

    def models(self, condition: str) -> list[SavedModel]:
        """Load the saved model versions that match a SQL condition."""
        return read_models(self.versions.filter(condition), self.inputs)

    def working_bank(self) -> ModelBank:
        """Create a scratch model bank seeded with a copy of the saved model versions."""
        bank = ModelBank.scratch(self.spark)
        bank.adopt(self.versions, self.inputs)
        return bank

    @cached_property
    def book(self) -> DataFrame:
        """The materialized loan book: all applications with their labels."""
        return materialize(loans.build_loan_book(self.conformed("lms")))

    @property
    def labels(self) -> DataFrame:
        """The label store, built from the loan book if already materialized, otherwise from the LMS source."""
        return loans.labels(
            self.book
            if "book" in vars(self)
            else loans.build_loan_book(self.conformed("lms"))
        )

    @cached_property
    def split_loans(self) -> DataFrame:
        """The loans assigned to a data split."""
        return loans.with_split(self.book)

    def coverage(self, end: date | None = policy.MODELLING_END) -> DataFrame:
        """Compute each feature source's monthly coverage of applications up to ``end``."""
        sources = {source: self.conformed(source) for source in schemas.FEATURE_SOURCES}
        return quality.compute_source_coverage(
            loans.get_applications(self.conformed("lms"), end=end), sources
        )

    def _feature_sources(self, applications: DataFrame) -> list[DataFrame]:
        """Build the feature sources, prefiltering on the applications' join keys to avoid cleaning unused rows."""
        key_filter = build_key_filter(
            applications, silver.CUSTOMER_MONTH_KEY, self.max_broadcast_keys
        )
        join_keys = list(map(silver.cleaned, silver.CUSTOMER_MONTH_KEY))
        tables = {
            name: silver.build_silver_table(key_filter(self.raw(name), join_keys), name)
            for name in schemas.FEATURE_SOURCES
        }
        return features.build_customer_features(tables)

    def features_of(self, split_loans: DataFrame) -> DataFrame:
        """Build the feature store rows for a materialized subset of the split loans."""
        return features.feature_store(split_loans, self._feature_sources(split_loans))

    def features_where(self, condition: Column) -> DataFrame:
        """Build the feature store rows for the applications that match ``condition``."""
        applications = self.book.filter(condition)
        split_loans, sources = run_concurrently(
            self.spark,
            [lambda: self.split_loans, lambda: self._feature_sources(applications)],
        )
        return features.feature_store(split_loans.filter(condition), sources)

    @cached_property
    def features(self) -> DataFrame:
        """The feature store."""
        return self.features_where(loans.start_year() >= policy.DEVELOPMENT_YEAR)

    @cached_property
    def development_features(self) -> DataFrame:
        """The feature store rows in the train, validation and test splits."""
        return self.features_where(loans.start_year() == policy.DEVELOPMENT_YEAR)

    @cached_property
    def train_features(self) -> DataFrame:
        """The feature store rows in the train split."""
        return self.development_features.filter("data_split = 'train'")

    def features_and_models(self, condition: str) -> tuple[DataFrame, list[SavedModel]]:
        """Concurrently build the feature store and load the model versions that match a SQL condition."""
        return tuple(
            run_concurrently(
                self.spark, [lambda: self.features, lambda: self.models(condition)]
            )
        )

    def features_for(self, models: Sequence[SavedModel]) -> DataFrame:
        """Return the feature store, dropping feature columns not used by any of ``models``."""
        used_columns = {
            model_input.source_column
            for model in models
            for model_input in model.inputs
        }
        unused_columns = set(self.features.columns).difference(
            used_columns, features.NON_FEATURE_COLUMNS
        )
        return self.features.drop(*unused_columns)

    def gold_datamart(self, model_store: bool = True) -> Datamart:
        """Write the Gold stores to a scratch datamart and return it."""
        mart = Datamart.scratch(self.spark)
        write_gold(mart, self.features, self.labels, model_store)
        return mart

    @cached_property
    def holdout_scores(self) -> DataFrame:
        """The valid holdout scores from the latest challenger search, joined with labels."""
        scores = self._table("holdout_scores", schemas.HOLDOUT_SCORES_SCHEMA)
        return evaluation.join_scores_with_labels(scores, self.candidates, self.labels)

    @cached_property
    def evaluation(self) -> DataFrame:
        """The evaluation table for the latest challenger search."""
        return evaluation.evaluate_candidates(self.holdout_scores, self.candidates)

    @cached_property
    def predictions(self) -> DataFrame:
        """The latest prediction per model version and loan in the score log."""
        return monitoring.get_current_predictions(self.score_log, self.versions)

    @cached_property
    def monitoring_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The inputs to the monitoring table: materialized predictions, labels and model versions."""
        predictions, loan_book = run_concurrently(
            self.spark, [lambda: materialize(self.predictions), lambda: self.book]
        )
        return predictions, loans.labels(loan_book), self.versions

    @cached_property
    def monitoring(self) -> DataFrame:
        """The monitoring table for the model versions in the score log."""
        return monitoring.build_monitoring_table(*self.monitoring_inputs)

    @cached_property
    def feature_drift(self) -> DataFrame:
        """The feature drift table for current and former champions."""
        return drift.compute_model_input_drift(*self.features_and_models("promoted"))
