"""Storage paths and partitioning of the datamart tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.loans import first_milestones
from riskloom.plans.silver import deduplicate
from riskloom.sources.merging import MergeOnReadTable
from riskloom.sources.schemas import SOURCES
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import LandingTable, Table


class Datamart:
    """The Bronze, Silver, Gold and live (streaming) tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, *partition_by: str) -> Table:
            return Table(spark, f"{root}/{name}", partition_by)

        self.spark = spark
        self.root = root

        partition_columns = ("snapshot_date",)
        self.bronze = {
            source: LandingTable(spark, f"{root}/bronze/{source}", partition_columns)
            for source in SOURCES
        }
        self.silver = {
            name: MergeOnReadTable(
                spark,
                f"{root}/silver/{name}",
                partition_columns,
                combine=partial(deduplicate, source=name),
            )
            for name in SOURCES
        }
        self.audit_log_path = f"{root}/silver/cleaning_audit_log"
        self.audited_deliveries_path = f"{self.audit_log_path}/_deliveries.json"
        self.loan_milestones = MergeOnReadTable(
            spark, f"{root}/silver/loan_milestones", combine=first_milestones
        )
        self.journal_path = f"{root}/load_journal.json"

        self.feature_store = make_table(
            "gold/feature_store", "data_split", "snapshot_date"
        )
        self.label_store = make_table("gold/label_store", "snapshot_date")
        self.model_feature_store = make_table(
            "gold/model_feature_store", "data_split", "snapshot_date"
        )
        self.gold = {
            "feature_store": self.feature_store,
            "label_store": self.label_store,
            "model_feature_store": self.model_feature_store,
        }
        self.layers = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        self.numeric_stats = make_table("gold/preprocessing_metadata/numeric_stats")
        self.category_mappings = make_table(
            "gold/preprocessing_metadata/categorical_mappings"
        )

        self.evaluation = make_table("gold/model_evaluation")
        self.predictions = make_table("gold/model_predictions", "snapshot_date")
        self.monitoring = make_table("gold/model_monitoring", "snapshot_date")
        self.feature_drift = make_table(
            "gold/feature_drift_monitoring", "snapshot_date"
        )
        self.governance_review = make_table("gold/governance_review")
        self.score_baseline = make_table("gold/baselines/scores")
        self.feature_baselines = make_table("gold/baselines/features")
        self.dashboard_path = f"{root}/reports/dashboard.json"

    def live_table(
        self, name: str, combine: Callable[[DataFrame], DataFrame], *keys: str
    ) -> MergeOnReadTable:
        """Return a merge-on-read table maintained by a streaming query."""
        return MergeOnReadTable(
            self.spark, f"{self.root}/live/{name}", combine=combine, keys=keys
        )

    def batch_sources(self) -> list[str]:
        """Return the sources loaded from batch extracts rather than streamed into Bronze."""
        return [
            source for source, table in self.bronze.items() if not table.is_streamed()
        ]

    def deliveries(self) -> dict[str, list[str]]:
        """Return the deliveries ingested into each Bronze table."""
        return {source: table.deliveries() for source, table in self.bronze.items()}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Datamart":
        """Create an empty temporary datamart that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "datamart"))
