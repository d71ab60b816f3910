"""Parquet tables that use a manifest as a commit marker to detect incomplete writes."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.functions.sql_text import identifier
from riskloom.operators.frames import collect_bounded, create_local_frame
from riskloom.sources import files

# Directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Short printable ASCII, excluding NULL_PARTITION and the ._COPYING_ suffix, which Spark skips as an incomplete copy.
PARTITION_VALUE_PATTERN = rf"\A(?!{NULL_PARTITION}\z)[ -~]{{0,64}}(?<!\._COPYING_)\z"
# Maximum number of concurrent partition writers per task, and the buffer size of each.
MAX_OPEN_FILES, OPEN_FILE_BYTES = 64, 8 << 20
# Number of leading rows sampled from an extract to estimate how well it is clustered by date.
PROBED_ROWS = 20_000


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent partition writers to avoid the pre-write sort. Beyond the limit, Spark falls back to sorting.

    The settings are session-wide, so enter this context once around concurrent writes, not inside each one.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES,
        "parquet.block.size": OPEN_FILE_BYTES,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class Table:
    """A Parquet directory that is committed by writing a manifest, ``_table.json``, after the data.

    A directory without a manifest is an interrupted write and is treated as missing. The manifest also stores
    the schema, so partition values keep their declared type and an empty table stays readable.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/_table.json"

    def manifest(self) -> dict:
        """Return the manifest, or an empty dict if the table is not committed."""
        return files.read_json(self.spark, self._manifest_path) or {}

    def exists(self) -> bool:
        """Return whether the table is committed."""
        return bool(self.manifest())

    def schema(self) -> StructType:
        """Return the stored schema, or raise ``MissingInputError`` if the table is not committed."""
        manifest = self.manifest()
        if not manifest:
            raise MissingInputError(f"The table {self.path} is missing or unfinished.")
        return StructType.fromJson(manifest["schema"])

    def read(self) -> DataFrame:
        """Read the table, preserving the column order it was written with."""
        schema = self.schema()
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .selectExpr(*map(identifier, schema.names))
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if it does not exist."""
        return (
            self.read() if self.exists() else create_local_frame(self.spark, [], schema)
        )

    def overwrite(
        self, df: DataFrame, clustered: bool = False, **metadata: object
    ) -> None:
        """Overwrite the whole table and store ``metadata`` in the manifest.

        Set ``clustered`` to skip the shuffle when ``df`` is already clustered by the partition columns.
        """
        self._write(df if clustered else self._rebalanced(df), "static")
        self.declare(df.schema, **metadata)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, creating the table if it does not exist."""
        if self.exists():
            self._write(self._rebalanced(df.to(self.schema().toNullable())), "dynamic")
        else:
            self.overwrite(df)

    def replace_content(self, df: DataFrame, partitions: Collection[tuple]) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``partitions``. Evaluates ``df`` twice."""
        self.replace_partitions(df)
        written_partitions = collect_bounded(
            df.select(*self.partition_by).distinct(), "partitions"
        )
        for values in set(partitions) - set(map(tuple, written_partitions)):
            subdir = "/".join(
                f"{name}={value or NULL_PARTITION}"
                for name, value in zip(self.partition_by, values)
            )
            df.drop(*self.partition_by).limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{subdir}"
            )

    def replace_dates(
        self, df: DataFrame, snapshot_dates: Collection[date | None]
    ) -> None:
        """Call :meth:`replace_content` for a table partitioned only by snapshot date."""
        self.replace_content(df, [(snapshot_date,) for snapshot_date in snapshot_dates])

    def create(self, schema: StructType) -> None:
        """Create an empty table, removing any files left by an incomplete write or an invalidated table."""
        if files.exists(self.spark, self.path):
            self._write(create_local_frame(self.spark, [], schema.toDDL()), "static")
        self.declare(schema)

    def declare(self, schema: StructType, **metadata: object) -> None:
        """Commit the table by writing a manifest with the given schema and metadata."""
        files.write_json(
            self.spark, self._manifest_path, {**metadata, "schema": schema.jsonValue()}
        )

    def retire(self) -> None:
        """Invalidate the table. Its data files remain, but it is treated as missing until it is rewritten."""
        if self.exists():
            files.write_json(self.spark, self._manifest_path, {})

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so each small partition is written as one file and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


class LandingTable(Table):
    """A table partitioned by its raw snapshot date, which can be any string.

    A value that is not a valid directory name would fail the whole write. Such rows are stored in the
    null partition, with the raw value kept in a separate column and restored on read. Each appended
    delivery gets its own directory, so an append never rewrites another delivery.
    """

    @staticmethod
    def stored_form(df: DataFrame) -> DataFrame:
        """Convert ``df`` to the storage layout, moving invalid partition values to ``_unfit_date``."""
        raw_date = F.col("snapshot_date")
        is_valid = raw_date.rlike(PARTITION_VALUE_PATTERN)
        return df.withColumns(
            {
                "snapshot_date": F.when(is_valid, raw_date),
                "_unfit_date": F.when(~is_valid, raw_date),
            }
        )

    def is_streamed(self) -> bool:
        """Return whether the table is a streaming file sink, whose readers see only the files in its metadata log."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def overwrite(
        self, df: DataFrame, clustered: bool = False, **metadata: object
    ) -> None:
        """Overwrite the whole table, shuffling only if the write would otherwise produce many small files."""
        df = self.stored_form(df)
        super().overwrite(df, clustered or self._fills_few_files(df), **metadata)

    @staticmethod
    def _fills_few_files(df: DataFrame) -> bool:
        """Estimate from the leading rows whether tasks have many rows but few dates. Affects only the file layout."""
        task_date_pairs = df.select(F.spark_partition_id(), "snapshot_date").take(
            PROBED_ROWS
        )
        return (
            len(task_date_pairs) == PROBED_ROWS
            and len(set(task_date_pairs)) < MAX_OPEN_FILES
        )

    def deliveries(self) -> list[str]:
        """Return the names of the appended deliveries."""
        return self.manifest().get("deliveries", [])

    def delivery(self, name: str) -> "LandingTable":
        """Return the named delivery as a separate table."""
        return LandingTable(
            self.spark, f"{self.path}/_deliveries/{name}", self.partition_by
        )

    def add(self, df: DataFrame, name: str, clustered: bool = False) -> None:
        """Append a delivery atomically, unless one with the same name already exists."""
        if name in self.deliveries():
            return
        if not self.exists():
            self.create(self.stored_form(df).schema)
        self.delivery(name).overwrite(df, clustered)
        self.declare(self.schema(), deliveries=[*self.deliveries(), name])

    def read(self, date_condition: Column | None = None) -> DataFrame:
        """Read the rows with their raw dates restored. ``date_condition`` filters the rows and prunes partitions."""
        predicate = F.lit(True) if date_condition is None else date_condition
        df = super().read().filter(predicate | F.isnull("snapshot_date"))
        df = df.withColumn("snapshot_date", F.coalesce("snapshot_date", "_unfit_date"))
        df = df.drop("_unfit_date").filter(predicate)
        for name in self.deliveries():
            df = df.unionByName(
                self.delivery(name).read(date_condition), allowMissingColumns=True
            )
        return df
