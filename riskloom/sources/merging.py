"""Merge-on-read tables whose upsert cost scales with the batch size rather than the table size."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.sources.tables import Table

# Number of parts at one level that are compacted into a single part at the next level.
FAN_IN = 8
MAX_ROWS_PER_TASK = 200_000


@dataclass(frozen=True, kw_only=True)
class MergeOnReadTable(Table):
    """A table that stores change batches alongside its base data and merges them at read time.

    ``combine`` reduces rows to one per key and must accept its own output. Each batch is written once, as a level-0
    part, and becomes visible when it is committed to the manifest. Tiered compaction merges each full level into
    the next, so a row is rewritten only a logarithmic number of times and a read merges few parts.
    If ``keys`` is set, merges repartition by those columns so that task size does not grow with the table.
    """

    combine: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ()

    def _combine_parts(
        self, stored_df: DataFrame, batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Combine stored rows with an optional batch, repartitioning large inputs by key first.

        Keys are unique within a part, so map-side aggregation would hold a task's entire input in memory.
        """
        df = stored_df if batch_df is None else batch_df.unionByName(stored_df)
        num_partitions = (
            math.ceil(stored_df.count() / MAX_ROWS_PER_TASK) if self.keys else 1
        )
        return self.combine(
            df.repartition(num_partitions, *self.keys) if num_partitions > 1 else df
        )

    def _folders(self, level: int, part_numbers: Iterable[int]) -> list[str]:
        # Rotate through 2 * FAN_IN directories to delay reuse, so reads that started before a compaction can finish.
        return [
            f"{self.path}/_parts/{level}-{number % (2 * FAN_IN)}"
            for number in part_numbers
        ]

    def _open_parts(self, batches: int, level: int) -> list[str]:
        """Return the paths of the uncompacted parts at ``level`` after the given number of batches."""
        num_parts = batches // FAN_IN**level
        return self._folders(level, range(num_parts - num_parts % FAN_IN, num_parts))

    def unmerged(self) -> DataFrame:
        """Return all stored rows, which may contain duplicate keys. Filter by key before combining them."""
        batches, base_df = self.manifest().get("batches", 0), super().read()
        part_paths = [
            path
            for level in range(batches.bit_length())
            for path in self._open_parts(batches, level)
        ]
        return (
            base_df.union(self.spark.read.schema(base_df.schema).parquet(*part_paths))
            if part_paths
            else base_df
        )

    def read(self) -> DataFrame:
        """Return one row per key. Filters on key columns are pushed down below the merge."""
        return (
            self._combine_parts(self.unmerged())
            if self.manifest().get("batches")
            else super().read()
        )

    def has_merged(self, writer_id: str, batch_id: int) -> bool:
        """Return whether the writer has already committed this batch. Batch IDs must increase for each writer."""
        return self.manifest().get("writers", {}).get(writer_id, -1) >= batch_id

    def merge(self, df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Merge a batch exactly once, even if it is replayed or an earlier attempt failed partway through."""
        if self.has_merged(writer_id, batch_id):
            return
        df = self.combine(df)
        if not self.exists():
            self.create(df.schema)
        manifest, schema = self.manifest(), self.schema()
        batches = manifest.get("batches", 0)
        level = 0
        parts_to_compact = []
        while (batches + 1) % FAN_IN ** (level + 1) == 0:
            parts_to_compact += self._open_parts(batches, level)
            level += 1
        if parts_to_compact:
            df = self._combine_parts(
                self.spark.read.schema(schema).parquet(*parts_to_compact), df
            )
        df.write.mode("overwrite").parquet(
            *self._folders(level, [batches // FAN_IN**level])
        )
        self.declare(
            schema,
            batches=batches + 1,
            writers=manifest.get("writers", {}) | {writer_id: batch_id},
        )
