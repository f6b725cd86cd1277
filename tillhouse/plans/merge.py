"""Apply numbered batches to tables exactly once, even if a job is interrupted."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import cached
from tillhouse.sources import files
from tillhouse.sources.tables import Table

COMPACTION_INTERVAL = 4


@dataclass(frozen=True)
class Journal:
    """Commit log with one marker file per completed batch. Batch IDs are sequential from 0."""

    spark: SparkSession = field(repr=False)
    folder: str

    def next_number(self) -> int:
        return files.count_matches(self.spark, f"{self.folder}/*")

    def has_finished(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/{batch_id}")

    def finish(self, batch_id: int) -> None:
        files.create_marker(self.spark, f"{self.folder}/{batch_id}")


@dataclass(frozen=True)
class Staging:
    """Staging directory for the latest batch, so that a retry reads identical rows."""

    spark: SparkSession = field(repr=False)
    folder: str

    def holds(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.folder}/_change-{batch_id}")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder)

    def keep(self, batch_id: int, build_batch: Callable[[], DataFrame]) -> DataFrame:
        """Build and stage a batch unless it is already staged, and return the staged rows."""
        if self.holds(batch_id):
            return self.read()
        staged_df = Table(self.spark, self.folder).store(build_batch())
        files.create_marker(self.spark, f"{self.folder}/_change-{batch_id}")
        return staged_df


@dataclass(frozen=True)
class TotalsMerge:
    """Merges numbered batches into a table, overwriting only the affected partitions.

    `combine` aggregates existing rows and batch rows, which share a schema, into one row per
    group. Its result is written to `staging` before any partition is overwritten. This makes
    retrying the latest batch idempotent: either the table is unchanged and the merge is
    recomputed, or the result is already staged and is copied into the table again.
    """

    table: Table
    staging: str
    combine: Callable[[DataFrame], DataFrame]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the next batch or resume the latest one. Compatible with `foreachBatch`."""

        def build_merged() -> DataFrame:
            return self.table.clustered(self.combine(self._with_stored_rows(batch_df)))

        staging = Staging(self.table.spark, self.staging)
        if self.table.partition_by is None:
            self.table.overwrite(staging.keep(batch_id, build_merged))
        else:
            with cached(batch_df):
                self.table.overwrite_partitions(staging.keep(batch_id, build_merged))

    def _with_stored_rows(self, batch_df: DataFrame) -> DataFrame:
        if not self.table.exists():
            return batch_df
        if self.table.partition_by is None:
            return self.table.read().unionByName(batch_df)
        return self.table.read_folders(self.table.folders_of(batch_df)).unionByName(
            batch_df
        )


class AppendOnlySet(TotalsMerge):
    """Appends batches to a partitioned table that tolerates duplicate rows.

    The affected partitions are periodically compacted with `combine` to limit the file count.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % COMPACTION_INTERVAL:
            self.table.append(self.table.clustered(batch_df))
        else:
            super().apply(batch_df, batch_id)
