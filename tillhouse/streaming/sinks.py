"""Append and `foreachBatch` streaming sinks, with checkpoint and trigger configuration."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources import files
from tillhouse.sources.tables import LayoutConflict, Table


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    `every` is an interval such as "2 minutes". If unset, the query processes all available data
    and then stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


def validate_checkpoint_continuity(table: Table, schedule: Schedule) -> None:
    """Reject a new checkpoint for an existing table, since batch IDs would restart from 0."""
    if table.exists() and not files.exists(
        table.spark, f"{schedule.checkpoint}/offsets"
    ):
        raise LayoutConflict(
            f"{table.path} was not written under {schedule.checkpoint}"
        )


def start_append_stream(
    df: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append a stream to a table. The sink's commit log guarantees exactly-once output."""
    validate_checkpoint_continuity(table, schedule)
    output_df = table.clustered(
        df if table.schema is None else df.select(*table.schema.names)
    )
    return schedule.writer(output_df).start(
        table.path, table.format, partitionBy=table.partition_by
    )


def start_foreach_batch_stream(
    df: DataFrame, write_batch: Callable[[DataFrame, int], object], schedule: Schedule
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID.

    `write_batch` must be idempotent because the last batch may be replayed.
    """
    return schedule.writer(df).foreachBatch(write_batch).start()
