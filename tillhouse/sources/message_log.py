"""Message log backed by a Kafka topic or a Parquet directory with the same schema."""

import json
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, pmod, xxhash64

from tillhouse.operators.messages import order_id
from tillhouse.operators.offsets import OffsetRanges, within_offsets
from tillhouse.operators.sequences import running_totals
from tillhouse.schemas import MESSAGE
from tillhouse.session import materialize
from tillhouse.sources.tables import Table

# Number of buckets per log partition, used to assign offsets to new messages in parallel.
OFFSET_ASSIGNMENT_BUCKETS = 4096

MAX_OFFSET = 2**63 - 1


class MessageLog(Protocol):
    """Interface for reading and publishing messages with the `schemas.MESSAGE` schema."""

    def exists(self) -> bool:
        """Return whether the log exists."""

    def read(self, ranges: OffsetRanges | None = None) -> DataFrame:
        """Read all messages, or only those in `ranges`. Missing offsets are skipped."""

    def stream(self) -> DataFrame:
        """Read the log as a stream, starting from the earliest offset."""

    def read_after(self, known_offsets: OffsetRanges) -> DataFrame:
        """Read the messages appended after `known_offsets`."""

    def publish(self, messages: DataFrame, known_offsets: OffsetRanges) -> int:
        """Append rows of `value` and `headers` after `known_offsets` and return the row count."""


@dataclass(frozen=True)
class FolderLog:
    """A log stored as Parquet files, such as a topic export. Supports one publisher at a time."""

    spark: SparkSession = field(repr=False)
    path: str
    partitions: int = 3
    files_per_batch: int = 1000

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, MESSAGE)

    def exists(self) -> bool:
        return self.table.exists()

    def read(self, ranges: OffsetRanges | None = None) -> DataFrame:
        messages = self.table.read()
        return messages if ranges is None else messages.filter(within_offsets(ranges))

    def stream(self) -> DataFrame:
        return self.table.stream(maxFilesPerTrigger=self.files_per_batch)

    def _ends(self, ranges: OffsetRanges) -> list[int]:
        num_partitions = max(self.partitions, max(ranges, default=0) + 1)
        return [ranges[p].stop if p in ranges else 0 for p in range(num_partitions)]

    def read_after(self, known_offsets: OffsetRanges) -> DataFrame:
        return self.read(
            {
                p: range(end, MAX_OFFSET)
                for p, end in enumerate(self._ends(known_offsets))
            }
        )

    def publish(self, messages: DataFrame, known_offsets: OffsetRanges) -> int:
        end_offsets = self._ends(known_offsets)
        bucket = pmod(
            xxhash64("headers"), lit(len(end_offsets) * OFFSET_ASSIGNMENT_BUCKETS)
        ).cast("int")
        bucketed_df = messages.select("*", order_id(), bucket.alias("lane"))
        # Offset assignment scans the messages twice, so materialize to run the order lookups once.
        bucketed_df = materialize(
            bucketed_df.withColumn("partition", col("lane") % len(end_offsets)),
            "messages",
        )
        increments = {"number": lit(1)}
        numbered_df = running_totals(
            bucketed_df, ["partition"], "lane", ["commande_id"], increments
        )
        offset = lit(end_offsets)[col("partition")] + col("number") - 1
        return self.table.append(
            numbered_df.withColumns(
                {"offset": offset, "timestamp": current_timestamp()}
            )
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires the `spark-sql-kafka-0-10` package.

    Spark's Kafka writes are at-least-once: a retried task resends its messages.
    """

    spark: SparkSession = field(repr=False)
    brokers: str
    topic: str
    records_per_task: int = 1_000_000
    records_per_batch: int = 100_000_000

    def exists(self) -> bool:
        return True

    def read_options(self, ranges: OffsetRanges | None = None) -> dict[str, str]:
        """Build the Kafka connector options for reading the whole topic, or only `ranges`."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "includeHeaders": "true",
            "failOnDataLoss": "false",
            # Without this, read parallelism is limited to one task per Kafka partition.
            "maxRecordsPerPartition": str(self.records_per_task),
        }
        if ranges is None:
            return options | {"subscribe": self.topic, "startingOffsets": "earliest"}
        nonempty = {p: r for p, r in sorted(ranges.items()) if r}
        return options | {
            "assign": json.dumps({self.topic: list(nonempty)}),
            "startingOffsets": json.dumps(
                {self.topic: {p: r.start for p, r in nonempty.items()}}
            ),
            "endingOffsets": json.dumps(
                {self.topic: {p: r.stop for p, r in nonempty.items()}}
            ),
        }

    def read(self, ranges: OffsetRanges | None = None) -> DataFrame:
        if ranges is not None and not any(ranges.values()):
            return self.read().limit(0)
        reader = self.spark.read.format("kafka").options(**self.read_options(ranges))
        return reader.load().select(*MESSAGE.names)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            maxOffsetsPerTrigger=self.records_per_batch, **self.read_options()
        )
        return reader.load().select(*MESSAGE.names)

    def read_after(self, known_offsets: OffsetRanges) -> DataFrame:
        # Filter a full read: the connector requires a starting offset for every partition, and
        # previously empty partitions are missing from `known_offsets`.
        return self.read().filter(~within_offsets(known_offsets))

    def publish(self, messages: DataFrame, known_offsets: OffsetRanges) -> int:
        observation = Observation()
        options = {"kafka.bootstrap.servers": self.brokers, "kafka.acks": "all"}
        observed_df = messages.select("value", "headers").observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.format("kafka").options(topic=self.topic, **options).save()
        return observation.get["rows"]


def open_log(spark: SparkSession, uri: str) -> MessageLog:
    """Return a `KafkaLog` for `kafka://host:port[,host:port]/topic`, otherwise a `FolderLog`."""
    if not uri.startswith("kafka://"):
        return FolderLog(spark, uri)
    brokers, _, topic = uri.removeprefix("kafka://").partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {uri}")
    return KafkaLog(spark, brokers, topic)
