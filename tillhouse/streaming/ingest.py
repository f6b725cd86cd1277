"""Streaming ingestion for bronze, silver, priced orders and deduplicated records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import build_silver, with_event_date
from tillhouse.operators.lookups import price_orders
from tillhouse.operators.messages import build_bronze, parse_messages
from tillhouse.operators.offsets import new_records, offset_block
from tillhouse.plans.update import LakeUpdates
from tillhouse.schemas import (
    BIGINT,
    PARSED_MESSAGE,
    RECORD_ID,
    SALE_EVENT,
    TIMESTAMP,
    schema_of,
)
from tillhouse.session import temporary_setting
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.sinks import (
    Schedule,
    start_append_stream,
    start_foreach_batch_stream,
    validate_checkpoint_continuity,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_bronze(
    messages: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append one bronze row per message."""
    return start_append_stream(build_bronze(messages), table, schedule)


def stream_silver(
    bronze_rows: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append cleaned sales from new bronze rows to the silver table."""
    return start_append_stream(
        with_event_date(build_silver(bronze_rows)), table, schedule
    )


def stream_lake(
    messages: DataFrame, lake: Lakehouse, schedule: Schedule
) -> StreamingQuery:
    """Update bronze and all four silver tables so the dashboard can query them between batches.

    Duplicate and late messages are included. Once claimed by this stream, the lakehouse rejects
    batch writes.
    """
    for table in (lake.bronze, *lake.silver_tables):
        validate_checkpoint_continuity(table, schedule)
    updates = LakeUpdates.of(lake)

    def update_lake(batch_df: DataFrame, batch_id: int) -> None:
        if not updates.journal.has_finished(batch_id):
            bronze = updates.bronze.claim_for_stream()
            clean = updates.clean.claim_for_stream()
            replace(updates, bronze=bronze, clean=clean).apply(
                batch_id, lambda: batch_df
            )

    return start_foreach_batch_stream(messages, update_lake, schedule)


def priced_orders_table(lake: Lakehouse) -> Table:
    """Return the table of orders enriched with lookup attributes and amounts."""
    event_types = {column.name: column.dataType for column in SALE_EVENT}
    schema = schema_of(commande_id=BIGINT, **event_types | {"timestamp": TIMESTAMP})
    return lake.table("silver/priced_orders", schema)


def stream_priced_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Enrich incoming orders with customer and product data and compute their amounts."""
    return start_append_stream(
        price_orders(orders, customers, products), table, schedule
    )


def unique_records_table(lake: Lakehouse) -> Table:
    """Return the table of parsed, fully deduplicated log records."""
    schema = schema_of(PARSED_MESSAGE, offset_block=BIGINT)
    return lake.table("bronze/unique_records", schema, partition_by="offset_block")


def stream_unique_records(
    messages: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Write each log record exactly once, regardless of how late duplicates arrive.

    The output table is the only state. Each micro-batch is deduplicated against the stored records
    in the same offset blocks, so the cost does not grow over time and replays are idempotent.
    """

    def append_new_records(batch_df: DataFrame, _batch_id: int) -> None:
        if table.exists():
            offset_blocks = table.folders_of(batch_df.select(offset_block()))
            new_df = new_records(batch_df, table.read_folders(offset_blocks))
        else:
            new_df = batch_df.distinct()
        table.append(parse_messages(new_df).select("*", offset_block()))

    return start_foreach_batch_stream(messages, append_new_records, schedule)


def recent_records_table(lake: Lakehouse) -> Table:
    """Return the table of parsed log records deduplicated within a watermark delay."""
    return lake.table("bronze/recent_records", PARSED_MESSAGE)


def stream_without_redeliveries(
    messages: DataFrame, table: Table, schedule: Schedule, delay: str = "1 hour"
) -> StreamingQuery:
    """Drop duplicates that arrive within `delay` of the original, using Spark's state store.

    The watermark uses processing time, so records from a lagging partition are never dropped as
    late. The output table is never read, so a duplicate arriving after `delay` is written again.
    Use `stream_unique_records` if that is not acceptable.
    """
    timestamped_df = messages.withColumn("arrival", current_timestamp())
    deduped_df = timestamped_df.withWatermark(
        "arrival", delay
    ).dropDuplicatesWithinWatermark(RECORD_ID)
    # Use RocksDB because the state holds one row per recent record, too many for the JVM heap.
    with temporary_setting(
        table.spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB
    ):
        return start_append_stream(parse_messages(deduped_df), table, schedule)
