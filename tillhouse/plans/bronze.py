"""Jobs that ingest the message log into the bronze layer."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from tillhouse.operators.messages import build_bronze, rejected_messages
from tillhouse.operators.offsets import new_records
from tillhouse.operators.quality import PREVIEW_COLUMNS
from tillhouse.plans.verification import TableCheck, check_table, require_ok
from tillhouse.schemas import BRONZE
from tillhouse.session import materialize
from tillhouse.sources.message_log import MessageLog
from tillhouse.sources.tables import Table, require_same_types

logger = logging.getLogger(__name__)

SAMPLE_RECORDS = 5


@dataclass(frozen=True)
class BronzeRun:
    """Result of a bronze ingestion: the post-write check and sample records."""

    check: TableCheck
    sample: list[Row]


def ingest_bronze(
    log: MessageLog, bronze: Table, now: datetime | None = None
) -> BronzeRun:
    """Overwrite bronze with one row per message, failing if the stored row count differs.

    Messages are counted during the write, so the log is read once and may grow during the run.
    """
    messages_read = bronze.overwrite(bronze.clustered(build_bronze(log.read(), now)))
    check = check_table(bronze, messages_read)
    require_ok([check])
    sample = bronze.read().select(*PREVIEW_COLUMNS).take(SAMPLE_RECORDS)
    for record in sample:
        logger.info("sample record: %s", record.asDict())
    return BronzeRun(check, sample)


def filter_new_records(records: DataFrame, table: Table) -> DataFrame:
    """Deduplicate log records and exclude those already in the table, if it exists."""
    return new_records(records, table.read()) if table.exists() else records.distinct()


def build_bronze_rows(
    bronze: Table, messages: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Parse messages into the bronze schema, including columns added by schema evolution."""
    return build_bronze(
        messages, now, [f for f in bronze.schema if f.name not in BRONZE.names]
    )


def append_bronze(
    messages: DataFrame, bronze: Table, now: datetime | None = None
) -> int:
    """Append new, deduplicated records to bronze and return the number appended.

    Records are checked against the table itself, so replays are idempotent and a retry appends
    only the missing records. Only new messages are parsed. Columns added by `evolve_bronze_schema`,
    for this append or an earlier one, are populated from the JSON keys of the same names.
    """
    bronze = bronze.with_stored_columns()
    rows = build_bronze_rows(bronze, filter_new_records(messages, bronze), now)
    appended_count = bronze.append(bronze.clustered(rows))
    logger.info("appended %s records to %s", appended_count, bronze.name)
    return appended_count


def evolve_bronze_schema(bronze: Table, fields: StructType) -> Table:
    """Return the table with `fields` added to its schema. New fields are null in existing rows.

    No data is rewritten. Raises if a field already exists with a different type.
    """
    bronze = bronze.with_stored_columns()
    require_same_types(bronze.schema, fields, bronze.name)
    new_fields = [field for field in fields if field.name not in bronze.schema.names]
    return replace(bronze, schema=StructType(bronze.schema.fields + new_fields))


def quarantine_messages(messages: DataFrame, quarantine: Table) -> int:
    """Quarantine records that are not valid sales, skipping duplicates. Return the number added."""
    rejected = rejected_messages(messages)
    if quarantine.exists():
        # Deduplicating against the table reads the rejects twice; materialize to parse only once.
        rejected = materialize(rejected, "rejected-messages")
    added_count = quarantine.append(filter_new_records(rejected, quarantine))
    logger.info("quarantined %s records", added_count)
    return added_count
