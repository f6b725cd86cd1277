"""Incrementally sessionize a stream of sales that may arrive arbitrarily late.

A late sale can extend or merge sessions at any time, so no session is ever final and Spark's
session windows would need unbounded state. Sessions are instead split at midnight and stored in a
date-partitioned table. Each micro-batch rewrites only the partitions it affects, however old.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.cleaning import clean_sales, filter_dated_sales
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.sessions import SESSION_GAP, merge_sessions, partial_sessions
from tillhouse.plans.merge import TotalsMerge
from tillhouse.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, schema_of
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.sinks import (
    Schedule,
    start_foreach_batch_stream,
    validate_checkpoint_continuity,
)

DAILY_SESSION = schema_of(
    client_id=BIGINT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    sales_count=BIGINT,
    revenue=DOUBLE,
    date=DATE,
)


def daily_sessions_table(lake: Lakehouse) -> Table:
    """Return the table of sessions by event date. Sessions spanning midnight get a row per date."""
    return lake.table("silver/daily_sessions", DAILY_SESSION, partition_by="date")


def current_sessions(daily: DataFrame, pause: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions across dates, including open ones. Only rows near midnight are shuffled."""
    earliest_date = (col("session_start") - pause).cast("date")
    is_within_day = earliest_date == (col("session_end") + pause).cast("date")
    sessions = daily.drop("date")
    merged_df = merge_sessions(sessions.filter(~is_within_day), pause)
    return sessions.filter(is_within_day).unionByName(merged_df)


def stream_sessions(
    messages: DataFrame,
    table: Table,
    schedule: Schedule,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Merge each micro-batch into the daily sessions. Read the result with `current_sessions`."""
    validate_checkpoint_continuity(table, schedule)

    def merge_by_date(partial_df: DataFrame) -> DataFrame:
        return merge_sessions(partial_df, pause, within=["date"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_df = partial_sessions(batch_df, pause).withColumn(
            "date", to_date("session_start")
        )
        staging_path = f"{schedule.checkpoint}/staging"
        TotalsMerge(table.claim_for_stream(), staging_path, merge_by_date).apply(
            partial_df, batch_id
        )

    sales = filter_dated_sales(clean_sales(parse_messages(messages)))
    purchases = sales.select("client_id", "event_time", "event_date", "montant")
    return start_foreach_batch_stream(purchases, merge_batch, schedule)
