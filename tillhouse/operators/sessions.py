"""Sessionize each customer's sales by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.money import exact_sum
from tillhouse.functions.times import time_bucket_start
from tillhouse.operators.customers import filter_identified_customers

SESSION_GAP = timedelta(minutes=30)


def partial_sessions(
    dated_sales: DataFrame, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate sales into one partial session per customer and time bucket of length `pause`.

    A customer's sales in one bucket always share a session. This limits even the most active
    customer to one row per time bucket before any sorting.
    """
    bucket_start = time_bucket_start("event_time", int(pause.total_seconds()))
    return (
        filter_identified_customers(dated_sales)
        .groupBy("client_id", "event_date", bucket_start.alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("sales_count"),
            exact_sum().alias("revenue"),
        )
        .drop("event_date", "slot")
    )


def merge_sessions(
    sessions: DataFrame, pause: timedelta = SESSION_GAP, within: Sequence[str] = ()
) -> DataFrame:
    """Merge sessions that overlap or are at most `pause` apart, per customer and `within` group."""
    window = Window.partitionBy("client_id", *within).orderBy(
        "session_start", "session_end"
    )
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("after_pause", col("session_start") > max_prior_end + pause)
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("client_id", *within, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("sales_count").alias("sales_count"),
            exact_sum("revenue").alias("revenue"),
        )
        .drop("session")
    )


def customer_sessions(
    dated_sales: DataFrame, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per session with its start and end times, sales count and revenue."""
    return merge_sessions(partial_sessions(dated_sales, pause), pause)
