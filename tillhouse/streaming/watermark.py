"""Close hourly event-time windows with a watermark and emit each window's final totals once.

Spark's built-in watermark trusts every event timestamp and does not report which sales it dropped.
The watermark is therefore stored in the hourly state table, so a single stream can both emit
totals and count late records.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import exact_sum
from tillhouse.functions.times import hour_start, month_start
from tillhouse.operators.cleaning import clean_sales, filter_dated_sales
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.trends import HOUR
from tillhouse.plans.merge import TotalsMerge
from tillhouse.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, schema_of
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.sinks import (
    Schedule,
    start_foreach_batch_stream,
    validate_checkpoint_continuity,
)

CLOSED_HOUR_SCHEMA = schema_of(
    heure=TIMESTAMP, ventes_count=BIGINT, revenue_total=DOUBLE
)
HOURLY_STATE_SCHEMA = schema_of(
    CLOSED_HOUR_SCHEMA, dropped_count=BIGINT, watermark=TIMESTAMP, month=DATE
)


def closed_hours_table(lake: Lakehouse) -> Table:
    """Return the table of final totals for hourly windows closed by the watermark."""
    return lake.table("silver/closed_hours", CLOSED_HOUR_SCHEMA)


def get_hourly_state_table(closed_hours: Table) -> Table:
    """Return the state table tracking accepted and dropped sales for every open or closed hour."""
    path = f"{closed_hours.path}_tally"
    return Table(
        closed_hours.spark, path, HOURLY_STATE_SCHEMA, "month", closed_hours.format
    )


def _is_hour_closed(state_df: DataFrame) -> Column:
    """Return a predicate for whether the stored watermark has reached the end of a row's `heure`."""
    (watermark_micros,) = state_df.agg(unix_micros(F.max("watermark"))).first()
    if watermark_micros is None:
        return lit(False)
    return col("heure") + HOUR <= timestamp_micros(lit(watermark_micros))


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy("heure").agg(
        F.sum("ventes_count").alias("ventes_count"),
        exact_sum("revenue_total").alias("revenue_total"),
        F.sum("dropped_count").alias("dropped_count"),
        F.max("watermark").alias("watermark"),
        month_start("heure").alias("month"),
    )


def stream_closed_hours(
    messages: DataFrame,
    table: Table,
    schedule: Schedule,
    delay: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Append an hour's totals once the latest event time is `delay` past its end.

    Sales for that hour in later batches are dropped and counted in the hourly state table. A sale
    timestamped more than `delay` after its Kafka timestamp counts toward its hour but does not
    advance the watermark, since a single skewed clock could otherwise close future windows.
    """
    validate_checkpoint_continuity(get_hourly_state_table(table), schedule)
    is_within_skew_limit = col("event_time") <= col("kafka_timestamp") + delay
    sales_df = filter_dated_sales(clean_sales(parse_messages(messages))).select(
        hour_start("event_time").alias("heure"),
        "montant",
        when(is_within_skew_limit, col("event_time") - delay).alias("watermark"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table = get_hourly_state_table(table).claim_for_stream()
        output_table = table.claim_for_stream()
        is_late = _is_hour_closed(state_table.read())
        increments_df = batch_df.withColumns(
            {
                "ventes_count": (~is_late).cast("int"),
                "revenue_total": when(is_late, 0.0).otherwise(col("montant")),
                "dropped_count": is_late.cast("int"),
            }
        )
        TotalsMerge(
            state_table, f"{schedule.checkpoint}/staging", _aggregate_by_hour
        ).apply(_aggregate_by_hour(increments_df), batch_id)
        closed_hours_df = with_dropped_counts(table).filter(col("ventes_count") > 0)
        output_table.append(
            closed_hours_df.join(output_table.read(), "heure", "left_anti").coalesce(1)
        )

    return start_foreach_batch_stream(sales_df, process_batch, schedule)


def with_dropped_counts(closed_hours: Table) -> DataFrame:
    """Return each closed hour with its `dropped_count` of late-arriving sales.

    An hour with only late sales was never emitted and appears here with totals of 0.
    """
    state_df = get_hourly_state_table(closed_hours).read()
    return state_df.filter(_is_hour_closed(state_df)).select(
        *CLOSED_HOUR_SCHEMA.names, "dropped_count"
    )
