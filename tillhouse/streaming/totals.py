"""Streaming jobs that incrementally update aggregate tables.

Sales can arrive arbitrarily late, so no watermark could safely evict an aggregate from Spark's
state store. The target table holds the state instead: each micro-batch is aggregated and merged
exactly once into the few partitions it affects, and nothing stays in memory between batches.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import exact_sum
from tillhouse.functions.times import hour_start, month_start
from tillhouse.operators.cleaning import clean_sales, filter_dated_sales
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.ranking import descending_order, top_n_per_group
from tillhouse.operators.summaries import PRODUCT_KEYS, add_up_products, product_parts
from tillhouse.operators.trends import seasonal_alerts
from tillhouse.plans.merge import TotalsMerge
from tillhouse.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, schema_of
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming.sinks import (
    Schedule,
    start_foreach_batch_stream,
    validate_checkpoint_continuity,
)

PRODUCT_SHARDS = 4


def start_incremental_aggregation(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: Table,
    schedule: Schedule,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Incrementally aggregate `stream_df` into `table`. `aggregate` must accept its own output."""
    validate_checkpoint_continuity(table, schedule)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge = TotalsMerge(
            table.claim_for_stream(), f"{schedule.checkpoint}/staging", aggregate
        )
        merge.apply(aggregate(batch_df), batch_id)
        if after_batch is not None:
            after_batch()

    return start_foreach_batch_stream(stream_df, merge_batch, schedule)


def hourly_totals_table(lake: Lakehouse) -> Table:
    """Return the table of on-time sales totals and late sale counts per event hour."""
    schema = schema_of(
        heure=TIMESTAMP,
        ventes_count=BIGINT,
        revenue_total=DOUBLE,
        late_count=BIGINT,
        month=DATE,
    )
    return lake.table("silver/hourly_totals", schema, partition_by="month")


def stream_hourly_totals(
    messages: DataFrame,
    table: Table,
    schedule: Schedule,
    lateness: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Aggregate sales by event hour. Late sales contribute only to `late_count`.

    A sale is late if its broker timestamp is more than `lateness` after its event time, so the
    result does not depend on micro-batch boundaries.
    """
    is_late = col("kafka_timestamp") > col("event_time") + lateness
    metrics_df = filter_dated_sales(clean_sales(parse_messages(messages))).select(
        hour_start("event_time").alias("heure"),
        (~is_late).cast("bigint").alias("ventes_count"),
        when(is_late, 0.0).otherwise(col("montant")).alias("revenue_total"),
        is_late.cast("bigint").alias("late_count"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("heure").agg(
            F.sum("ventes_count").alias("ventes_count"),
            exact_sum("revenue_total").alias("revenue_total"),
            F.sum("late_count").alias("late_count"),
            month_start("heure").alias("month"),
        )

    return start_incremental_aggregation(metrics_df, aggregate, table, schedule)


def product_totals_table(lake: Lakehouse) -> Table:
    """Return the product summary table, with the quantity sum and count used to update the mean."""
    schema = schema_of(
        produit_nom=STRING,
        categorie=STRING,
        ventes_count=BIGINT,
        revenue_total=DOUBLE,
        quantite_moyenne=DOUBLE,
        quantite_sum=BIGINT,
        quantite_count=BIGINT,
        shard=INT,
    )
    return lake.table("silver/top_produits", schema, partition_by="shard")


def stream_product_totals(
    messages: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the totals of the products sold in each micro-batch."""
    metrics_df = product_parts(clean_sales(parse_messages(messages)))

    def aggregate(df: DataFrame) -> DataFrame:
        shard = pmod(F.hash(*PRODUCT_KEYS), lit(PRODUCT_SHARDS))
        return add_up_products(df).withColumn("shard", shard)

    return start_incremental_aggregation(metrics_df, aggregate, table, schedule)


def window_totals_table(lake: Lakehouse) -> Table:
    """Return the table of revenue and sales counts per product and sliding event-time window."""
    schema = schema_of(
        window_start=TIMESTAMP,
        produit_id=BIGINT,
        revenue=DOUBLE,
        sales_count=BIGINT,
        month=DATE,
    )
    return lake.table("silver/product_windows", schema, partition_by="month")


def stream_window_totals(
    messages: DataFrame,
    table: Table,
    schedule: Schedule,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Aggregate sales by product in windows of `length` that start every `slide` from midnight."""
    sales = filter_dated_sales(clean_sales(parse_messages(messages))).filter(
        isnotnull("produit_id")
    )
    metrics_df = sales.select(
        window("event_time", length, slide)["start"].alias("window_start"),
        "produit_id",
        col("montant").alias("revenue"),
        lit(1).alias("sales_count"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "produit_id").agg(
            exact_sum("revenue").alias("revenue"),
            F.sum("sales_count").alias("sales_count"),
            month_start("window_start").alias("month"),
        )

    return start_incremental_aggregation(metrics_df, aggregate, table, schedule)


def trending_products(window_totals: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` products by revenue in each window."""
    top_df = top_n_per_group(
        window_totals, ["window_start"], descending_order("revenue", "produit_id"), n
    )
    return top_df.select(
        "window_start", "position", "produit_id", "revenue", "sales_count"
    )


def alerts_table(lake: Lakehouse) -> Table:
    """Return the table of hours whose revenue deviates from the same hour on recent days."""
    schema = schema_of(heure=TIMESTAMP, revenue=DOUBLE, baseline=DOUBLE, kind=STRING)
    return lake.table("gold/revenue_alerts", schema)


def stream_alerts(
    messages: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain alerts on hourly revenue, aggregated by broker timestamp.

    Alerts are recomputed from the hourly totals after each micro-batch. This avoids duplicates and
    retracts alerts that later data invalidates, such as a revenue drop in an incomplete hour.
    """
    schema = schema_of(heure=TIMESTAMP, revenue=DOUBLE, month=DATE)
    totals_table = Table(
        table.spark, f"{schedule.checkpoint}/hourly_revenue", schema, "month"
    )
    metrics_df = clean_sales(parse_messages(messages)).select(
        hour_start("kafka_timestamp").alias("heure"), col("montant").alias("revenue")
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("heure").agg(
            exact_sum("revenue").alias("revenue"), month_start("heure").alias("month")
        )

    def refresh_alerts() -> None:
        table.overwrite(seasonal_alerts(totals_table.read()))

    return start_incremental_aggregation(
        metrics_df, aggregate, totals_table, schedule, after_batch=refresh_alerts
    )
