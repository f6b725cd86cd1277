"""Streaming queries that replay a full input table in batches, restarting between batches."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import jobs
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import PARSED_MESSAGE
from tillhouse.session import new_work_path
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table
from tillhouse.streaming import ingest, sessions, totals, watermark
from tillhouse.streaming.replay import DELIVERIES, StreamingJob, replay
from tillhouse.streaming.sinks import Schedule


def _bind_job(table: Table, job, **job_kwargs) -> StreamingJob:
    """Bind a streaming job to its target table and a new checkpoint location."""
    schedule = Schedule(new_work_path(table.spark, "checkpoint"))
    return partial(job, table=table, schedule=schedule, **job_kwargs)


def _replay_log(spark: SparkSession, data_dir: str, *bound_jobs: StreamingJob) -> None:
    replay(Inputs(spark, data_dir).log.table, "timestamp", *bound_jobs)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log into an append-only bronze table partitioned by date."""
    bronze = Lakehouse.scratch(spark, by_date=True).bronze
    _replay_log(spark, data_dir, _bind_job(bronze, ingest.stream_bronze))
    return bronze.read()


STREAM_BRONZE_INGEST_SQL = jobs.BRONZE_INGEST_JOB_SQL


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the clean silver table by streaming from bronze."""
    table = Lakehouse.scratch(spark).clean
    replay(
        Inputs(spark, data_dir).bronze,
        "date_ingestion",
        _bind_job(table, ingest.stream_silver),
    )
    return table.read()


STREAM_SILVER_CLEAN_SQL = jobs.SILVER_BUILD_JOB_SQL


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each log record exactly once, no matter how late its duplicates arrive."""
    table = ingest.unique_records_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, ingest.stream_unique_records))
    return table.read().select(*PARSED_MESSAGE.names)


STREAM_DEDUPLICATE_SQL = f"""
    WITH {sql.PARSED}
    SELECT DISTINCT {sql.EVENT_COLUMNS}, kafka_timestamp, "partition", "offset" FROM parsed
"""


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered records, using a processing-time watermark to bound the state."""
    table = ingest.recent_records_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, ingest.stream_without_redeliveries))
    return table.read()


STREAM_DROP_REDELIVERED_SQL = STREAM_DEDUPLICATE_SQL


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming orders with customer and product data and compute their amounts."""
    inputs = Inputs(spark, data_dir)
    table = ingest.priced_orders_table(Lakehouse.scratch(spark))
    lookups = {"customers": inputs.customers.read(), "products": inputs.products.read()}
    replay(
        inputs.orders,
        "timestamp",
        _bind_job(table, ingest.stream_priced_orders, **lookups),
    )
    return table.read()


STREAM_ENRICH_ORDERS_SQL = f"WITH {sql.PRICED} SELECT * FROM priced"


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, lateness: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Maintain totals per event hour, counting sales delayed beyond `lateness` separately."""
    table = totals.hourly_totals_table(Lakehouse.scratch(spark))
    _replay_log(
        spark,
        data_dir,
        _bind_job(table, totals.stream_hourly_totals, lateness=lateness),
    )
    return table.read().drop("month")


STREAM_HOURLY_TOTALS_SQL = f"""
    WITH {sql.LOG_SALES},
    judged AS (SELECT *, kafka_timestamp > event_time + INTERVAL 2 HOURS AS late FROM sales)
    SELECT date_trunc('hour', event_time) AS heure, count(*) FILTER (NOT late) AS ventes_count,
        coalesce(sum(cents) FILTER (NOT late), 0) / 100 AS revenue_total,
        count(*) FILTER (late) AS late_count
    FROM judged WHERE event_time IS NOT NULL GROUP BY ALL
"""


def stream_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into the dashboard's product totals table."""
    table = totals.product_totals_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, totals.stream_product_totals))
    return table.read().drop("quantite_sum", "quantite_count", "shard")


STREAM_SUMMARY_UPSERT_SQL = f"""
    WITH {sql.LOG_SALES} SELECT {sql.PRODUCT_MEASURES} FROM sales GROUP BY ALL
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per 24-hour window, sliding every six hours."""
    table = totals.window_totals_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, totals.stream_window_totals))
    return totals.trending_products(table.read())


STREAM_TRENDING_PRODUCTS_SQL = f"""
    WITH {sql.LOG_SALES},
    windows AS (
        SELECT time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start, produit_id, cents
        FROM sales WHERE event_time IS NOT NULL AND produit_id IS NOT NULL
    )
    SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY sum(cents) DESC, produit_id)::INT
            AS position,
        produit_id, sum(cents) / 100 AS revenue, count(*) AS sales_count
    FROM windows GROUP BY window_start, produit_id QUALIFY position <= 3
"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming sales by customer, allowing late sales to merge into sessions."""
    table = sessions.daily_sessions_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, sessions.stream_sessions))
    return sessions.current_sessions(table.read())


STREAM_CUSTOMER_SESSIONS_SQL = (
    f"WITH {sql.LOG_SALES}, {sql.SESSIONS} SELECT * FROM sessions"
)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue anomaly alerts, comparing each hour to that hour on the prior 14 days."""
    table = totals.alerts_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, totals.stream_alerts))
    return table.read()


STREAM_ANOMALY_ALERTS_SQL = f"""
    WITH {sql.LOG_SALES},
    timed AS (SELECT date_trunc('hour', kafka_timestamp) AS heure, cents FROM sales),
    hours AS (
        SELECT unnest(generate_series(min(heure), max(heure), INTERVAL 1 HOUR)) AS heure FROM timed
    ),
    series AS (
        SELECT heure, coalesce(sum(cents), 0) AS cents
        FROM hours LEFT JOIN timed USING (heure) GROUP BY heure
    )
    SELECT s.heure, s.cents / 100 AS revenue, avg(p.cents) / 100 AS baseline,
        if(s.cents > avg(p.cents), 'spike', 'drop') AS kind
    FROM series s JOIN series p
        ON hour(p.heure) = hour(s.heure) AND date_diff('day', p.heure, s.heure) BETWEEN 1 AND 14
    GROUP BY s.heure, s.cents
    HAVING count(*) = 14 AND min(p.cents) < max(p.cents)
        AND abs(s.cents - avg(p.cents)) > 3 * stddev_samp(p.cents)
"""


def stream_watermark_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-hour totals finalized by the watermark, with counts of dropped late sales."""
    table = watermark.closed_hours_table(Lakehouse.scratch(spark))
    _replay_log(spark, data_dir, _bind_job(table, watermark.stream_closed_hours))
    return watermark.with_dropped_counts(table)


# The watermark advances between replay batches, so this query reproduces the same batching.
STREAM_WATERMARK_CUTOFF_SQL = f"""
    WITH {sql.PARSED},
    delivered AS (
        SELECT *, epoch_us(kafka_timestamp) AS received,
            (received - min(received) OVER ())
                // ((max(received) OVER () - min(received) OVER ()) // {DELIVERIES} + 1) AS delivery
        FROM parsed
    ),
    marked AS (
        SELECT date_trunc('hour', event_time) AS heure, cents,
            CASE WHEN event_time <= kafka_timestamp + INTERVAL 6 HOURS
                THEN event_time END AS believed,
            heure + INTERVAL 7 HOURS <= max(believed) OVER earlier AS closed_on_arrival,
            heure + INTERVAL 7 HOURS <= max(believed) OVER () AS closed_at_last,
            closed_on_arrival IS NOT TRUE AS emitted
        FROM ({sql.sales_of('delivered')}) WHERE event_time IS NOT NULL
        WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT heure, count(*) FILTER (emitted) AS ventes_count,
        coalesce(sum(cents) FILTER (emitted), 0) / 100 AS revenue_total,
        count(*) - ventes_count AS dropped_count
    FROM marked WHERE closed_at_last GROUP BY heure
"""
