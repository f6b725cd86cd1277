"""Batch jobs that publish orders and build the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import summaries
from tillhouse.operators.cleaning import add_processed_at
from tillhouse.operators.messages import parse_messages
from tillhouse.plans.bronze import ingest_bronze
from tillhouse.plans.dashboard import FEEDS, export_feeds, read_feeds
from tillhouse.plans.publish import publish_orders
from tillhouse.plans.refresh import refresh, run_cycle
from tillhouse.plans.silver import build_silver_layer, build_strict_silver, run_metrics
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import SALE_EVENT
from tillhouse.session import new_work_path
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.message_log import FolderLog


def publish_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the orders, publish them to a new log as JSON, and return the parsed sale events."""
    inputs = Inputs(spark, data_dir)
    log = FolderLog(spark, new_work_path(spark, "log"))
    publish_orders(
        inputs.orders.read(), inputs.customers.read(), inputs.products.read(), log
    )
    return parse_messages(log.read()).select(*SALE_EVENT.names)


PUBLISH_SALES_JOB_SQL = f"WITH {sql.PRICED} SELECT * FROM published"


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full message log into the bronze table and return its rows."""
    bronze = Lakehouse.scratch(spark).bronze
    ingest_bronze(Inputs(spark, data_dir).log, bronze)
    return bronze.read()


BRONZE_INGEST_JOB_SQL = f"""
    WITH {sql.PARSED}
    SELECT {sql.EVENT_COLUMNS}, kafka_timestamp, "partition", "offset",
        {sql.utc('now()')} AS date_ingestion, ({sql.EVENT_TIME})::DATE AS jour
    FROM parsed
"""


def silver_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four silver tables and run reports from bronze; return the cleaned sales."""
    lake = Lakehouse.scratch(spark)
    build_silver_layer(Inputs(spark, data_dir).bronze, lake)
    return lake.clean.read()


SILVER_BUILD_JOB_SQL = f"""
    WITH {sql.SALES} SELECT {sql.SILVER_COLUMNS}, {sql.utc('now()')} AS processed_at FROM sales
"""


def silver_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver; return the input, valid, filtered and aggregated row counts and duration."""
    bronze = Inputs(spark, data_dir).bronze
    lake = Lakehouse.scratch(spark)
    return run_metrics(spark, build_silver_layer(bronze, lake, reports=False))


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze and silver from the log; return row, sales and revenue totals per table."""
    return refresh(Inputs(spark, data_dir).log, Lakehouse.scratch(spark)).totals


FULL_REFRESH_JOB_SQL = f"""
    WITH {sql.LOG_SALES},
    silver_tables(table_name, row_count) AS (
        SELECT 'ventes_clean', count(*) FROM sales
        UNION ALL
        SELECT 'ventes_aggreges', count(DISTINCT (categorie, pays, month(event_time))) FROM sales
        UNION ALL SELECT 'top_produits', count(DISTINCT (produit_nom, categorie)) FROM sales
        UNION ALL SELECT 'hourly_sales', count(DISTINCT [hour(event_time)]) FROM sales
    )
    SELECT *, (SELECT count(*) FROM sales) AS sales_count,
        (SELECT coalesce(sum(cents), 0) / 100 FROM sales) AS revenue
    FROM silver_tables
    UNION ALL SELECT 'ventes_stream', count(*), NULL, NULL FROM parsed
"""


def scheduled_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders to a copy of the log, rebuild all layers, and return the monthly summary."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    log = FolderLog(spark, lake.path("log"))
    log.table.overwrite(inputs.log.read())
    run_cycle(
        inputs.orders.read(), inputs.customers.read(), inputs.products.read(), log, lake
    )
    return lake.monthly_summary.read().drop("processed_at")


SCHEDULED_CYCLE_JOB_SQL = f"""
    WITH {sql.PARSED}, {sql.PRICED},
    whole_log AS (SELECT {sql.EVENT_COLUMNS} FROM parsed UNION ALL SELECT * FROM published),
    sales AS ({sql.sales_of('whole_log')})
    SELECT categorie, pays, {sql.MONTHLY_MEASURES} FROM sales GROUP BY ALL
"""


def dashboard_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, export the six dashboard feeds as JSON, and read them back."""
    lake = Lakehouse.scratch(spark)
    build_silver_layer(Inputs(spark, data_dir).bronze, lake, reports=False)
    failed = export_feeds(lake, lake.path("feeds"))
    if len(failed) == len(FEEDS):
        raise RuntimeError(f"no feed could be exported: {failed}")
    return read_feeds(
        spark, lake.path("feeds"), [name for name in FEEDS if name not in failed]
    )


def strict_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build strict silver: deduplicate, validate amount, customer and quantity, and parse times."""
    strict_table = Lakehouse.scratch(spark).strict_clean
    build_strict_silver(Inputs(spark, data_dir).bronze, strict_table)
    return strict_table.read()


STRICT_SILVER_JOB_SQL = f"""
    SELECT DISTINCT * REPLACE ({sql.EVENT_TIME} AS "timestamp") FROM {sql.BRONZE_ROWS}
    WHERE isfinite(montant) AND montant >= 0 AND client_id IS NOT NULL AND quantite > 0
"""


def monthly_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales, revenue, average sale and distinct customers by category, country and month."""
    summary = summaries.monthly_summary(Inputs(spark, data_dir).silver())
    return Lakehouse.scratch(spark).monthly_summary.store(add_processed_at(summary))


MONTHLY_SUMMARY_TABLE_SQL = f"""
    WITH {sql.SALES}
    SELECT categorie, pays, {sql.MONTHLY_MEASURES}, {sql.utc('now()')} AS processed_at
    FROM sales GROUP BY ALL
"""


def product_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales count, revenue and average quantity per product, highest revenue first."""
    summary = summaries.product_summary(Inputs(spark, data_dir).sales())
    return Lakehouse.scratch(spark).product_summary.store(summary)


PRODUCT_SUMMARY_TABLE_SQL = f"""
    WITH {sql.SALES} SELECT {sql.PRODUCT_MEASURES} FROM sales GROUP BY ALL
"""


def hour_of_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales count and revenue by hour of day, aggregated across all dates."""
    summary = summaries.hour_of_day_summary(Inputs(spark, data_dir).silver())
    return Lakehouse.scratch(spark).hourly_summary.store(summary)


HOUR_OF_DAY_TABLE_SQL = f"""
    WITH {sql.SALES}
    SELECT hour(event_time)::INT AS heure, count(*) AS ventes_count,
        sum(cents) / 100 AS revenue_total
    FROM sales GROUP BY ALL
"""


def product_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary with product name as an additional grouping key."""
    group_keys = ["produit_nom", *summaries.MONTHLY_KEYS]
    summary = summaries.monthly_summary(Inputs(spark, data_dir).silver(), group_keys)
    return Lakehouse.scratch(spark).table("silver/ventes_par_produit").store(summary)


PRODUCT_MONTHLY_SUMMARY_SQL = f"""
    WITH {sql.SALES}
    SELECT produit_nom, categorie, pays, {sql.MONTHLY_MEASURES} FROM sales GROUP BY ALL
"""


def gold_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold sales cube over category, country, segment and month."""
    cube = summaries.sales_cube(Inputs(spark, data_dir).silver())
    return Lakehouse.scratch(spark).cube.store(cube)


GOLD_SALES_CUBE_SQL = f"""
    WITH {sql.SALES}, cells AS (SELECT *, date_trunc('month', event_time)::DATE AS month FROM sales)
    SELECT grouping(categorie, pays, segment, month)::INT AS level, categorie, pays, segment, month,
        count(*) AS nombre_ventes, sum(cents) / 100 AS chiffre_affaires,
        count(DISTINCT client_id) AS clients_uniques
    FROM cells GROUP BY CUBE (categorie, pays, segment, month) HAVING count(*) > 0
"""
