"""Table maintenance jobs: incremental loads, schema evolution, retention and lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, trunc

from tillhouse.operators import summaries
from tillhouse.operators.frames import union_with_label
from tillhouse.plans.bronze import append_bronze, evolve_bronze_schema
from tillhouse.plans.incremental import IncrementalSummary
from tillhouse.plans.maintenance import archive_bronze, retention_date
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import DOUBLE, STRING, schema_of
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse


def bronze_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to a date-partitioned bronze table, replay it, and count rows per date."""
    inputs = Inputs(spark, data_dir)
    bronze = Lakehouse.scratch(spark, by_date=True).bronze
    snapshots = {"start": bronze.store(bronze.clustered(inputs.bronze.read()))}
    for run in ("appended", "replayed"):
        append_bronze(inputs.log.read(), bronze)
        snapshots[run] = bronze.read()
    n_start, n_appended, n_replayed = (
        count_if(col("state") == state) for state in snapshots
    )
    return (
        union_with_label("state", snapshots)
        .groupBy("jour")
        .agg(
            n_start.alias("rows_before"),
            (n_appended - n_start).alias("rows_added"),
            n_replayed.alias("rows_after"),
        )
    )


BRONZE_APPEND_JOB_SQL = f"""
    WITH {sql.NEW_RECORDS},
    stored AS (
        SELECT jour, false AS added FROM ventes_stream
        UNION ALL SELECT ({sql.EVENT_TIME})::DATE, true FROM unseen
    )
    SELECT jour, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
        count(*) AS rows_after
    FROM stored GROUP BY jour
"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the channel and discount columns from newer messages to bronze; report per channel."""
    inputs = Inputs(spark, data_dir)
    bronze = Lakehouse.scratch(spark).bronze
    bronze.overwrite(inputs.bronze.read())
    evolved_bronze = evolve_bronze_schema(
        bronze, schema_of(canal=STRING, remise=DOUBLE)
    )
    append_bronze(inputs.log.read(), evolved_bronze)
    return (
        evolved_bronze.read()
        .groupBy("canal")
        .agg(
            count("*").alias("row_count"),
            count("remise").alias("remise_count"),
            avg("remise").alias("remise_mean"),
        )
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
    WITH {sql.NEW_RECORDS},
    stored AS (
        SELECT doc ->> '$.canal' AS canal,
            CASE WHEN json_type(doc, '$.remise') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.remise' AS DOUBLE) END AS remise
        FROM unseen
        UNION ALL SELECT NULL, NULL FROM ventes_stream
    )
    SELECT canal, count(*) AS row_count, count(remise) AS remise_count, avg(remise) AS remise_mean
    FROM stored GROUP BY canal
"""


def bronze_retention_archive(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Move expired rows from a bronze copy to a verified archive; count rows by tier and month."""
    lake = Lakehouse.scratch(spark, by_date=True)
    bronze = lake.bronze
    bronze.overwrite(bronze.clustered(Inputs(spark, data_dir).bronze.read()))
    archive = archive_bronze(bronze, lake.path("archive/ventes_stream"), cutoff)
    return (
        union_with_label("tier", {"archive": archive.read(), "live": bronze.read()})
        .groupBy("tier", trunc(retention_date(), "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            F.min(retention_date()).alias("first_date"),
            F.max(retention_date()).alias("last_date"),
        )
    )


BRONZE_RETENTION_ARCHIVE_SQL = f"""
    WITH dates AS (SELECT coalesce(jour, kafka_timestamp::DATE) AS day FROM {sql.BRONZE_ROWS})
    SELECT if(day < DATE '2024-04-01', 'archive', 'live') AS tier,
        date_trunc('month', day)::DATE AS month,
        count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
    FROM dates GROUP BY ALL
"""


def summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary from bronze, merge in new log records, and return the result."""
    inputs = Inputs(spark, data_dir)
    incremental = IncrementalSummary(Lakehouse.scratch(spark))
    incremental.create(inputs.bronze.read())
    incremental.merge(inputs.log.read())
    return incremental.summary.read()


SUMMARY_INCREMENTAL_MERGE_SQL = f"""
    WITH {sql.NEW_RECORDS},
    all_events AS (
        SELECT {sql.EVENT_COLUMNS} FROM ventes_stream
        UNION ALL SELECT {sql.EVENT_COLUMNS} FROM unseen
    ),
    sales AS ({sql.sales_of('all_events')})
    SELECT categorie, pays, {sql.MONTHLY_MEASURES} FROM sales GROUP BY ALL
"""


def summary_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source offset range per log partition for each monthly summary row."""
    return summaries.summary_lineage(Inputs(spark, data_dir).silver())


SUMMARY_LINEAGE_SQL = f"""
    WITH {sql.SALES}
    SELECT categorie, pays, month(event_time)::INT AS mois, "partition",
        min("offset") AS first_offset, max("offset") AS last_offset,
        max({sql.utc('date_ingestion')}) AS last_ingested,
        count(*) AS sales_count, sum(cents) / 100 AS revenue
    FROM sales GROUP BY ALL
"""
