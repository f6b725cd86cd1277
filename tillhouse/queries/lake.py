"""Incremental and streaming lakehouse updates, drill-down queries and customer history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, from_json, trunc, zeroifnull

from tillhouse.operators.frames import literal_rows, union_with_label
from tillhouse.operators.ranking import descending_order
from tillhouse.plans.dashboard import export_feeds, read_feeds
from tillhouse.plans.history import CustomerHistory
from tillhouse.plans.questions import answer
from tillhouse.plans.refresh import refresh
from tillhouse.plans.silver import build_silver_layer
from tillhouse.plans.update import update_lake
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.message_log import FolderLog
from tillhouse.streaming.ingest import stream_lake
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sinks import Schedule

_LABELS = "categorie string, pays string, mois int, produit_nom string, heure int, segment string"
_HEADLINE = "total_sales bigint, total_revenue double, unique_products long, unique_customers long"


def _export_all_feeds(lake: Lakehouse) -> str:
    if failed := export_feeds(lake, lake.path("feeds")):
        raise RuntimeError(f"feeds could not be exported: {failed}")
    return lake.path("feeds")


def _dashboard_metrics(lake: Lakehouse) -> dict:
    kpis = lake.spark.read.json(
        f"{_export_all_feeds(lake)}/overall_statistics", _HEADLINE
    )
    summary_metrics = lake.monthly_summary.read().agg(
        count("*").alias("summary_rows"),
        zeroifnull(F.sum("clients_uniques")).alias("summary_customers"),
    )
    product_metrics = {"product_rows": lake.product_summary.read().count()}
    return kpis.first().asDict() | product_metrics | summary_metrics.first().asDict()


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the log into a lakehouse in monthly batches; return metrics per run."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.bronze.overwrite(inputs.bronze.read())
    build_silver_layer(lake.bronze, lake, reports=False)

    log = FolderLog(spark, lake.path("log"))
    messages = inputs.log.read()
    runs = []
    month = trunc("timestamp", "month")
    for (month_start,) in sorted(
        messages.select(month.cast("string")).distinct().collect()
    ):
        log.table.append(messages.filter(month == month_start))
        run = {"run_month": month_start, "rows_added": update_lake(log, lake)}
        runs.append(run | _dashboard_metrics(lake))
    count_ddl = "product_rows bigint, summary_rows bigint, summary_customers bigint"
    return literal_rows(
        spark, runs, f"run_month date, rows_added bigint, {_HEADLINE}, {count_ddl}"
    )


INCREMENTAL_REFRESH_JOB_SQL = f"""
    WITH {sql.NEW_RECORDS},
    runs AS (SELECT DISTINCT date_trunc('month', kafka_timestamp)::DATE AS run_month FROM parsed),
    all_events AS (
        SELECT {sql.EVENT_COLUMNS}, NULL::DATE AS added FROM ventes_stream
        UNION ALL SELECT {sql.EVENT_COLUMNS}, date_trunc('month', kafka_timestamp) FROM unseen
    ),
    sales AS (SELECT *, month(event_time) AS mois FROM ({sql.sales_of('all_events')}))
    SELECT run_month, (SELECT count(*) FROM all_events WHERE added = run_month) AS rows_added,
        count(cents) AS total_sales, sum(cents) / 100 AS total_revenue,
        count(DISTINCT produit_id) AS unique_products,
        count(DISTINCT client_id) AS unique_customers,
        count(DISTINCT (produit_nom, categorie)) FILTER (cents IS NOT NULL) AS product_rows,
        count(DISTINCT (categorie, pays, mois)) FILTER (cents IS NOT NULL) AS summary_rows,
        count(DISTINCT (categorie, pays, mois, client_id)) FILTER (client_id IS NOT NULL)
            AS summary_customers
    FROM runs LEFT JOIN sales ON coalesce(added, run_month) <= run_month GROUP BY run_month
"""


def stream_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a lakehouse from the message stream; export and read back its six dashboard feeds."""
    lake = Lakehouse.scratch(spark)
    job = partial(stream_lake, lake=lake, schedule=Schedule(lake.checkpoint("lake")))
    replay(Inputs(spark, data_dir).log.table, "timestamp", job)

    count_cols = ("clients_uniques", "unique_customers", "customer_count")
    fields = from_json(
        "record", ", ".join([_LABELS, *(f"{name} bigint" for name in count_cols)])
    )
    records = read_feeds(spark, _export_all_feeds(lake)).withColumn("fields", fields)
    records = records.select("feed", "fields.*", "revenue")
    return records.withColumn("customers", coalesce(*count_cols)).drop(*count_cols)


STREAM_DASHBOARD_JOB_SQL = f"""
    WITH {sql.LOG_SALES},
    timed AS (SELECT *, month(event_time)::INT AS mois, hour(event_time)::INT AS heure FROM sales),
    feeds AS (
        SELECT CASE
                WHEN grouping(mois) = 0 THEN 'aggregated_sales'
                WHEN grouping(produit_nom) = 0 THEN 'top_products'
                WHEN grouping(heure) = 0 THEN 'hourly_sales'
                WHEN grouping(pays) = 0 THEN 'revenue_by_country'
                WHEN grouping(segment) = 0 THEN 'customer_segmentation'
                ELSE 'overall_statistics'
            END AS feed,
            categorie, pays, mois, produit_nom, heure, segment, sum(cents) / 100 AS revenue,
            count(DISTINCT client_id) AS customers
        FROM timed GROUP BY GROUPING SETS (
            (categorie, pays, mois), (produit_nom, categorie), (heure), (pays), (segment), ()
        )
    )
    SELECT * REPLACE (
        if(feed IN ('top_products', 'hourly_sales', 'revenue_by_country'), NULL, customers)
            AS customers
    )
    FROM feeds QUALIFY row_number() OVER (
        PARTITION BY feed ORDER BY revenue DESC, produit_nom, categorie, pays, mois, heure, segment
    ) <= 100
"""


def lake_drilldown_job(spark: SparkSession, data_dir: str, month: int = 5) -> DataFrame:
    """Build a lakehouse, report a month's revenue by country, and drill down into the top one."""
    lake = Lakehouse.scratch(spark)
    refresh(Inputs(spark, data_dir).log, lake, reports=True)

    countries = answer(lake, "country", month=month)
    top_row = (
        countries.dropna(subset="pays")
        .orderBy(*descending_order("revenue", "pays"))
        .first()
    )
    filters = {"month": month, "country": top_row.pays if top_row else None}
    purchases = answer(lake, "purchase", **filters)
    reports = {"country": countries, "category": answer(lake, "category", **filters)}
    aligned = {
        name: purchases.limit(0).unionByName(df, True) for name, df in reports.items()
    }
    return union_with_label("report", aligned | {"purchase": purchases})


LAKE_DRILLDOWN_JOB_SQL = f"""
    WITH {sql.LOG_SALES},
    in_month AS (SELECT * FROM sales WHERE month(event_time) = 5),
    in_country AS (
        SELECT * FROM in_month WHERE pays = (
            SELECT pays FROM in_month WHERE pays IS NOT NULL
            GROUP BY pays ORDER BY sum(cents) DESC, pays LIMIT 1
        )
    )
    SELECT 'purchase' AS report, pays, categorie, client_id, produit_id, count(*) AS sales_count,
        sum(cents) / 100 AS revenue
    FROM in_country GROUP BY ALL
    UNION ALL SELECT 'category', pays, categorie, NULL, NULL, count(*), sum(cents) / 100
    FROM in_country GROUP BY pays, categorie
    UNION ALL SELECT 'country', pays, NULL, NULL, NULL, count(*), sum(cents) / 100
    FROM in_month GROUP BY pays
"""


def customer_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of customer country and segment, then merge in new log sales."""
    inputs = Inputs(spark, data_dir)
    history = CustomerHistory(Lakehouse.scratch(spark))
    history.create(inputs.bronze.read())
    history.merge(inputs.log.read())
    return history.versions.read().drop("bucket")


CUSTOMER_HISTORY_JOB_SQL = f"""
    WITH {sql.NEW_RECORDS},
    records AS (
        SELECT DISTINCT {sql.EVENT_COLUMNS}, "partition", "offset" FROM ventes_stream
        UNION ALL SELECT {sql.EVENT_COLUMNS}, "partition", "offset" FROM unseen
    ),
    filled AS (
        SELECT client_id, event_time, row_number() OVER so_far AS step,
            last_value(pays IGNORE NULLS) OVER so_far AS country,
            last_value(segment IGNORE NULLS) OVER so_far AS kind
        FROM ({sql.sales_of('records')}) WHERE client_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW so_far AS (PARTITION BY client_id ORDER BY event_time, "partition", "offset")
    ),
    islands AS (
        SELECT *, step - row_number() OVER (PARTITION BY client_id, country, kind ORDER BY step)
            AS island
        FROM filled
    )
    SELECT client_id, row_number() OVER runs AS version, country AS pays, kind AS segment,
        min(event_time) AS valid_from, lead(min(event_time)) OVER runs AS valid_to,
        count(*) AS sales_count
    FROM islands GROUP BY client_id, country, kind, island
    WINDOW runs AS (PARTITION BY client_id ORDER BY min(step))
"""
