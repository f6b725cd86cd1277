"""Sales trend queries by hour, day, weekday and year."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import trends
from tillhouse.operators.cleaning import with_event_date
from tillhouse.operators.summaries import count_and_revenue
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.inputs import Inputs


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and sales count per event date, grouping null dates into one row."""
    return trends.daily_trend(with_event_date(Inputs(spark, data_dir).silver()))


DAILY_TREND_SQL = f"""
    WITH {sql.SALES}
    SELECT event_date AS date, sum(cents) / 100 AS daily_revenue, count(*) AS daily_sales
    FROM sales GROUP BY ALL
"""


def daily_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the first ten days, scaled to the all-time peak daily revenue."""
    return trends.daily_chart(Inputs(spark, data_dir).dated_sales())


_DAILY_BARS = f"""
    WITH {sql.DATED_SALES}
    SELECT event_date AS date, sum(cents) / 100 AS daily_revenue,
        (40 * sum(cents) // nullif(max(sum(cents)) OVER (), 0))::INT AS bar_length
    FROM dated GROUP BY event_date QUALIFY bar_length IS NOT NULL
"""

DAILY_TREND_CHART_SQL = f"{_DAILY_BARS} ORDER BY date LIMIT 10"


def latest_days_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the latest ten days, scaled to the all-time peak daily revenue."""
    return trends.daily_chart(Inputs(spark, data_dir).dated_sales(), latest=True)


LATEST_DAYS_CHART_SQL = f"{_DAILY_BARS} ORDER BY date DESC LIMIT 10"


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and revenue for each day of the week."""
    return count_and_revenue(Inputs(spark, data_dir).silver(), "jour_semaine")


WEEKDAY_SALES_SQL = f"""
    WITH {sql.SALES}
    SELECT dayname(event_time) AS jour_semaine, count(*) AS ventes_count,
        sum(cents) / 100 AS revenue_total
    FROM sales GROUP BY ALL
"""


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue and quantity per calendar hour, filling gaps with zeros."""
    return trends.hourly_series(Inputs(spark, data_dir).dated_sales())


HOURLY_SERIES_SQL = f"""
    WITH {sql.DATED_SALES},
    timed AS (SELECT *, date_trunc('hour', event_time) AS heure FROM dated),
    hours AS (
        SELECT unnest(generate_series(min(heure), max(heure), INTERVAL 1 HOUR)) AS heure FROM timed
    )
    SELECT heure, count(cents) AS ventes_count, coalesce(sum(cents), 0) / 100 AS revenue_total,
        coalesce(sum(quantite), 0)::BIGINT AS total_quantite
    FROM hours LEFT JOIN timed USING (heure) GROUP BY heure
"""


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar hours with revenue more than three standard deviations from the mean."""
    return trends.hourly_anomalies(hourly_series(spark, data_dir))


HOURLY_ANOMALIES_SQL = f"""
    SELECT heure, revenue_total,
        (revenue_total - avg(revenue_total) OVER ())
            / nullif(stddev_samp(revenue_total) OVER (), 0) AS z_score,
        if(z_score > 0, 'spike', 'drop') AS kind
    FROM ({HOURLY_SERIES_SQL}) QUALIFY abs(z_score) > 3
"""


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    return trends.year_over_year(Inputs(spark, data_dir).dated_sales())


YEAR_OVER_YEAR_GROWTH_SQL = f"""
    WITH {sql.DATED_SALES},
    months AS (
        SELECT categorie, year(event_time)::INT AS annee, month(event_time)::INT AS mois,
            sum(cents) AS cents
        FROM dated GROUP BY ALL
    )
    SELECT m.categorie, m.annee, m.mois, m.cents / 100 AS revenue,
        p.cents / 100 AS previous_revenue,
        100 * (m.cents - p.cents) / nullif(p.cents, 0) AS growth_pct
    FROM months m LEFT JOIN months p
        ON p.categorie IS NOT DISTINCT FROM m.categorie
            AND p.annee = m.annee - 1 AND p.mois = m.mois
"""


def revenue_as_of_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue as of end of day, and the final total including late-arriving sales."""
    return trends.revenue_as_of_close(Inputs(spark, data_dir).dated_sales())


REVENUE_AS_OF_CLOSE_SQL = f"""
    WITH {sql.DATED_SALES},
    judged AS (
        SELECT *, {sql.utc('date_ingestion')} AS stored_at, stored_at < event_date + 1 AS known
        FROM dated
    )
    SELECT event_date AS date, count(*) FILTER (known) AS close_count,
        coalesce(sum(cents) FILTER (known), 0) / 100 AS close_revenue,
        count(*) AS final_count, sum(cents) / 100 AS final_revenue, max(stored_at) AS settled_at
    FROM judged GROUP BY event_date
"""
