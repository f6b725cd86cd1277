"""Queries for customer value, purchase behavior and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import event_time
from tillhouse.operators import customers, sessions
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.inputs import Inputs

_PURCHASES = (
    f"{sql.DATED_SALES}, purchases AS (SELECT * FROM dated WHERE client_id IS NOT NULL)"
)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime spend, sales count, and first and last purchase times."""
    sales = Inputs(spark, data_dir).sales()
    return customers.lifetime_value(sales.withColumn("event_time", event_time()))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
    WITH {sql.SALES}
    SELECT client_id, sum(cents) / 100 AS lifetime_amount, count(*) AS sales_count,
        min(event_time) AS first_sale, max(event_time) AS last_sale
    FROM sales GROUP BY client_id
"""


def customer_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase sequence, with the previous product and running total."""
    return customers.journeys(Inputs(spark, data_dir).dated_sales())


CUSTOMER_JOURNEY_SQL = f"""
    WITH {_PURCHASES}
    SELECT client_id, row_number() OVER journey AS step, event_time, produit_id,
        cents / 100 AS montant, lag(produit_id) OVER journey AS previous_produit_id,
        sum(cents) OVER (journey ROWS UNBOUNDED PRECEDING) / 100 AS running_amount
    FROM purchases
    WINDOW journey AS (PARTITION BY client_id ORDER BY event_time, "partition", "offset")
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Inputs(spark, data_dir).dated_sales())


CUSTOMER_RFM_SCORES_SQL = f"""
    WITH {_PURCHASES},
    measures AS (
        SELECT client_id, (max(max(event_date)) OVER () - max(event_date))::INT AS recency_days,
            count(*) AS frequency, sum(cents) / 100 AS monetary, count(*) OVER () AS everyone
        FROM purchases GROUP BY client_id
    )
    SELECT * EXCLUDE (everyone),
        (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INT AS r_score,
        (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone)::INT AS f_score,
        (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // everyone)::INT AS m_score
    FROM measures
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    return customers.cohort_retention(Inputs(spark, data_dir).dated_sales())


COHORT_RETENTION_SQL = f"""
    WITH {_PURCHASES},
    firsts AS (
        SELECT client_id, date_trunc('month', min(event_time))::DATE AS cohort
        FROM purchases GROUP BY client_id
    ),
    sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
    SELECT cohort, date_diff('month', cohort, event_date)::INT AS months_since, cohort_size,
        count(DISTINCT client_id) AS active_customers, sum(cents) / 100 AS revenue,
        100 * active_customers / cohort_size AS retention_pct
    FROM purchases JOIN firsts USING (client_id) JOIN sizes USING (cohort)
    GROUP BY cohort, months_since, cohort_size
"""


def purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with eight or more purchases within a minute, which may indicate fraud."""
    return customers.purchase_bursts(Inputs(spark, data_dir).dated_sales())


PURCHASE_BURSTS_SQL = f"""
    WITH {_PURCHASES},
    records AS (SELECT DISTINCT client_id, event_time, "partition", "offset" FROM purchases),
    counted AS (
        SELECT client_id,
            count(*) OVER (
                PARTITION BY client_id ORDER BY event_time RANGE INTERVAL 60 SECONDS PRECEDING
            ) AS peak_sales,
            event_time AS peak_end
        FROM records
    )
    SELECT * FROM counted WHERE peak_sales >= 8
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY peak_sales DESC, peak_end) = 1
"""


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full bronze sales history. A gap of over 30 minutes ends a session."""
    return sessions.customer_sessions(Inputs(spark, data_dir).dated_sales())


CUSTOMER_SESSIONS_SQL = f"WITH {sql.SALES}, {sql.SESSIONS} SELECT * FROM sessions"
