"""Approximate aggregations based on fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sketches
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches by category, country and month, and estimate distinct customers per rollup."""
    table = Lakehouse.scratch(spark).table("gold/customer_sketches")
    sketches_df = table.store(
        sketches.customer_sketches(Inputs(spark, data_dir).silver())
    )
    return sketches.customers_from_sketches(sketches_df)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 28-day active customer counts for each day."""
    return sketches.active_customers(Inputs(spark, data_dir).dated_sales())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount percentiles for each category."""
    return sketches.amount_quantiles(Inputs(spark, data_dir).sales())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 0.5% of all sales."""
    return sketches.heavy_hitters(Inputs(spark, data_dir).sales())


APPROX_HEAVY_HITTERS_SQL = f"""
    WITH {sql.SALES},
    ids AS (
        SELECT unnest(['client_id', 'produit_id']) AS dimension,
            unnest([client_id, produit_id]) AS id
        FROM sales
    )
    SELECT dimension, id, count(*) AS estimated_sales, (SELECT count(*) FROM sales) AS total_sales
    FROM ids WHERE id IS NOT NULL
    GROUP BY dimension, id HAVING 200 * count(*) >= (SELECT count(*) FROM sales)
"""
