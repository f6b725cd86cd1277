"""Product analytics: rankings, revenue breakdowns, sales velocity and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import baskets, insights, summaries, trends
from tillhouse.operators.cleaning import filter_date_range
from tillhouse.plans.dashboard import serve_feed
from tillhouse.queries import shared_sql as sql
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse


def top_product_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, with sales count and average sale amount."""
    return insights.product_insights(
        summaries.product_summary(Inputs(spark, data_dir).sales())
    )


TOP_PRODUCT_INSIGHTS_SQL = f"""
    WITH {sql.SALES}
    SELECT row_number() OVER (ORDER BY sum(cents) DESC, produit_nom, categorie)::INT AS position,
        produit_nom, categorie, sum(cents) / 100 AS total_revenue, count(*) AS sales_count,
        avg(cents) / 100 AS avg_price
    FROM sales GROUP BY produit_nom, categorie QUALIFY position <= 10
"""


def dashboard_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product summary table and serve the dashboard's top ten products from it."""
    lake = Lakehouse.scratch(spark)
    lake.product_summary.overwrite(
        summaries.product_summary(Inputs(spark, data_dir).sales())
    )
    return serve_feed(lake, "top_products", length=10)


DASHBOARD_TOP_PRODUCTS_SQL = f"""
    WITH {sql.SALES}
    SELECT row_number() OVER (ORDER BY sum(cents) DESC, produit_nom, categorie)::INT AS position,
        {sql.PRODUCT_MEASURES}
    FROM sales GROUP BY produit_nom, categorie QUALIFY position <= 10
"""


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by revenue and return the top ten."""
    return insights.product_ranking(Inputs(spark, data_dir).sales())


PRODUCT_RANKING_SQL = f"""
    WITH {sql.SALES}
    SELECT rank() OVER (ORDER BY sum(cents) DESC)::INT AS rank, produit_nom,
        sum(cents) / 100 AS total_montant
    FROM sales GROUP BY produit_nom ORDER BY rank, produit_nom LIMIT 10
"""


def product_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product name and customer segment."""
    return insights.product_by_segment(Inputs(spark, data_dir).sales())


PRODUCT_BY_SEGMENT_SQL = f"""
    WITH {sql.SALES}
    SELECT produit_nom AS produit, segment, sum(cents) / 100 AS montant FROM sales GROUP BY ALL
"""


def product_country_totals(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Sum amount and quantity by product name and country for event dates on or after `since`."""
    return insights.product_country_totals(
        filter_date_range(Inputs(spark, data_dir).sales(), since)
    )


PRODUCT_COUNTRY_TOTALS_SQL = f"""
    WITH {sql.SALES}
    SELECT produit_nom, pays, sum(cents) / 100 AS total_montant,
        sum(quantite)::BIGINT AS total_quantite
    FROM sales WHERE event_date >= DATE '2025-01-01' GROUP BY ALL
"""


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five product names by revenue, with their share of its total."""
    return insights.top_products_per_country(Inputs(spark, data_dir).sales())


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
    WITH {sql.SALES}
    SELECT pays,
        row_number() OVER (country ORDER BY sum(cents) DESC, produit_nom)::INT AS position,
        produit_nom, sum(cents) / 100 AS revenue, count(*) AS sales_count,
        coalesce(100 * sum(cents) / nullif(sum(sum(cents)) OVER country, 0), 0) AS share_pct
    FROM sales GROUP BY pays, produit_nom
    WINDOW country AS (PARTITION BY pays) QUALIFY position <= 5
"""


def product_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in revenue rank for each product name."""
    return trends.rank_movement(Inputs(spark, data_dir).dated_sales())


PRODUCT_RANK_MOVEMENT_SQL = f"""
    WITH {sql.DATED_SALES},
    months AS (
        SELECT date_trunc('month', event_time)::DATE AS month, produit_nom, sum(cents) AS cents
        FROM dated GROUP BY ALL
    ),
    ranks AS (
        SELECT *, rank() OVER (PARTITION BY month ORDER BY cents DESC)::INT AS rank FROM months
    )
    SELECT r.month, r.produit_nom, r.cents / 100 AS revenue, r.rank, p.rank AS previous_rank,
        p.rank - r.rank AS places_gained
    FROM ranks r LEFT JOIN ranks p
        ON p.produit_nom IS NOT DISTINCT FROM r.produit_nom AND p.month = r.month - INTERVAL 1 MONTH
"""


def product_sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per catalogue product in the last 7 and 28 days, for inventory planning."""
    inputs = Inputs(spark, data_dir)
    return trends.sales_velocity(inputs.dated_sales(), inputs.products.read())


PRODUCT_SALES_VELOCITY_SQL = f"""
    WITH {sql.DATED_SALES},
    sold AS (SELECT *, max(event_date) OVER () - event_date AS age FROM dated WHERE quantite > 0)
    SELECT id AS produit_id, coalesce(sum(quantite) FILTER (age < 7), 0)::BIGINT AS units_7d,
        coalesce(sum(quantite) FILTER (age < 28), 0)::BIGINT AS units_28d,
        units_28d / 28 AS units_per_day, max(event_date) AS last_sold
    FROM produits LEFT JOIN sold ON id = sold.produit_id GROUP BY id
"""

_BASKETS = f"""
    {sql.DATED_SALES},
    items AS (
        SELECT DISTINCT (client_id, event_date) AS basket, produit_id FROM dated
        WHERE client_id IS NOT NULL AND produit_id IS NOT NULL
    ),
    singles AS (SELECT produit_id, count(*) AS baskets FROM items GROUP BY ALL),
    pairs AS (
        SELECT a.produit_id AS produit_a, b.produit_id AS produit_b, count(*) AS pair_baskets,
            sa.baskets AS baskets_a, sb.baskets AS baskets_b
        FROM items a JOIN items b ON a.basket = b.basket AND a.produit_id < b.produit_id
        JOIN singles sa ON sa.produit_id = a.produit_id
        JOIN singles sb ON sb.produit_id = b.produit_id
        GROUP BY ALL
    )"""


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-purchase count (same customer, same day) and lift for each product pair."""
    return baskets.product_affinity(
        baskets.basket_slices(Inputs(spark, data_dir).dated_sales())
    )


PRODUCT_AFFINITY_SQL = f"""
    WITH {_BASKETS}
    SELECT *,
        pair_baskets * (SELECT count(DISTINCT basket) FROM items) / (baskets_a * baskets_b) AS lift
    FROM pairs
"""


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products with at least 0.1 percent support."""
    return baskets.frequent_bundles(
        baskets.basket_slices(Inputs(spark, data_dir).dated_sales())
    )


FREQUENT_BUNDLES_SQL = f"""
    WITH RECURSIVE {_BASKETS},
    needed AS (SELECT greatest(3, (count(DISTINCT basket) + 999) // 1000) AS baskets FROM items),
    held(basket, bundle, size, highest, basket_count) AS (
        SELECT basket, produit_id::VARCHAR, 1, produit_id, baskets
        FROM items JOIN singles USING (produit_id)
        UNION ALL
        SELECT basket, bundle || ',' || produit_id, size + 1, produit_id,
            count(*) OVER (PARTITION BY bundle, produit_id)
        FROM held JOIN items USING (basket)
        WHERE produit_id > highest AND size < 4 AND basket_count >= (FROM needed)
    )
    SELECT DISTINCT bundle, size, basket_count FROM held
    WHERE size > 1 AND basket_count >= (FROM needed)
"""


def product_bundle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-sell groups: connected components in the graph of strong co-purchase links."""
    return baskets.product_families(
        baskets.basket_slices(Inputs(spark, data_dir).dated_sales())
    )


PRODUCT_BUNDLE_GROUPS_SQL = f"""
    WITH RECURSIVE {_BASKETS},
    links AS (
        SELECT unnest([produit_a, produit_b]) AS produit_id, unnest([produit_b, produit_a]) AS other
        FROM pairs
        WHERE pair_baskets >= 2 AND 20 * pair_baskets >= baskets_a + baskets_b - pair_baskets
    ),
    reached(origin, produit_id) AS (
        SELECT produit_id, produit_id FROM singles
        UNION SELECT origin, other FROM reached JOIN links USING (produit_id)
    )
    SELECT produit_id, min(origin) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
"""
