"""Queries that train models on the input tables and return their predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    categories,
    clusters,
    forecast,
    fraud,
    recommendations,
    repeat_purchase,
)
from tillhouse.sources.inputs import Inputs


def forecast_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return forecast and actual hourly sales for the four weeks starting at the cutoff."""
    sales = Inputs(spark, data_dir).dated_sales()
    return forecast.forecast_hourly_sales(sales, cutoff, hours=4 * 7 * 24)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and monetary value (RFM)."""
    return clusters.cluster_customers(Inputs(spark, data_dir).dated_sales())


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend five new products to each customer, training on sales before the cutoff."""
    return recommendations.recommend_products(
        Inputs(spark, data_dir).dated_sales(), cutoff
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each customer's 90-day repurchase probability at the cutoff and the actual outcome."""
    sales = Inputs(spark, data_dir).dated_sales()
    return repeat_purchase.predict_repeat_purchases(sales, cutoff, horizon_days=90)


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names to impute missing labels and flag suspect ones."""
    return categories.predict_categories(Inputs(spark, data_dir).products.read())


def fraud_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each sale from its amount, quantity and transaction velocity."""
    return fraud.score_sales(Inputs(spark, data_dir).bronze.read())
