"""Join orders and sales with the customer and product lookup tables.

The table sizes are unknown, so there are no broadcast hints. Spark broadcasts a table if its
measured size is small, and otherwise splits the skewed join partitions of hot keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillhouse.functions.money import (
    to_cents,
    cents_to_euros,
    to_exact_price,
    line_total_cents,
)
from tillhouse.schemas import SALE_EVENT

# Map each label column of a sale to its source column in the lookup table.
CUSTOMER_LABELS = {"client_nom": "nom", "pays": "pays", "segment": "segment"}
PRODUCT_LABELS = {"produit_nom": "nom", "categorie": "categorie"}


def _lookup_columns(
    key: str, labels: Mapping[str, str], prefix: str = ""
) -> list[Column]:
    renamed = [col(source).alias(prefix + label) for label, source in labels.items()]
    return [col("id").alias(key), *renamed]


def enrich_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add labels and `prix` to orders, dropping those with an unmatched customer or product."""
    product_lookup = products.select(
        *_lookup_columns("produit_id", PRODUCT_LABELS),
        to_exact_price("prix").alias("prix"),
    )
    return orders.join(
        customers.select(*_lookup_columns("client_id", CUSTOMER_LABELS)), "client_id"
    ).join(product_lookup, "produit_id")


def price_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich orders into sale events, computing quantity times price in cents, output in euros."""
    return (
        enrich_orders(orders, customers, products)
        .withColumn("montant", cents_to_euros(line_total_cents("quantite", "prix")))
        .select("commande_id", *SALE_EVENT.names)
    )


def check_foreign_key(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add `status`: `known` if `key` matches a lookup id, `missing` if null, else `unknown`."""
    lookup_ids = lookup.select(col("id").alias(key), lit(True).alias("listed"))
    status = (
        when(col("listed"), "known").when(isnull(key), "missing").otherwise("unknown")
    )
    return df.join(lookup_ids, key, "left").select(*df.columns, status.alias("status"))


def fill_missing_labels(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Fill null labels from the lookup tables and count them in `filled_count`.

    Existing labels record the values at the time of sale, so they are never overwritten.
    """
    labels = [*CUSTOMER_LABELS, *PRODUCT_LABELS]
    current_customers = customers.select(
        *_lookup_columns("client_id", CUSTOMER_LABELS, "current_")
    )
    current_products = products.select(
        *_lookup_columns("produit_id", PRODUCT_LABELS, "current_")
    )
    filled = [
        (isnull(label) & isnotnull(f"current_{label}")).cast("int") for label in labels
    ]
    return (
        sales.join(current_customers, "client_id", "left")
        .join(current_products, "produit_id", "left")
        .withColumn("filled_count", sum(filled))
        .withColumns({label: coalesce(label, f"current_{label}") for label in labels})
        .select(*sales.columns, "filled_count")
    )


def price_mismatches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize, per product, the sale amounts that differ from quantity times catalogue price."""
    prices = products.select(
        col("id").alias("produit_id"), to_exact_price("prix").alias("prix")
    )
    # Each product has few distinct sale amounts, so pre-aggregating leaves few rows for the join
    # and the decimal arithmetic.
    amount_counts = (
        sales.filter(col("quantite").isNotNull())
        .groupBy("produit_id", "quantite", to_cents().alias("cents"))
        .agg(count("*").alias("sales"))
    )
    difference = col("excess")
    sales_count = col("sales")
    return (
        amount_counts.join(prices.filter(col("prix").isNotNull()), "produit_id")
        .withColumn("excess", col("cents") - line_total_cents("quantite", "prix"))
        .groupBy("produit_id")
        .agg(
            F.sum(sales_count).alias("checked_count"),
            F.sum(when(difference > 0, sales_count).otherwise(0)).alias("over_count"),
            F.sum(when(difference < 0, sales_count).otherwise(0)).alias("under_count"),
            cents_to_euros(F.sum(difference * sales_count)).alias("net_difference"),
        )
        .filter(col("over_count") + col("under_count") > 0)
    )
