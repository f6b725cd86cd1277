"""Summary aggregations for dashboards, and queries over the stored summaries.

Dimension values are grouped without normalization, and null forms its own group.
Distinct customer counts are exact: Spark shuffles by group and customer, splitting skewed groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    make_date,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import (
    to_cents,
    cents_to_euros,
    exact_sum,
    rounded_mean,
    sum_cents,
)
from tillhouse.operators.ranking import descending_order

MONTHLY_KEYS = ("categorie", "pays", "mois")
PRODUCT_KEYS = ("produit_nom", "categorie")
CUBE_DIMENSIONS = ("categorie", "pays", "segment", "month")
# Keeps task memory under 1 GB for short dimension values, even if every row is a separate group.
CUBE_ROWS_PER_TASK = 2_000_000


def monthly_measures(
    sales: Column, total_cents: Column, customer_count: Column
) -> list[Column]:
    """Build the monthly summary measures from the underlying aggregate expressions."""
    return [
        sales.alias("nombre_ventes"),
        cents_to_euros(total_cents).alias("chiffre_affaires"),
        rounded_mean(total_cents, sales).alias("panier_moyen"),
        customer_count.alias("clients_uniques"),
    ]


def monthly_summary(silver: DataFrame, keys: Sequence[str] = MONTHLY_KEYS) -> DataFrame:
    """Aggregate sales count, revenue, mean sale amount and distinct customers per group.

    `mois` is the month number, so the same month is combined across years.
    """
    return silver.groupBy(*keys).agg(
        *monthly_measures(
            count("*"), sum_cents(to_cents()), count_distinct("client_id")
        )
    )


def add_up_monthly(summaries: DataFrame) -> DataFrame:
    """Merge partial monthly summaries. Rows in a group must count disjoint sets of customers."""
    revenue = sum_cents(to_cents("chiffre_affaires"))
    measures = monthly_measures(
        F.sum("nombre_ventes"), revenue, F.sum("clients_uniques")
    )
    return summaries.groupBy(*MONTHLY_KEYS).agg(*measures)


def group_buyers(silver: DataFrame) -> DataFrame:
    """Return the distinct customers in each monthly summary group."""
    return (
        silver.select(*MONTHLY_KEYS, "client_id").dropna(subset="client_id").distinct()
    )


def new_buyers(silver: DataFrame, known_buyers: DataFrame) -> DataFrame:
    """Return the `group_buyers` rows of `silver` that are not in `known_buyers`."""
    # Semi-join on this batch's customers first to avoid shuffling all known buyers.
    matched_buyers = known_buyers.join(
        silver.select("client_id").distinct(), "client_id", "left_semi"
    )
    return group_buyers(silver).subtract(
        matched_buyers.select(*MONTHLY_KEYS, "client_id")
    )


def monthly_increment(silver: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute the monthly summary increment for a batch of sales and its `new_buyers`."""
    columns = [*MONTHLY_KEYS, "nombre_ventes", "chiffre_affaires", "clients_uniques"]
    sales_delta = silver.select(*MONTHLY_KEYS, lit(1), "montant", lit(0)).toDF(*columns)
    return add_up_monthly(
        sales_delta.union(buyers.select(*MONTHLY_KEYS, lit(0), lit(0.0), lit(1)))
    )


def product_parts(sales: DataFrame) -> DataFrame:
    """Convert each sale to a partial aggregate for `add_up_products`."""
    return sales.select(
        *PRODUCT_KEYS,
        lit(1).alias("ventes_count"),
        col("montant").alias("revenue_total"),
        col("quantite").alias("quantite_sum"),
        isnotnull("quantite").cast("int").alias("quantite_count"),
    )


def add_up_products(parts: DataFrame) -> DataFrame:
    """Merge partial product aggregates, keeping the quantity sum and count for later merges."""
    quantity_sum = F.sum("quantite_sum")
    quantity_count = F.sum("quantite_count")
    return parts.groupBy(*PRODUCT_KEYS).agg(
        F.sum("ventes_count").alias("ventes_count"),
        exact_sum("revenue_total").alias("revenue_total"),
        rounded_mean(quantity_sum * 100, quantity_count).alias("quantite_moyenne"),
        quantity_sum.alias("quantite_sum"),
        quantity_count.alias("quantite_count"),
    )


def as_product_summary(totals: DataFrame) -> DataFrame:
    """Project product totals to the stored summary schema, sorted by descending revenue."""
    summary = totals.select(
        *PRODUCT_KEYS, "ventes_count", "revenue_total", "quantite_moyenne"
    )
    return summary.orderBy(*descending_order("revenue_total", *PRODUCT_KEYS))


def product_summary(sales: DataFrame) -> DataFrame:
    """Aggregate sales count, revenue and mean quantity by product name and category.

    Rows are sorted by descending revenue.
    """
    return as_product_summary(add_up_products(product_parts(sales)))


def add_up_hours(summaries: DataFrame) -> DataFrame:
    """Merge partial hourly summaries."""
    return summaries.groupBy("heure").agg(
        F.sum("ventes_count").alias("ventes_count"),
        exact_sum("revenue_total").alias("revenue_total"),
    )


def count_and_revenue(sales: DataFrame, key: str) -> DataFrame:
    """Aggregate sales count and revenue by `key`."""
    return sales.groupBy(key).agg(
        count("*").alias("ventes_count"), exact_sum().alias("revenue_total")
    )


def hour_of_day_summary(silver: DataFrame) -> DataFrame:
    """Aggregate sales count and revenue by hour of day across all dates, sorted by hour."""
    return count_and_revenue(silver, "heure").orderBy(asc_nulls_last("heure"))


def sales_cube(
    silver: DataFrame,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
    rows_per_task: int = CUBE_ROWS_PER_TASK,
) -> DataFrame:
    """Aggregate sales over every grouping set of `dimensions`.

    The defaults are category, country, segment and calendar month. `level` is a grouping ID with a
    bit set for each rolled-up dimension (8, 4, 2 and 1), distinguishing subtotals from null values.

    With a distinct customer count, `DataFrame.cube` would shuffle each customer's aggregates once
    per grouping set. Instead, they are repartitioned by customer once and then exploded. This
    preserves the partitioning, so each task counts its own customers for all grouping sets and
    shuffles only the totals. Guests are excluded from the customer count, so their rows are
    distributed by a hash of the dimensions to avoid skew.

    The explode multiplies each task's rows by the number of grouping sets, which adaptive query
    execution cannot infer from the shuffle size. The sales are therefore counted eagerly as an
    upper bound on the pre-aggregated rows, and the partition count is chosen so that each task
    produces at most about `rows_per_task` rows.
    """
    num_grouping_sets = 2 ** len(dimensions)
    parallelism = silver.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(silver.count() * num_grouping_sets / rows_per_task)
    )
    is_guest = isnull("client_id")
    partition_key = when(is_guest, xxhash64(*dimensions)).otherwise(col("client_id"))
    customer_totals = (
        silver.withColumn("month", make_date("annee", "mois", lit(1)))
        .groupBy(*dimensions, "client_id")
        .agg(count("*").alias("sales"), sum_cents(to_cents()).alias("cents"))
        .withColumns({"guest": is_guest, "client_id": partition_key})
        .repartition(num_partitions, "client_id")
    )
    masked_dimensions = {
        name: when(col("level").bitwiseAND(1 << bit) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        customer_totals.withColumn(
            "level", explode(lit(list(range(num_grouping_sets))))
        )
        .withColumns(masked_dimensions)
        .groupBy("level", *dimensions, "guest")
        .agg(
            F.sum("sales").alias("sales"),
            sum_cents("cents").alias("cents"),
            count_distinct("client_id").alias("buyers"),
        )
        .groupBy("level", *dimensions)
        .agg(
            F.sum("sales").alias("nombre_ventes"),
            cents_to_euros(sum_cents("cents")).alias("chiffre_affaires"),
            F.sum(when(col("guest"), 0).otherwise(col("buyers"))).alias(
                "clients_uniques"
            ),
        )
    )


def category_rollup(summary: DataFrame) -> DataFrame:
    """Roll up the monthly summary to revenue by category, excluding null and empty categories."""
    return (
        summary.filter(col("categorie") != "")
        .groupBy("categorie")
        .agg(exact_sum("chiffre_affaires").alias("total_revenue"))
    )


def country_revenue_for_month(summary: DataFrame, month: int) -> DataFrame:
    """Roll up the monthly summary to revenue by country for the given month number."""
    return (
        summary.filter(col("mois") == month)
        .groupBy("pays")
        .agg(exact_sum("chiffre_affaires").alias("total"))
    )


def summary_lineage(silver: DataFrame) -> DataFrame:
    """Return the source offset range per log partition for each monthly summary group."""
    return silver.groupBy(*MONTHLY_KEYS, "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.max("date_ingestion").alias("last_ingested"),
        count("*").alias("sales_count"),
        exact_sum().alias("revenue"),
    )


def reconcile(silver: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the groups whose count or revenue differs between silver and the monthly summary.

    `status` is `missing` for groups only in silver, `extra` for groups only in the summary and
    `different` otherwise.
    """
    # Wrap the join keys in a struct to make the join null-safe.
    join_key = struct(*MONTHLY_KEYS).alias("group")
    recomputed = (
        silver.groupBy(*MONTHLY_KEYS)
        .agg(count("*").alias("raw_count"), exact_sum().alias("raw_revenue"))
        .select(join_key, "raw_count", "raw_revenue")
    )
    stored = summary.select(
        join_key,
        col("nombre_ventes").alias("stored_count"),
        col("chiffre_affaires").alias("stored_revenue"),
    )
    totals_match = equal_null("raw_count", "stored_count") & equal_null(
        to_cents("raw_revenue"), to_cents("stored_revenue")
    )
    status = (
        when(isnull("stored_count"), "missing")
        .when(isnull("raw_count"), "extra")
        .otherwise("different")
    )
    measure_columns = ["raw_count", "stored_count", "raw_revenue", "stored_revenue"]
    return (
        recomputed.join(stored, "group", "full")
        .filter(~totals_match)
        .select("group.*", status.alias("status"), *measure_columns)
    )
