"""Revenue reports by product, country, segment and amount.

Each report aggregates sales in a single scan before ranking or scaling the small result.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    substring,
)

from tillhouse.functions.money import to_cents, exact_mean, exact_sum
from tillhouse.operators.frames import literal_rows, union_with_label
from tillhouse.operators.ranking import (
    descending_order,
    scale_to_max,
    share_of_total,
    top_n,
    top_n_per_group,
    with_position,
)
from tillhouse.operators.summaries import PRODUCT_KEYS


def revenue_by(
    sales: DataFrame, *keys: str, name: str = "total_revenue", amount: str = "montant"
) -> DataFrame:
    """Sum revenue by `keys`. Pass a different `amount` column to roll up an existing summary."""
    return sales.groupBy(*keys).agg(exact_sum(amount).alias(name))


def overall_statistics(sales: DataFrame) -> DataFrame:
    """Return one row: revenue (null if empty), sales count and distinct product/customer counts."""
    return sales.agg(
        exact_sum().alias("total_revenue"),
        count("*").alias("total_sales"),
        count_distinct("produit_id").alias("unique_products"),
        count_distinct("client_id").alias("unique_customers"),
    )


def product_insights(product_summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue. `avg_price` is the mean per sale, not per unit."""
    products = product_summary.select(
        *PRODUCT_KEYS,
        col("revenue_total").alias("total_revenue"),
        col("ventes_count").alias("sales_count"),
        (to_cents("revenue_total") / (col("ventes_count") * 100)).alias("avg_price"),
    )
    return top_n(products, descending_order("total_revenue", *PRODUCT_KEYS), n)


def product_ranking(sales: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top `n` product names by revenue across all categories; ties share a rank."""
    totals = revenue_by(sales, "produit_nom", name="total_montant")
    top_products = totals.orderBy(
        *descending_order("total_montant", "produit_nom")
    ).limit(n)
    return top_products.select(
        rank().over(Window.orderBy(desc("total_montant"))).alias("rank"), "*"
    )


def category_revenue(sales: DataFrame, amount: str = "montant") -> DataFrame:
    """Rank all categories, including the null category, by descending revenue."""
    categories = revenue_by(sales, "categorie", amount=amount)
    return with_position(categories, descending_order("total_revenue", "categorie"))


def country_insights(sales: DataFrame) -> DataFrame:
    """Return revenue, sales count and distinct customer count per country, ranked by revenue."""
    countries = sales.groupBy("pays").agg(
        exact_sum().alias("total_revenue"),
        count("*").alias("sales_count"),
        count_distinct("client_id").alias("unique_customers"),
    )
    return rank_countries(countries)


def rank_countries(countries: DataFrame) -> DataFrame:
    """Rank the rows of a country report by descending `total_revenue`."""
    ranked = with_position(countries, descending_order("total_revenue", "pays"))
    return ranked.select(*countries.columns, "position")


def country_revenue(sales: DataFrame, n: int = 100) -> DataFrame:
    """Return the top `n` countries by revenue."""
    return top_n(
        revenue_by(sales, "pays"), descending_order("total_revenue", "pays"), n
    )


def segment_summary(sales: DataFrame) -> DataFrame:
    """Return the distinct customer count, revenue and mean sale amount per customer segment."""
    return sales.groupBy("segment").agg(
        count_distinct("client_id").alias("customer_count"),
        exact_sum().alias("segment_revenue"),
        exact_mean().alias("avg_transaction_value"),
    )


def segment_shares(sales: DataFrame) -> DataFrame:
    """Return the segment summary with revenue shares, ranked by descending revenue."""
    return rank_segments(segment_summary(sales))


def rank_segments(summary: DataFrame) -> DataFrame:
    """Add revenue shares and positions to the rows of a `segment_summary`."""
    segments = share_of_total(summary, "segment_revenue")
    ranked = with_position(segments, descending_order("segment_revenue", "segment"))
    return ranked.select(*segments.columns, "position")


def product_by_segment(sales: DataFrame) -> DataFrame:
    """Sum revenue by product name and customer segment."""
    totals = revenue_by(sales, "produit_nom", "segment", name="montant")
    return totals.withColumnRenamed("produit_nom", "produit")


def product_country_totals(sales: DataFrame) -> DataFrame:
    """Sum amount and quantity by product name and country."""
    return sales.groupBy("produit_nom", "pays").agg(
        exact_sum().alias("total_montant"), F.sum("quantite").alias("total_quantite")
    )


def top_products_per_country(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return each country's top `n` product names by revenue, with their share of its total."""
    totals = sales.groupBy("pays", "produit_nom").agg(
        exact_sum().alias("revenue"), count("*").alias("sales_count")
    )
    shares = share_of_total(totals, "revenue", within=["pays"])
    return top_n_per_group(
        shares, ["pays"], descending_order("revenue", "produit_nom"), n
    ).select("pays", "position", "produit_nom", "revenue", "sales_count", "share_pct")


def revenue_bands(sales: DataFrame, bounds: Sequence[float]) -> DataFrame:
    """Return sales count and revenue per amount band (lower bound inclusive), or 0 if empty."""
    if any(low >= high for low, high in pairwise([0, *bounds])):
        raise ValueError(
            f"bounds must be positive and strictly rising, got {list(bounds)}"
        )
    bands = literal_rows(
        sales.sparkSession,
        [
            {"band": band, "lower_bound": low, "upper_bound": high}
            for band, (low, high) in enumerate(pairwise([0, *bounds, None]), start=1)
        ],
        "band int, lower_bound double, upper_bound double",
    )
    band = sum(((col("montant") >= bound).cast("int") for bound in bounds), lit(1))
    totals = sales.groupBy(band.alias("band")).agg(
        count("*").alias("sales_count"), exact_sum().alias("revenue")
    )
    all_bands = bands.join(totals, "band", "left").fillna(0, ["sales_count", "revenue"])
    return share_of_total(all_bands, "revenue")


def bar_charts(silver: DataFrame) -> DataFrame:
    """Return bar chart data for revenue by category, top product and hour of day."""
    # All three charts read this aggregate, so Spark scans the sales once and reuses the shuffle.
    totals = revenue_by(silver, *PRODUCT_KEYS, "heure", name="montant")
    return build_bar_charts(totals, totals)


def build_bar_charts(
    product_totals: DataFrame,
    hour_totals: DataFrame,
    width: int = 50,
    max_products: int = 5,
    label_length: int = 20,
) -> DataFrame:
    """Build the `bar_charts` data from `montant` totals at product and hour grain, or finer."""
    by_category = revenue_by(product_totals, "categorie", name="revenue")
    by_product = revenue_by(product_totals, *PRODUCT_KEYS, name="revenue")
    by_hour = revenue_by(hour_totals, "heure", name="revenue")

    def build_bars(ranked: DataFrame, label: Column) -> DataFrame:
        labelled = ranked.select("position", label.alias("label"), "revenue")
        return scale_to_max(labelled, "revenue", width)

    charts = {
        "category": build_bars(
            with_position(by_category, descending_order("revenue", "categorie")),
            col("categorie"),
        ),
        "product": build_bars(
            top_n(by_product, descending_order("revenue", *PRODUCT_KEYS), max_products),
            substring("produit_nom", 1, label_length),
        ),
        "hour": build_bars(
            with_position(by_hour, [asc_nulls_last("heure")]),
            concat(lit("Hour "), col("heure").cast("string")),
        ),
    }
    return union_with_label("chart", charts).fillna(0, ["bar_length"])
