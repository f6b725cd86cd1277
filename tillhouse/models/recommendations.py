"""Recommend the products each customer is most likely to buy next."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    mode,
    row_number,
    sequence,
    struct,
)

from tillhouse.operators.ranking import descending_order, top_n_per_group
from tillhouse.session import materialize

# Smoothing weight of the global popularity prior, as a pseudo-count of purchases.
PRIOR_PURCHASES = 4


def _ranked_products(purchases: DataFrame) -> DataFrame:
    """Compute each product's rank and buyer share, overall and within its most common category."""
    # Wrap the category in a struct so that joins on it are null-safe.
    category = struct(mode("categorie", deterministic=True).alias("name"))
    products = purchases.groupBy("produit_id").agg(
        count("*").alias("buyers"), category.alias("category")
    )
    order = descending_order("buyers", "produit_id")
    global_window = Window.partitionBy()
    category_window = Window.partitionBy("category")
    return products.withColumns(
        {
            "overall_rank": row_number().over(global_window.orderBy(*order)),
            "overall_share": col("buyers") / F.sum("buyers").over(global_window),
            "category_rank": row_number().over(category_window.orderBy(*order)),
            "category_share": col("buyers") / F.sum("buyers").over(category_window),
        }
    )


def recommend_products(dated_sales: DataFrame, cutoff: date, n: int = 5) -> DataFrame:
    """Return the top `n` unpurchased products for each customer with sales before `cutoff`.

    `score` estimates the probability that a product is the customer's next new purchase: their
    category preference, smoothed towards the global prior, times the product's share of buyers
    in that category.

    Candidate generation avoids a cross join with the full catalogue. If a customer bought k
    products in a ranking, its top `n` unpurchased products are within the first k + `n`. Reading
    the overall ranking and the customer's category rankings to that depth gives an exact result.
    """
    purchases = materialize(
        dated_sales.filter(col("event_date") < cutoff)
        .dropna(subset=["client_id", "produit_id"])
        .select("client_id", "produit_id", "categorie")
        .distinct()
        .groupBy("client_id", "produit_id")
        .agg(F.max("categorie").alias("categorie")),
        "purchases",
    )
    products = materialize(_ranked_products(purchases), "ranked-products")
    preferences = materialize(
        purchases.join(products, "produit_id")
        .groupBy("client_id", "category")
        .agg(count("*").alias("in_category"))
        .withColumn(
            "in_all", F.sum("in_category").over(Window.partitionBy("client_id"))
        ),
        "tastes",
    )

    def explode_candidate_ranks(count_col: str):
        return explode(sequence(lit(1), col(count_col).cast("int") + n))

    customer_term = col("in_category") * col("category_share")
    prior_term = col("overall_share") * PRIOR_PURCHASES
    score = (customer_term + prior_term) / (col("in_all") + PRIOR_PURCHASES)
    category_candidates = preferences.withColumn(
        "category_rank", explode_candidate_ranks("in_category")
    ).join(products, ["category", "category_rank"])
    global_candidates = (
        preferences.select("client_id", "in_all", lit(0).alias("in_category"))
        .distinct()
        .withColumn("overall_rank", explode_candidate_ranks("in_all"))
        .join(products, "overall_rank")
    )
    candidates = (
        category_candidates.unionByName(global_candidates)
        .groupBy("client_id", "produit_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["client_id", "produit_id"], "left_anti")
    )
    return top_n_per_group(
        candidates, ["client_id"], descending_order("score", "produit_id"), n
    ).select("client_id", "position", "produit_id", "score")
