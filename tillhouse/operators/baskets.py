"""Market basket analysis. A basket is the set of products one customer bought on one date.

No basket is truncated or skipped. Combinations are aggregated map-side, so only partial counts
are shuffled, never one row per basket and combination.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.graph import connected_components
from tillhouse.session import materialize

BASKET = ["client_id", "event_date"]
SLICE_SIZE = 256


def basket_slices(dated_sales: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Materialize each basket as zero-indexed slices of up to `slice_size` sorted `products`."""
    items = dated_sales.select(*BASKET, "produit_id").dropna().distinct()
    return _slice_baskets(items, slice_size)


def _slice_baskets(items: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    position = row_number().over(Window.partitionBy(*BASKET).orderBy("produit_id")) - 1
    slices = (
        items.withColumn("slice", floor(position / slice_size))
        .groupBy(*BASKET, "slice")
        .agg(sort_array(collect_list("produit_id")).alias("products"))
    )
    return materialize(slices, "baskets")


def count_baskets(slices: DataFrame) -> int:
    """Count the baskets, including those with a single product."""
    return slices.filter(col("slice") == 0).count()


def baskets_per_product(slices: DataFrame) -> DataFrame:
    """Count the `baskets` that contain each product."""
    items = slices.select(explode("products").alias("produit_id"))
    return items.groupBy("produit_id").agg(count("*").alias("baskets"))


def _products_after(products_col: str, index_col: str) -> Column:
    """Return the products after the given zero-based index."""
    return F.slice(
        products_col, col(index_col) + 2, F.size(products_col) - col(index_col) - 1
    )


def _count_pairs(
    slices: DataFrame, pair_filter: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Count the baskets containing each product pair, optionally restricted by `pair_filter`.

    Each unit of work covers one or two slices, which bounds its cost and distributes a very large
    basket across many tasks.
    """
    within_slices = slices.select(
        "products", posexplode("products").alias("index", "produit_a")
    ).select("produit_a", _products_after("products", "index").alias("partners"))
    later_slices = slices.filter(col("slice") > 0).select(
        *BASKET, col("slice").alias("later_slice"), col("products").alias("partners")
    )
    between_slices = (
        slices.join(later_slices, BASKET)
        .filter(col("slice") < col("later_slice"))
        .repartition(*BASKET, "slice", "later_slice")
        .select(explode("products").alias("produit_a"), "partners")
    )
    partners = col("partners")
    if pair_filter is not None:
        partners = F.filter(
            partners, lambda partner: pair_filter(col("produit_a"), partner)
        )
    return (
        within_slices.unionByName(between_slices)
        .select("produit_a", explode(partners).alias("produit_b"))
        .groupBy("produit_a", "produit_b")
        .agg(count("*").alias("pair_baskets"))
    )


def baskets_per_pair(slices: DataFrame) -> DataFrame:
    """Return the joint and individual basket counts for each co-occurring product pair."""
    pairs = _count_pairs(slices)
    product_counts = baskets_per_product(slices)
    return (
        pairs.join(product_counts.toDF("produit_a", "baskets_a"), "produit_a")
        .join(product_counts.toDF("produit_b", "baskets_b"), "produit_b")
        .select(*pairs.columns, "baskets_a", "baskets_b")
    )


def product_affinity(slices: DataFrame) -> DataFrame:
    """Return pair counts with `lift`: the observed count over that expected under independence."""
    marginal_product = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("pair_baskets") * float(count_baskets(slices)) / marginal_product
    return baskets_per_pair(slices).withColumn("lift", lift)


def product_families(
    slices: DataFrame, min_baskets: int = 2, min_pct: int = 5
) -> DataFrame:
    """Group products into connected components, using the lowest product id as `family_id`.

    Two products share an edge if they co-occur in at least `min_baskets` baskets and their Jaccard
    similarity is at least `min_pct` percent. Candidates that cannot qualify are pruned before
    counting: products in fewer than `min_baskets` baskets, and pairs where one product's basket
    count is below `min_pct` percent of the other's.
    """
    product_counts = materialize(baskets_per_product(slices), "product-baskets")
    items = slices.select(*BASKET, explode("products").alias("produit_id"))
    items = items.join(
        product_counts.filter(col("baskets") >= min_baskets), "produit_id"
    )
    rarest_first = _slice_baskets(
        items.withColumn("produit_id", struct("baskets", "produit_id"))
    )
    pairs = _count_pairs(
        rarest_first, lambda a, b: a["baskets"] * 100 >= b["baskets"] * min_pct
    )

    pair_count = col("pair_baskets")
    union_count = col("produit_a.baskets") + col("produit_b.baskets") - pair_count
    similar_pairs = pairs.filter(
        (pair_count >= min_baskets) & (pair_count * 100 >= union_count * min_pct)
    )
    edges = similar_pairs.select("produit_a.produit_id", "produit_b.produit_id").toDF(
        "one", "other"
    )
    members = connected_components(edges)
    members = members.toDF("produit_id", "family_id")
    sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return product_counts.join(
        members.join(sizes, "family_id"), "produit_id", "left"
    ).select(
        "produit_id",
        coalesce("family_id", "produit_id").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def frequent_bundles(
    slices: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find itemsets of 2 to `max_size` products whose support meets `min_baskets` and `min_share`.

    Each pass extends only the frequent itemsets by one product. Every basket containing an itemset
    tracks its candidate extensions in `options`, which are pruned to those found to be frequent.
    The cost therefore scales with the frequent itemsets, not with all subsets of a basket.
    """
    min_support = max(min_baskets, math.ceil(min_share * count_baskets(slices)))
    frequent_products = baskets_per_product(slices).filter(
        col("baskets") >= min_support
    )
    # At most (mean basket size) / min_share products are frequent, which bounds the array sizes.
    candidates = materialize(
        slices.select(*BASKET, explode("products").alias("produit_id"))
        .join(frequent_products, "produit_id", "left_semi")
        .groupBy(*BASKET)
        .agg(sort_array(collect_list("produit_id")).alias("options"))
        .filter(F.size("options") > 1)
        .select("options"),
        "popular-baskets",
    ).withColumn("bundle", lit(None).cast("string"))

    extended_bundle = concat_ws(",", "bundle", col("product").cast("string")).alias(
        "bundle"
    )
    results = []
    for size in range(2, max_size + 1):
        candidates = (
            candidates.select("*", posexplode("options").alias("index", "product"))
            .filter(col("index") < F.size("options") - 1)
            .select(
                extended_bundle, _products_after("options", "index").alias("options")
            )
        )
        frequent_itemsets = materialize(
            candidates.select("bundle", explode("options").alias("product"))
            .groupBy("bundle", "product")
            .agg(count("*").alias("basket_count"))
            .filter(col("basket_count") >= min_support),
            "bundles",
        )
        results.append(
            frequent_itemsets.select(
                extended_bundle, lit(size).alias("size"), "basket_count"
            )
        )
        extensions = frequent_itemsets.groupBy("bundle").agg(
            collect_list("product").alias("followers")
        )
        candidates = candidates.join(
            extensions.filter(F.size("followers") > 1), "bundle"
        ).select("bundle", array_intersect("options", "followers").alias("options"))
    return union_all(results)
