"""Approximate aggregations using mergeable sketches with bounded memory usage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tillhouse.operators.customers import filter_identified_customers
from tillhouse.operators.summaries import MONTHLY_KEYS

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _customer_sketch() -> Column:
    return hll_sketch_agg("client_id", SKETCH_BITS).alias("sketch")


def _estimate(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def customer_sketches(
    silver: DataFrame, keys: Sequence[str] = MONTHLY_KEYS
) -> DataFrame:
    """Build a HyperLogLog `sketch` of customer IDs for each group."""
    return silver.groupBy(*keys).agg(_customer_sketch())


def customers_from_sketches(
    sketches: DataFrame, keys: Sequence[str] = MONTHLY_KEYS
) -> DataFrame:
    """Merge sketches to estimate distinct customers per value of each key, and overall."""
    labels = {key: col(key) for key in keys} | {"all": lit(None)}
    dimension_structs = [
        struct(lit(dimension).alias("dimension"), label.cast("string").alias("label"))
        for dimension, label in labels.items()
    ]
    return (
        sketches.select(inline(array(*dimension_structs)), "sketch")
        .groupBy("dimension", "label")
        .agg(_estimate("sketch").alias("customers"))
    )


def active_customers(
    dated_sales: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing windows of `window_days` ending on each date.

    Daily sketches, rather than individual sales, are exploded across the following dates.
    """
    daily_sketches = (
        filter_identified_customers(dated_sales)
        .groupBy("event_date")
        .agg(_customer_sketch())
    )
    date_window = Window.orderBy("event_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Extend the range across gaps longer than the largest window so every date gets a row.
    end_date = greatest(
        date_add("event_date", max(window_days) - 1),
        date_sub(lead("event_date").over(date_window), 1),
    )
    age_days = datediff("date", "event_date")
    return (
        daily_sketches.withColumn(
            "until", least(end_date, F.max("event_date").over(unbounded_window))
        )
        .withColumn("date", explode(sequence("event_date", "until")))
        .groupBy("date")
        .agg(
            *[
                _estimate(when(age_days < n, col("sketch"))).alias(f"active_{n}d")
                for n in window_days
            ]
        )
    )


def amount_quantiles(
    sales: DataFrame,
    key: str = "categorie",
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate sale amount percentiles per group. Each estimate is an observed amount."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        sales.groupBy(key)
        .agg(
            percentile_approx("montant", fractions, PERCENTILE_ACCURACY).alias(
                "amount"
            ),
            count("*").alias("sales_count"),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select(key, inline(arrays_zip("percentile", "amount")), "sales_count")
    )


def heavy_hitters(
    sales: DataFrame,
    columns: Sequence[str] = ("client_id", "produit_id"),
    inverse_support: int = 200,
) -> DataFrame:
    """Return the IDs that occur in at least 1 / `inverse_support` of sales, with their counts.

    The first pass finds candidates using a fixed number of Misra-Gries counters per task, with no
    false negatives. The second pass counts those candidates. Neither shuffles the other IDs.
    """
    candidates = sales.freqItems(
        list(columns), support=1 / (inverse_support + 1)
    ).first()
    candidate_structs = [
        struct(
            lit(name).alias("dimension"),
            when(expr(f"`{name}` IN ({_id_list(ids)})"), col(name)).alias("id"),
        )
        for name, ids in zip(columns, candidates)
    ]
    total = F.sum("estimated_sales").over(Window.partitionBy("dimension"))
    return (
        sales.select(inline(array(*candidate_structs)))
        .groupBy("dimension", "id")
        .agg(count("*").alias("estimated_sales"))
        .withColumn("total_sales", total)
        .filter(
            isnotnull("id")
            & (col("estimated_sales") * inverse_support >= col("total_sales"))
        )
    )


def _id_list(ids: Sequence[int | None]) -> str:
    return ", ".join(f"{id_}L" for id_ in ids if id_ is not None) or "NULL"
