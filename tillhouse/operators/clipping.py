"""Estimate typical sale amounts with iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import to_cents, cents_to_euros, integer_divide
from tillhouse.functions.rules import add_float_tolerance
from tillhouse.operators.frames import union_all
from tillhouse.session import checkpoint_and_count, materialize

BROADCAST_GROUPS = 10_000

# Squaring larger amounts risks decimal overflow, so groups containing any fall back to doubles.
EXACT_CENTS = 1e15


def _histogram_stats() -> list[Column]:
    """Return histogram aggregates: sales count, mean, sample standard deviation, min and max."""
    amount = when(col("cents") <= EXACT_CENTS, col("cents")).cast("decimal(38, 0)")
    count = F.sum("sales")
    total = F.sum(amount * col("sales"))
    sum_squares = F.sum(amount * amount * col("sales"))
    # Centre on the mean's integer part in exact arithmetic to avoid catastrophic cancellation.
    remainder = total % count
    centred_squares = sum_squares - integer_divide(total, count) * (total + remainder)
    variance = try_divide(
        centred_squares.cast("double") - F.pow(remainder, 2) / count, count - 1
    )
    fits_decimal = F.max("cents") <= EXACT_CENTS
    approx_mean = F.sum(col("cents") * col("sales")) / count
    approx_squares = F.sum(F.pow("cents", 2) * col("sales")) - count * F.pow(
        approx_mean, 2
    )
    approx_variance = try_divide(greatest(approx_squares, lit(0.0)), count - 1)
    return [
        count.alias("kept"),
        when(fits_decimal, total.cast("double") / count)
        .otherwise(approx_mean)
        .alias("mean"),
        sqrt(when(fits_decimal, variance).otherwise(approx_variance)).alias(
            "deviation"
        ),
        F.min("cents").alias("lowest"),
        F.max("cents").alias("highest"),
    ]


def clip_outliers(
    sales: DataFrame, key: str = "categorie", sigmas: float = 3
) -> DataFrame:
    """Summarize each group after iteratively removing amounts beyond `sigmas` standard deviations.

    Sales are scanned once into a histogram of distinct amounts. A group's retained amounts always
    form a contiguous range, so each iteration aggregates only that range, and only for groups that
    have not converged.
    """
    # Wrap the group key in a struct so that joins on it are null-safe.
    histogram = materialize(
        sales.groupBy(key, to_cents().alias("cents"))
        .agg(F.count("*").alias("sales"))
        .select(struct(key).alias("group"), "cents", "sales"),
        "amounts",
    )
    agg_exprs = _histogram_stats()
    threshold = col("deviation") * add_float_tolerance(sigmas)
    lower = greatest(col("mean") - threshold, "lowest")
    upper = least(col("mean") + threshold, "highest")
    has_outliers = (threshold > 0) & (
        (lower > col("lowest")) | (upper < col("highest"))
    )

    iteration_stats, inliers = [], histogram
    while True:
        stats, num_pending = checkpoint_and_count(
            inliers.groupBy("group").agg(*agg_exprs), has_outliers
        )
        iteration_stats.append(stats)
        if num_pending == 0:
            break
        bounds = stats.filter(has_outliers)
        inliers = histogram.join(
            broadcast(bounds) if num_pending <= BROADCAST_GROUPS else bounds, "group"
        )
        inliers = inliers.filter(col("cents").between(lower, upper))

    return (
        union_all(iteration_stats)
        .groupBy(col(f"group.{key}").alias(key))
        .agg(
            (F.count("*") - 1).cast("int").alias("rounds"),
            F.min("kept").alias("kept_count"),
            (F.max("kept") - F.min("kept")).alias("removed_count"),
            cents_to_euros(min_by("mean", "kept")).alias("mean_amount"),
            cents_to_euros(F.min("highest")).alias("max_amount"),
        )
    )
