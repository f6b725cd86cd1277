"""Forecast hourly sales counts from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hour,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tillhouse.functions.times import hour_start
from tillhouse.operators.trends import HOUR, fill_hours
from tillhouse.session import materialize

# Half-lives of the recency weights, in days: short for the level, long for seasonality.
LEVEL_HALF_LIFE = 21
SEASONALITY_HALF_LIFE = 365

# Standard tuning constant of the Cauchy weight function, scaled for a median absolute deviation.
CAUCHY_WIDTH = 2.385 * 1.4826


def _build_training_hours(counts: DataFrame, cutoff: datetime) -> DataFrame:
    """Return zero-filled hourly sales from the first sale up to the cutoff, with a `date` column."""
    before_cutoff = col("heure") < cutoff
    # A sentinel row at the cutoff ensures that trailing hours without sales are zero-filled too.
    sentinel = counts.sparkSession.range(1).select(lit(cutoff), lit(0))
    hours = fill_hours(counts.filter(before_cutoff).union(sentinel), ["sales"])
    return hours.filter(before_cutoff).withColumn("date", to_date("heure"))


def _recency_weight(half_life: int) -> Column:
    return F.pow(0.5, col("age") / half_life)


def _with_weighted_median(
    days: DataFrame,
    output_col: str,
    value: Column,
    half_life: int,
    *partition_cols: str
) -> DataFrame:
    """Add the recency-weighted median of `value` within `partition_cols` as `output_col`."""
    window = Window.partitionBy(*partition_cols)
    weight = when(value.isNotNull(), _recency_weight(half_life))
    in_upper_half = 2 * F.sum(weight).over(window.orderBy(value)) >= F.sum(weight).over(
        window
    )
    candidates = days.withColumn(output_col, when(in_upper_half, value))
    return candidates.withColumn(output_col, F.min(output_col).over(window))


def _build_training_days(hours: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate by day, adding the weekday baseline (`usual`), the recent `level` and a `weight`.

    Older days are downweighted, as are outliers from the weekday baseline such as promotions or
    outages. No values are clipped and no days are dropped.
    """
    days = hours.groupBy("date").agg(F.sum("sales").alias("day_total"))
    age = datediff(lit(cutoff), "date")
    days = days.withColumns({"weekday": weekday("date"), "age": age})
    days = _with_weighted_median(
        days, "usual", col("day_total"), SEASONALITY_HALF_LIFE, "weekday"
    )
    ratio = try_divide("day_total", "usual")
    days = _with_weighted_median(days, "level", ratio, LEVEL_HALF_LIFE)
    days = _with_weighted_median(
        days, "spread", F.abs(ratio - 1), SEASONALITY_HALF_LIFE
    )
    scaled_residual = zeroifnull((ratio - 1) / (CAUCHY_WIDTH * col("spread") + 1e-9))
    weight = _recency_weight(SEASONALITY_HALF_LIFE) / (1 + F.pow(scaled_residual, 2))
    return materialize(days.withColumn("weight", weight), "training-days")


def _compute_hourly_shares(counts: DataFrame, days: DataFrame) -> DataFrame:
    """Compute the weighted share of daily sales for each `hour` of the day."""
    totals = (
        counts.join(days, to_date("heure") == col("date"))
        .groupBy(hour("heure").alias("hour"))
        .agg(F.sum(col("sales") * col("weight")).alias("sales"))
    )
    share = try_divide("sales", F.sum("sales").over(Window.partitionBy()))
    return totals.select("hour", share.alias("hour_share"))


def _estimate_weekday_sales(days: DataFrame) -> DataFrame:
    """Estimate sales for each `weekday` as its baseline scaled by the recent level."""
    return days.select(
        "weekday", (col("usual") * col("level")).alias("day_sales")
    ).distinct()


def forecast_hourly_sales(
    dated_sales: DataFrame, cutoff: datetime, hours: int
) -> DataFrame:
    """Return predicted and actual hourly sales for a horizon of `hours` starting at `cutoff`.

    Only sales before `cutoff` are used for training; if there are none, the result is empty. Each
    prediction is the weekday's expected sales multiplied by the hour's share of daily sales.
    """
    by_hour = dated_sales.groupBy(hour_start("event_time").alias("heure"))
    counts = materialize(by_hour.agg(count("*").alias("sales")), "hourly-counts")
    days = _build_training_days(_build_training_hours(counts, cutoff), cutoff)
    return (
        counts.sparkSession.range(0, hours, numPartitions=1)
        .filter(counts.filter(col("heure") < cutoff).exists())
        .select((lit(cutoff) + col("id") * lit(HOUR)).alias("heure"))
        .withColumns({"weekday": weekday("heure"), "hour": hour("heure")})
        .join(_estimate_weekday_sales(days), "weekday", "left")
        .join(_compute_hourly_shares(counts, days), "hour", "left")
        .join(counts, "heure", "left")
        .select(
            "heure",
            zeroifnull(col("day_sales") * col("hour_share")).alias("predicted_sales"),
            zeroifnull("sales").alias("actual_sales"),
        )
    )
