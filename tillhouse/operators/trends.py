"""Time series aggregations of sales.

Sales are aggregated by calendar period before window functions are applied, so window sizes
depend on the number of periods rather than the number of sales.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    hour,
    lead,
    least,
    lit,
    month,
    rank,
    sequence,
    stddev_samp,
    try_divide,
    when,
    year,
)

from tillhouse.functions.money import to_cents, cents_to_euros, exact_sum
from tillhouse.functions.rules import add_float_tolerance
from tillhouse.functions.times import hour_start, month_start
from tillhouse.operators.ranking import scale_to_max
from tillhouse.session import materialize

HOUR = timedelta(hours=1)


def daily_trend(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and sales count by `event_date`."""
    return sales.groupBy(col("event_date").alias("date")).agg(
        exact_sum().alias("daily_revenue"), count("*").alias("daily_sales")
    )


def daily_chart(
    dated_sales: DataFrame, days: int = 10, width: int = 40, latest: bool = False
) -> DataFrame:
    """Build chart bars for the earliest (or latest) days, scaled to all-time peak daily revenue."""
    bars = scale_to_max(
        daily_trend(dated_sales).drop("daily_sales"), "daily_revenue", width
    )
    return (
        bars.dropna(subset=["bar_length"])
        .orderBy("date", ascending=not latest)
        .limit(days)
    )


def fill_hours(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Fill hourly gaps between the first and last `heure`, setting missing measures to 0."""
    next_hour = lead("heure").over(Window.orderBy("heure"))
    intervals = totals.withColumn("until", coalesce(next_hour - HOUR, "heure"))
    # Explode by day first so an outlier date centuries away cannot create a huge array or task.
    days = intervals.withColumn(
        "day", explode(sequence("heure", "until", lit(24 * HOUR)))
    )
    days = days.repartition("day")
    last_hour = least(col("day") + 23 * HOUR, col("until"))
    hours = days.withColumn("hour", explode(sequence("day", last_hour, lit(HOUR))))
    is_observed = col("hour") == col("heure")
    return hours.select(
        col("hour").alias("heure"),
        *[
            coalesce(when(is_observed, col(name)), lit(0)).alias(name)
            for name in measures
        ],
    )


def hourly_series(dated_sales: DataFrame) -> DataFrame:
    """Aggregate sales count, revenue and quantity by calendar hour, filling gaps with 0."""
    totals = dated_sales.groupBy(hour_start("event_time").alias("heure")).agg(
        count("*").alias("ventes_count"),
        exact_sum().alias("revenue_total"),
        F.sum("quantite").alias("total_quantite"),
    )
    return fill_hours(totals, ["ventes_count", "revenue_total", "total_quantite"])


def hourly_anomalies(series: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return hours with revenue over `z_threshold` standard deviations from the series mean."""
    series = materialize(series.select("heure", "revenue_total"), "hourly-revenue")
    revenue = to_cents("revenue_total")
    mean, stddev = series.agg(avg(revenue), stddev_samp(revenue)).first()
    z_score = try_divide(revenue - lit(mean), lit(stddev))
    return (
        series.select("heure", "revenue_total", z_score.alias("z_score"))
        .filter(F.abs("z_score") > add_float_tolerance(z_threshold))
        .withColumn("kind", when(col("z_score") > 0, "spike").otherwise("drop"))
    )


def seasonal_alerts(
    totals: DataFrame, days: int = 14, z_threshold: float = 3
) -> DataFrame:
    """Return hours with `revenue` over `z_threshold` standard deviations from their baseline.

    The baseline is the mean for the same hour of day over the preceding `days` days. Hours with
    an incomplete or zero-variance history are skipped.
    """
    baseline_window = (
        Window.partitionBy(hour("heure")).orderBy("heure").rowsBetween(-days, -1)
    )
    revenue = to_cents("revenue")
    rolling_stats = fill_hours(totals, ["revenue"]).withColumns(
        {
            "history": count("*").over(baseline_window),
            "mean": avg(revenue).over(baseline_window),
            "deviation": stddev_samp(revenue).over(baseline_window),
        }
    )
    residual = revenue - col("mean")
    stddev = col("deviation")
    is_anomaly = (stddev > 0) & (
        F.abs(residual) > stddev * add_float_tolerance(z_threshold)
    )
    return rolling_stats.filter((col("history") == days) & is_anomaly).select(
        "heure",
        "revenue",
        cents_to_euros("mean").alias("baseline"),
        when(residual > 0, "spike").otherwise("drop").alias("kind"),
    )


def year_over_year(dated_sales: DataFrame) -> DataFrame:
    """Compare each category's monthly revenue with the same month of the previous year."""
    monthly_revenue = dated_sales.groupBy(
        "categorie",
        year("event_date").alias("annee"),
        month("event_date").alias("mois"),
    ).agg(exact_sum().alias("revenue"))
    prior_year_window = (
        Window.partitionBy("categorie", "mois").orderBy("annee").rangeBetween(-1, -1)
    )
    previous_cents = to_cents("previous_revenue")
    return monthly_revenue.withColumn(
        "previous_revenue", F.max("revenue").over(prior_year_window)
    ).withColumn(
        "growth_pct",
        try_divide((to_cents("revenue") - previous_cents) * 100.0, previous_cents),
    )


def rank_movement(dated_sales: DataFrame) -> DataFrame:
    """Rank product names by monthly revenue and compute the month-over-month rank change."""
    monthly_revenue = dated_sales.groupBy(
        month_start("event_date").alias("month"), "produit_nom"
    ).agg(exact_sum().alias("revenue"))
    rank_window = Window.partitionBy("month").orderBy(desc("revenue"))
    prior_month_window = (
        Window.partitionBy("produit_nom")
        .orderBy(year("month") * 12 + month("month"))
        .rangeBetween(-1, -1)
    )
    return (
        monthly_revenue.withColumn("rank", rank().over(rank_window))
        .withColumn("previous_rank", F.max("rank").over(prior_month_window))
        .withColumn("places_gained", col("previous_rank") - col("rank"))
    )


def revenue_as_of_close(dated_sales: DataFrame) -> DataFrame:
    """Compute daily totals as of end of day, and final totals including late-arriving sales."""
    ingested_by_close = col("date_ingestion").cast("date") <= col("event_date")
    return dated_sales.groupBy(col("event_date").alias("date")).agg(
        count_if(ingested_by_close).alias("close_count"),
        exact_sum(when(ingested_by_close, col("montant")).otherwise(0)).alias(
            "close_revenue"
        ),
        count("*").alias("final_count"),
        exact_sum().alias("final_revenue"),
        F.max("date_ingestion").alias("settled_at"),
    )


def sales_velocity(dated_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold per catalogue product in the 7 and 28 days up to the latest sale."""
    daily_units = materialize(
        dated_sales.filter(col("quantite") > 0)
        .groupBy("produit_id", "event_date")
        .agg(F.sum("quantite").alias("units")),
        "daily-units",
    )
    latest_day = daily_units.agg(F.max("event_date")).scalar()
    trailing_units = (
        daily_units.withColumn("age", datediff(latest_day, "event_date"))
        .groupBy("produit_id")
        .agg(
            F.sum(when(col("age") < 7, col("units"))).alias("units_7d"),
            F.sum(when(col("age") < 28, col("units"))).alias("units_28d"),
            F.max("event_date").alias("last_sold"),
        )
    )
    return (
        products.select(col("id").alias("produit_id"))
        .join(trailing_units, "produit_id", "left")
        .fillna(0, ["units_7d", "units_28d"])
        .withColumn("units_per_day", col("units_28d") / 28)
        .select("produit_id", "units_7d", "units_28d", "units_per_day", "last_sold")
    )
