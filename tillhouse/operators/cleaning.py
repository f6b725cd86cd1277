"""Clean bronze rows into sales. All steps are row-level and support batch and streaming input."""

import operator
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, make_date, month, year

from tillhouse.functions.money import round_to_cents
from tillhouse.functions.rules import is_sale, strict_rules
from tillhouse.functions.times import event_time, run_timestamp, weekday_name
from tillhouse.operators.frames import evaluate_once
from tillhouse.schemas import SALE_EVENT


def filter_valid_sales(events: DataFrame) -> DataFrame:
    """Keep valid sales, including duplicates, guest sales and unusual quantities."""
    return events.filter(is_sale())


def filter_valid_sales_strict(events: DataFrame) -> DataFrame:
    """Keep rows with a finite, non-negative amount, a customer id and a positive quantity."""
    return events.filter(reduce(operator.and_, strict_rules().values()))


def normalize_types(events: DataFrame) -> DataFrame:
    """Cast ids and quantities to their schema types and round the amount to cents."""
    integer_cols = ["vente_id", "client_id", "produit_id", "quantite"]
    casts = {
        name: col(name).try_cast(SALE_EVENT[name].dataType) for name in integer_cols
    }
    return events.withColumns(casts | {"montant": round_to_cents("montant")})


def clean_sales(events: DataFrame) -> DataFrame:
    """Filter and normalize sales. Filtering precedes rounding, so 0.004 is kept as 0.00."""
    return normalize_types(filter_valid_sales(events))


def add_calendar_columns(sales: DataFrame) -> DataFrame:
    """Add the event's year, month, weekday and hour; overwrite `jour` with the day of month."""
    calendar_cols = {
        "jour": dayofmonth("event_time"),
        "annee": year("event_time"),
        "mois": month("event_time"),
        "jour_semaine": weekday_name("event_time"),
        "heure": hour("event_time"),
    }
    return (
        sales.withColumn("event_time", event_time())
        .withColumns(calendar_cols)
        .drop("event_time")
    )


def add_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add `processed_at`. Pass the same `now` to share one timestamp across a run's tables."""
    return df.withColumn("processed_at", run_timestamp(now))


def build_silver(bronze: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the silver table: cleaned sales with calendar columns and a processing timestamp."""
    return add_processed_at(add_calendar_columns(clean_sales(bronze)), now)


def with_event_date(silver: DataFrame) -> DataFrame:
    """Derive `event_date` from the silver calendar columns."""
    return silver.withColumn("event_date", make_date("annee", "mois", "jour"))


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a parseable timestamp ("dated sales"); add `event_time` and `event_date`."""
    return (
        evaluate_once(sales, "event_time", event_time())
        .filter(col("event_time").isNotNull())
        .withColumn("event_date", col("event_time").cast("date"))
    )


def filter_date_range(
    sales: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Return dated sales with an event date from `start_date` to `end_date` (if given), inclusive.

    A time zone offset shifts a date by at most one day, so a pushed-down filter on the raw
    timestamp string drops most out-of-range rows before parsing.
    """
    prefilter = col("timestamp") >= str(start_date - timedelta(days=1))
    in_range = col("event_date") >= start_date
    if end_date is not None:
        prefilter &= col("timestamp") < str(end_date + timedelta(days=2))
        in_range &= col("event_date") <= end_date
    return filter_dated_sales(sales.filter(prefilter)).filter(in_range)


def standardize_timestamp(events: DataFrame) -> DataFrame:
    """Replace the `timestamp` string with its parsed value, or null if it cannot be parsed."""
    return events.withColumn("timestamp", event_time())
