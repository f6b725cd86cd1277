"""What each customer buys, and when.

One customer may hold a large share of all sales, so no task here is given a customer's whole
history: sales are aggregated first, or cut into pieces.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    inline,
    lit,
    min_by,
    months_between,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.money import (
    to_cents,
    cents_sort_key,
    cents_to_euros,
    exact_sum,
    percent,
)
from tillhouse.functions.times import MICROS_PER_SECOND, month_start, time_bucket_start
from tillhouse.operators.sequences import running_totals, with_range_buckets
from tillhouse.schemas import RECORD_ID
from tillhouse.session import materialize

# Distinct values are ranked in blocks of 2 ** 16 consecutive integers.
VALUE_BLOCK_BITS = 16


def filter_identified_customers(sales: DataFrame) -> DataFrame:
    """Leave out the sales to guests, who have no customer id."""
    return sales.filter(col("client_id").isNotNull())


def lifetime_value(sales: DataFrame) -> DataFrame:
    """Amount, sales and first and last `event_time` per customer; all guests share one row."""
    return sales.groupBy("client_id").agg(
        exact_sum().alias("lifetime_amount"),
        count("*").alias("sales_count"),
        F.min("event_time").alias("first_sale"),
        F.max("event_time").alias("last_sale"),
    )


def journeys(dated_sales: DataFrame) -> DataFrame:
    """Number each customer's sales, with the product before and the amount spent so far."""
    order = ["event_time", *RECORD_ID]
    purchases = filter_identified_customers(dated_sales).select(
        "client_id", *order, "produit_id", "montant"
    )
    steps = running_totals(
        with_range_buckets(purchases, ["client_id", *order]),
        key=["client_id"],
        piece="piece",
        order=order,
        totals={"step": lit(1), "spent": to_cents()},
        previous={"previous_produit_id": "produit_id"},
    )
    return steps.select(
        "client_id",
        "step",
        "event_time",
        "produit_id",
        "montant",
        "previous_produit_id",
        cents_to_euros("spent").alias("running_amount"),
    )


def recency_frequency_monetary(dated_sales: DataFrame) -> DataFrame:
    """Per customer: days from their last sale to the last of anyone, sales and amount spent."""
    customers = materialize(
        filter_identified_customers(dated_sales)
        .groupBy("client_id")
        .agg(
            F.max("event_date").alias("last_date"),
            count("*").alias("frequency"),
            exact_sum().alias("monetary"),
        ),
        "customer-totals",
    )
    recency = datediff(customers.agg(F.max("last_date")).scalar(), "last_date")
    return customers.select(
        "client_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score rows on integer measures: 1 plus `levels` times the share of strictly lower rows.

    Instead of ranking every row, this finds the exact values at which a score steps up, from the
    counts of distinct values, and compares each row with those few.
    """
    named_values = [
        struct(lit(name).alias("measure"), value.cast("bigint").alias("value"))
        for name, value in measures.items()
    ]
    counts = df.select(inline(array(*named_values))).groupBy("measure", "value").count()
    ranked = running_totals(
        counts.withColumn("block", shiftright("value", VALUE_BLOCK_BITS)),
        key=["measure"],
        piece="block",
        order=["value"],
        totals={"at_or_below": col("count")},
    )
    total = df.count()
    lower = col("at_or_below") - col("count")
    first_reaching = [
        F.min(when(lower * levels >= step * total, col("value")))
        for step in range(1, levels)
    ]
    steps = dict(
        ranked.groupBy("measure").agg(array_compact(array(*first_reaching))).collect()
    )
    return df.withColumns(
        {
            name: sum(
                ((value >= step).cast("int") for step in steps.get(name, [])), lit(1)
            )
            for name, value in measures.items()
        }
    )


def rfm_scores(dated_sales: DataFrame, levels: int = 5) -> DataFrame:
    """Score every customer from 1 (worst) to `levels` on recency, frequency and amount spent."""
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": cents_sort_key("monetary"),
    }
    return with_quantile_scores(
        recency_frequency_monetary(dated_sales), measures, levels
    )


def cohort_retention(dated_sales: DataFrame) -> DataFrame:
    """For each month's new customers, how many bought in each later month, and for how much."""
    active_months = (
        filter_identified_customers(dated_sales)
        .groupBy("client_id", month_start("event_date").alias("month"))
        .agg(F.sum(to_cents()).alias("cents"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("client_id")))
    )
    cells = active_months.groupBy(
        "cohort", months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(
        count("*").alias("active_customers"),
        cents_to_euros(F.sum("cents")).alias("revenue"),
    )
    # Everyone is active in their first month, so that month's count is the largest.
    size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cells.select(
        "cohort",
        "months_since",
        size.alias("cohort_size"),
        "active_customers",
        "revenue",
    ).withColumn("retention_pct", percent("active_customers", "cohort_size"))


def purchase_velocity(
    dated_sales: DataFrame, seconds: int, seconds_ahead: int = 0
) -> DataFrame:
    """Per customer and `event_time`, `recent_sales`: their log records in the `seconds` up to it.

    With `seconds_ahead`, those that follow so soon count too, as do both ends. Instants are
    ordered in short time slots, and those near the border of a slot are also lent to its
    neighbour, so that each finds all it has to count in its own slot.
    """
    instants = (
        filter_identified_customers(dated_sales)
        .groupBy("client_id", "event_time")
        .agg(count_distinct(*RECORD_ID).alias("sales"))
    )
    span = seconds * MICROS_PER_SECOND
    ahead = seconds_ahead * MICROS_PER_SECOND
    first_slot, own_slot, last_slot = (
        time_bucket_start(
            timestamp_micros(col("micros") + shift), 10 * (seconds + seconds_ahead)
        )
        for shift in (-ahead, 0, span)
    )
    both_slots = array(first_slot, last_slot)
    slots = when(first_slot == last_slot, array(own_slot)).otherwise(both_slots)
    in_slot = Window.partitionBy("client_id", "slot").orderBy("micros")
    # Two growing frames cost one step per row, whereas a sliding one is summed afresh each time.
    until_now = F.sum("sales").over(
        in_slot.rangeBetween(Window.unboundedPreceding, ahead)
    )
    too_old = F.sum("sales").over(
        in_slot.rangeBetween(Window.unboundedPreceding, -span - 1)
    )
    return (
        instants.withColumn("micros", unix_micros("event_time"))
        .withColumn("slot", explode(slots))
        .withColumn("recent_sales", until_now - zeroifnull(too_old))
        .filter(col("slot") == own_slot)
        .select("client_id", "event_time", "recent_sales")
    )


def purchase_bursts(
    dated_sales: DataFrame, seconds: int = 60, min_sales: int = 8
) -> DataFrame:
    """Customers with `min_sales` or more log records within `seconds`, and their first peak."""
    highest_then_earliest = struct(-col("recent_sales"), "event_time")
    return (
        purchase_velocity(dated_sales, seconds)
        .filter(col("recent_sales") >= min_sales)
        .groupBy("client_id")
        .agg(
            F.max("recent_sales").alias("peak_sales"),
            min_by("event_time", highest_then_earliest).alias("peak_end"),
        )
    )
