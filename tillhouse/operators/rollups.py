"""Compute all aggregates that a silver job stores and reports, in two passes over the sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tillhouse.functions.money import to_cents, cents_to_euros, rounded_mean, sum_cents
from tillhouse.operators.cleaning import with_event_date
from tillhouse.operators.summaries import MONTHLY_KEYS, PRODUCT_KEYS
from tillhouse.session import materialize, run_concurrently


def _roll_up(
    sales: DataFrame, groupings: Mapping[str, Sequence[str]], metric: Column
) -> dict[str, DataFrame]:
    keys = list(dict.fromkeys(key for cols in groupings.values() for key in cols))
    totals = sales.groupingSets([list(cols) for cols in groupings.values()], *keys).agg(
        F.grouping_id().alias("left_out"),
        count("*").alias("sales"),
        sum_cents(to_cents()).alias("cents"),
        metric,
    )
    totals = materialize(totals, "rollup").withColumn(
        "montant", cents_to_euros("cents")
    )

    def grouping_id(cols: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in cols
        )

    return {
        n: totals.filter(col("left_out") == grouping_id(cols))
        for n, cols in groupings.items()
    }


def roll_up_sales(silver: DataFrame, for_reports: bool = True) -> dict[str, DataFrame]:
    """Return materialized sales totals by `product`, `hour` and `month`.

    If `for_reports` is set, also aggregate by `day`, `country` and `segment`.

    Each result has its grouping keys, `sales`, `cents` and `montant`. The product, hour and day
    totals also have `mean_quantity`, and the others have the distinct count `customers`.
    """
    quantity_groupings = {"product": PRODUCT_KEYS, "hour": ["heure"]}
    customer_groupings = {"month": MONTHLY_KEYS}
    if for_reports:
        quantity_groupings["day"] = ["event_date"]
        customer_groupings |= {"country": ["pays"], "segment": ["segment"]}
    quantity = rounded_mean(F.sum("quantite") * 100, count("quantite")).alias(
        "mean_quantity"
    )
    customer_count = count_distinct("client_id").alias("customers")
    passes = {
        "plain": lambda: _roll_up(
            with_event_date(silver), quantity_groupings, quantity
        ),
        "customers": lambda: _roll_up(silver, customer_groupings, customer_count),
    }
    quantity_rollups, customer_rollups = run_concurrently(
        silver.sparkSession, passes
    ).values()
    return quantity_rollups | customer_rollups
