"""Test that approximate aggregations stay within their error bounds of the exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from tests.support import get_dataset_dir, collect_sorted_rows, query_sales_rows
from tillhouse.operators import sketches
from tillhouse.queries import estimates


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_dir, empty_dir):
    return {"sample": get_dataset_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def assert_close(estimated: dict, customers: dict):
    assert estimated.keys() == customers.keys()
    for key, estimate in estimated.items():
        exact = len(customers[key] - {None})
        assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0), key


def test_approx_unique_customers_within_tolerance_at_every_level(spark, folder):
    customers = defaultdict(set)
    columns = "client_id, categorie, pays, month(event_time)::VARCHAR"
    for customer_id, *labels in query_sales_rows(folder, columns):
        for level in zip(["categorie", "pays", "mois", "all"], [*labels, None]):
            customers[level].add(customer_id)
    rows = collect_sorted_rows(estimates.approx_unique_customers(spark, folder))
    assert_close({(dimension, label): n for dimension, label, n in rows}, customers)


def test_approx_active_customers_within_tolerance_on_every_date(spark, folder):
    customers_by_day = defaultdict(set)
    for customer_id, day in query_sales_rows(folder, "client_id, event_date"):
        if customer_id is not None and day is not None:
            customers_by_day[day].add(customer_id)
    num_days = (
        (max(customers_by_day) - min(customers_by_day)).days + 1
        if customers_by_day
        else 0
    )
    dates = [min(customers_by_day) + timedelta(days=n) for n in range(num_days)]

    result = estimates.approx_active_customers(spark, folder).toArrow()
    for window_days in (7, 28):
        lags = [timedelta(days=n) for n in range(window_days)]
        exact = {
            day: set().union(*(customers_by_day[day - lag] for lag in lags))
            for day in dates
        }
        assert_close(
            dict(collect_sorted_rows(result, "date", f"active_{window_days}d")), exact
        )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for category, amount in query_sales_rows(folder, "categorie, cents / 100"):
        amounts[category].append(amount)
    rows = collect_sorted_rows(estimates.approx_amount_quantiles(spark, folder))
    assert len(rows) == 5 * len(amounts)
    for category, percentile, amount, count in rows:
        assert amount in amounts[category] and count == len(amounts[category])
        num_below = sum(other < amount for other in amounts[category])
        assert 100 * num_below <= (percentile + 0.5) * count
        assert (
            100 * (num_below + amounts[category].count(amount))
            >= (percentile - 0.5) * count
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sales = spark.range(900_000).select(
        (col("id") % 500_000).alias("client_id"), (col("id") % 3).alias("mois")
    )
    sketches_df = sketches.customer_sketches(sales, ["mois"])
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 17 * 1024
    counts_df = sketches.customers_from_sketches(sketches_df, ["mois"])
    estimated = dict(collect_sorted_rows(counts_df, "label", "customers"))
    exact = {"0": 300_000, "1": 300_000, "2": 300_000, None: 500_000}
    assert estimated == pytest.approx(exact, rel=0.05)


def test_detects_heavy_hitter_exactly_at_threshold(spark):
    id_ = when(col("id") % 200 == 0, -1).when(col("id") % 3 > 0, col("id"))
    sales = spark.range(0, 100_000, numPartitions=5).select(id_.alias("client_id"))
    actual = collect_sorted_rows(sketches.heavy_hitters(sales, ["client_id"]))
    assert actual == [("client_id", -1, 500, 100_000)]
