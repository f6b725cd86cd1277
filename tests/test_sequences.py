"""Test operators that split long sequences into buckets against plain Python reference results."""

import random
from datetime import timedelta
from itertools import pairwise

from pyspark.sql.functions import col, lit

from tests.support import (
    START,
    assert_rows_equal,
    timestamp_after,
    dated_sales,
    create_df,
    collect_sorted_rows,
)
from tillhouse.operators import customers
from tillhouse.operators.log_audit import BLOCK_BITS, offset_gaps
from tillhouse.operators.sequences import with_range_buckets
from tillhouse.operators.sessions import customer_sessions
from tillhouse.schemas import BIGINT, INT, schema_of
from tillhouse.session import temporary_setting

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def test_range_buckets_are_balanced_for_identical_rows(spark):
    df = spark.range(0, 8000, numPartitions=4).select(lit(1).alias("key"))
    with temporary_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        sizes = collect_sorted_rows(
            with_range_buckets(df, ["key"]).groupBy("piece").count(), "count"
        )
    assert len(sizes) == 8 and max(sizes) < (1500,)


def test_journeys_span_bucket_boundaries(spark):
    rng = random.Random(2)
    sales = [
        {
            "client_id": rng.choice([1, 1, 1, 2, 3]),
            "timestamp": timestamp_after(minutes=rng.randrange(20)),
            "offset": offset,
            "produit_id": rng.choice([None, 5, 6]),
            "montant": rng.randrange(1, 999) / 100,
        }
        for offset in range(120)
    ]
    sales += [sales[0]] * 60

    expected, state = [], {}
    for sale in sorted(sales, key=lambda sale: (sale["timestamp"], sale["offset"])):
        step, total_cents, prev_product = state.get(sale["client_id"], (0, 0, None))
        step = step + 1
        total_cents = total_cents + round(sale["montant"] * 100)
        expected.append(
            (
                sale["client_id"],
                step,
                sale["produit_id"],
                prev_product,
                total_cents / 100,
            )
        )
        state[sale["client_id"]] = step, total_cents, sale["produit_id"]

    with temporary_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        journeys_df = customers.journeys(dated_sales(spark, sales))
    assert_rows_equal(
        collect_sorted_rows(journeys_df.drop("event_time", "montant")), expected
    )


def test_quantile_scores_are_exact_across_blocks_and_ties(spark):
    rng = random.Random(3)
    values = [rng.choice([0, 0, 7, rng.randrange(-(10**6), 10**6)]) for _ in range(203)]
    df = create_df(spark, [{"x": value} for value in values], schema_of(x=BIGINT))
    scored_df = customers.with_quantile_scores(df, {"score": col("x")}, levels=5)
    expected = [
        (x, 1 + 5 * sum(other < x for other in values) // len(values)) for x in values
    ]
    assert_rows_equal(collect_sorted_rows(scored_df), expected)


def test_purchase_velocity_spans_time_buckets_with_inclusive_bounds(spark):
    rng = random.Random(4)
    seconds = [rng.randrange(0, 1900, 10) for _ in range(150)] + [
        539.999999,
        540,
        600,
        600,
    ]
    sales = [
        {"timestamp": timestamp_after(seconds=second), "offset": n}
        for n, second in enumerate(seconds)
    ]
    velocity_df = customers.purchase_velocity(
        dated_sales(spark, sales + sales[:20]), 60
    )
    expected = [
        (
            START + timedelta(seconds=now),
            sum(now - 60 <= other <= now for other in seconds),
        )
        for now in set(seconds)
    ]
    assert_rows_equal(
        collect_sorted_rows(velocity_df, "event_time", "recent_sales"), expected
    )


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    timestamps = [
        timestamp_after(),
        timestamp_after(minutes=30),
        timestamp_after(minutes=59),
        timestamp_after(minutes=89, microseconds=1),
    ]
    sales = [{"timestamp": ts} for ts in timestamps] + [{"client_id": None}]
    sessions_df = customer_sessions(dated_sales(spark, sales))
    assert collect_sorted_rows(sessions_df, "sales_count", "revenue") == [
        (1, 10.0),
        (3, 30.0),
    ]


def test_session_spans_multiple_days(spark):
    minutes = [*range(0, 3000, 30), 3100, 3700, 3731]
    sales = [{"timestamp": timestamp_after(minutes=minute)} for minute in minutes]
    sessions_df = customer_sessions(dated_sales(spark, sales))
    assert collect_sorted_rows(sessions_df, "sales_count", "revenue") == [
        (1, 10.0)
    ] * 3 + [(100, 1000.0)]


def test_detects_offset_gaps_within_and_across_bitmap_words_and_blocks(spark):
    rng, block_size = random.Random(5), 2**BLOCK_BITS
    offsets = {
        0: [
            *range(3, 200),
            *range(256, 320),
            block_size - 1,
            block_size,
            5 * block_size + 1,
        ],
        1: sorted(rng.sample(range(block_size - 300, block_size + 300), 400)),
        2: [17],
    }
    records = [
        {"partition": partition, "offset": n}
        for partition in offsets
        for n in offsets[partition] * 2
    ]
    expected = [
        (partition, prev_offset + 1, next_offset - 1, next_offset - prev_offset - 1)
        for partition in offsets
        for prev_offset, next_offset in pairwise(offsets[partition])
        if next_offset - prev_offset > 1
    ]
    gaps_df = offset_gaps(
        create_df(spark, records, schema_of(partition=INT, offset=BIGINT))
    )
    assert_rows_equal(collect_sorted_rows(gaps_df), expected)
