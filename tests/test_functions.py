"""Unit tests for monetary arithmetic, event timestamps and cleaning rules."""

import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import START, make_bronze_rows, create_df, collect_sorted_rows
from tillhouse.functions import money, times
from tillhouse.operators.cleaning import build_silver, filter_date_range
from tillhouse.schemas import (
    BIGINT,
    BRONZE,
    DOUBLE,
    INT,
    SILVER,
    STRING,
    TIMESTAMP,
    schema_of,
)


def evaluate(spark, expression, values, **column_types):
    """Evaluate a column expression on each tuple of values and return results in input order."""
    rows = [
        dict(zip(["n", *column_types], [n, *value])) for n, value in enumerate(values)
    ]
    result = create_df(spark, rows, schema_of(n=INT, **column_types)).select(
        "n", expression.alias("result")
    )
    return [
        value
        for _, value in sorted(collect_sorted_rows(result), key=lambda row: row[0])
    ]


def round_half_up(number: Decimal) -> float:
    return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_amounts_round_half_up_from_decimal_representation(spark):
    rng = random.Random(1)
    amounts = [1.005, 2.675, 0.004, 0.005, -1.005, 0.1 + 0.2, 1e-9, 99999999.995]
    amounts += [rng.randrange(10**7) / 1000 for _ in range(2000)]
    rounded = evaluate(spark, money.round_to_cents("x"), zip(amounts), x=DOUBLE)
    assert rounded == [round_half_up(Decimal(repr(amount))) for amount in amounts]


def test_exact_sum_has_no_floating_point_error(spark):
    sales = spark.range(0, 100_000, numPartitions=7).select(lit(0.1).alias("montant"))
    assert sales.agg(money.exact_sum()).first()[0] == 10_000.0


@pytest.mark.parametrize("huge", [1e17, 1e30, 1e300])
def test_exact_sum_preserves_small_amounts_added_to_large_amount(spark, huge):
    amount = when(col("id") == 0, huge).otherwise(1.0).alias("montant")
    sales = spark.range(0, 1601, numPartitions=1).select(amount)
    assert sales.agg(money.exact_sum()).first()[0] == pytest.approx(
        huge + 1600, rel=4e-16
    )


def test_line_total_handles_large_finite_prices(spark):
    line_total = money.line_total_cents("quantity", money.to_exact_price("price"))
    cases = [(3, 1e12), (1, 1000000000000.005), (2, 1e25), (2**31 - 1, 1e21)]
    actual = evaluate(spark, line_total, cases, quantity=INT, price=DOUBLE)
    assert actual == pytest.approx(
        [3e14, 1e14 + 1, 2e27, (2**31 - 1) * 1e23], rel=4e-16
    )


def test_mean_rounds_half_away_from_zero(spark):
    cases = [
        (1, 2),
        (-1, 2),
        (100, 3),
        (-200, 3),
        (0, 5),
        (None, 0),
        (9 * 10**18, 9 * 10**15),
    ]
    means = evaluate(spark, money.rounded_mean("x", "y"), cases, x=BIGINT, y=BIGINT)
    assert means == [0.01, -0.01, 0.33, -0.67, 0.0, None, 10.0]


def test_line_total_uses_decimal_representation_of_price(spark):
    cases = [
        (3, 0.835),
        (-1, 1.005),
        (0, 5.0),
        (None, 5.0),
        (2, math.nan),
        (2, math.inf),
    ]
    line_total = money.line_total_cents("quantity", money.to_exact_price("price"))
    actual = evaluate(spark, line_total, cases, quantity=INT, price=DOUBLE)
    assert actual == [251, -101, 0, None, None, None]


VALID_TIMESTAMPS = {
    "2024-02-29": datetime(2024, 2, 29),
    "2024-03-01 10:20:30": datetime(2024, 3, 1, 10, 20, 30),
    "2024-03-01T10:20:30.5Z": datetime(2024, 3, 1, 10, 20, 30, 500000),
    "2024-03-01T10:20:30.123456": datetime(2024, 3, 1, 10, 20, 30, 123456),
    "2024-03-01T10:20:30.123456789": datetime(2024, 3, 1, 10, 20, 30, 123456),
    "2024-03-01T01:00:00+05:30": datetime(2024, 2, 29, 19, 30),
    "2024-12-31T23:30:00.250-05:00": datetime(2025, 1, 1, 4, 30, 0, 250000),
}
MALFORMED_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024",
    "10:20:30",
    "2024-3-1",
    "2023-02-29",
    "22/01/2024 18:30",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01T10:20",
    "2024-03-01T24:00:00",
    "2024-03-01T10:20:30 Europe/Paris",
    "2024-02-30T10:20:30.123456",
    "2024-03-01T10:20:30.123+02",
    "2024-03-01T10:20:30.12 UTC",
    "2024-03-01T10:20:3Z.123456",
    "+024-03-01T10:20:30.123456",
]


def test_parses_only_well_formed_iso_timestamps(spark):
    parsed = evaluate(
        spark,
        times.event_time(),
        zip([*VALID_TIMESTAMPS, *MALFORMED_TIMESTAMPS]),
        timestamp=STRING,
    )
    assert parsed == [*VALID_TIMESTAMPS.values()] + [None] * len(MALFORMED_TIMESTAMPS)


def test_timestamp_fast_path_matches_regex_validation(spark):
    valid = "2024-03-01T10:20:30.123456"
    mutations = [
        valid[:i] + c + valid[i + 1 :] for i in range(len(valid)) for c in "+-:. TZx0\t"
    ]
    raw_timestamp = col("timestamp")
    expected = when(
        raw_timestamp.rlike(times.ISO_TIMESTAMP_PATTERN),
        raw_timestamp.try_cast("timestamp"),
    )
    is_match = times.event_time().eqNullSafe(expected)
    assert all(evaluate(spark, is_match, zip(mutations), timestamp=STRING))


def test_format_iso_timestamp_omits_zero_fractional_seconds(spark):
    timestamps = [START, START.replace(microsecond=120000), None]
    formatted = evaluate(
        spark, times.format_iso_timestamp("t"), zip(timestamps), t=TIMESTAMP
    )
    assert formatted == ["2025-01-06T10:00:00", "2025-01-06T10:00:00.120000", None]


def test_silver_keeps_valid_sales_and_adds_calendar_columns(spark):
    invalid_rows = [
        {"montant": amount} for amount in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    valid_rows = [
        {"montant": 0.004, "timestamp": "2025-12-21T23:10:51.520121"},
        {"montant": 1.005, "timestamp": "soon", "client_id": None, "quantite": -1},
    ]
    now = datetime(2026, 1, 1, tzinfo=UTC)
    bronze = create_df(
        spark,
        make_bronze_rows([*valid_rows, *invalid_rows, {"vente_id": None}]),
        BRONZE,
    )
    silver = build_silver(bronze, now)

    assert silver.schema.simpleString() == SILVER.simpleString()
    assert collect_sorted_rows(silver, "offset", "montant", *SILVER.names[15:]) == [
        (0, 0.0, 21, 2025, 12, "Sunday", 23, datetime(2026, 1, 1)),
        (1, 1.01, None, None, None, None, None, datetime(2026, 1, 1)),
    ]


def test_date_range_filter_uses_utc_date_not_raw_string(spark):
    in_range = ["2025-01-05T23:00:00-05:00", "2025-01-06", "2025-01-08T01:00:00+02:00"]
    out_of_range = [
        "2025-01-06T01:00:00+02:00",
        "2025-01-07T23:00:00-05:00",
        "2025-01-06 later",
    ]
    bronze = create_df(
        spark,
        make_bronze_rows({"timestamp": text} for text in in_range + out_of_range),
        BRONZE,
    )
    filtered_df = filter_date_range(bronze, date(2025, 1, 6), date(2025, 1, 7))
    assert collect_sorted_rows(filtered_df, "timestamp") == list(zip(in_range))
