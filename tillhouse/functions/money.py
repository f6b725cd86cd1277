"""Exact money arithmetic.

Amounts are stored as doubles but summed as integer cents, so totals do not depend on
partitioning. This holds up to 2 ** 53 cents (about 90 trillion euros), beyond which a double cannot
represent every cent. Larger amounts and totals fall back to double precision without raising.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    log2,
    nullif,
    rint,
    struct,
    try_divide,
    when,
)

# Amounts of at least this many cents are summed separately to avoid 64-bit overflow.
LARGE_CENTS_THRESHOLD = 1e12


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount's decimal representation to cents, half away from zero: 1.005 gives 1.01."""
    amount = _to_column(amount)
    # `round` converts via a decimal string, so skip it for amounts already in whole cents.
    return when(rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def to_cents(amount: Column | str = "montant") -> Column:
    """Convert an already rounded amount to whole cents, as a double."""
    return rint(_to_column(amount) * 100)


def cents_sort_key(amount: Column | str) -> Column:
    """Return an integer sort key for non-negative amounts: cents, log-scaled above 2 ** 53."""
    log_scaled = 2.0**53 + (log2(to_cents(amount)) - 53) * 2.0**52
    return (
        when(to_cents(amount) <= 2.0**53, to_cents(amount))
        .otherwise(log_scaled)
        .try_cast("bigint")
    )


def sum_cents(cents: Column | str) -> Column:
    """Sum cents, aggregating large values separately so that small ones are not lost to rounding."""
    value = _to_column(cents)
    is_large = F.abs(value) >= LARGE_CENTS_THRESHOLD
    exact_total = F.sum(when(is_large, 0).otherwise(value).cast("bigint"))
    return exact_total.cast("double") + F.sum(when(is_large, value).otherwise(0.0))


def cents_to_euros(cents: Column | str) -> Column:
    """Convert whole cents to euros."""
    return _to_column(cents) / 100


def exact_sum(amount: Column | str = "montant") -> Column:
    """Sum rounded amounts without accumulating floating-point error."""
    return cents_to_euros(sum_cents(to_cents(amount)))


def exact_mean(amount: Column | str = "montant") -> Column:
    """Average rounded amounts using their exact sum. The result is not rounded."""
    return try_divide(sum_cents(to_cents(amount)), F.count(amount) * 100)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", _to_column(dividend), lit(divisor))


def rounded_mean(total_hundredths: Column | str, count: Column | str) -> Column:
    """Compute a mean from a total in hundredths, rounded half away from zero to two decimals."""
    total = _to_column(total_hundredths).try_cast("bigint").cast("decimal(20, 0)")
    count = nullif(_to_column(count), lit(0))
    rounding_offset = when(total < 0, -count).otherwise(count)
    rounded = integer_divide(total * 2 + rounding_offset, count * 2)
    return coalesce(rounded, _to_column(total_hundredths) / count) / 100


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is zero or either is null."""
    return coalesce(try_divide(_to_column(part) * 100.0, total), lit(0.0))


def to_exact_price(price: Column | str) -> Column:
    """Return a struct of unit price representations, most precise first; null if not finite."""
    price = _to_column(price)
    representations = struct(
        price.try_cast("decimal(27, 15)").alias("usual"),
        price.try_cast("decimal(27, 5)").alias("large"),
        price.alias("huge"),
    )
    return when(is_finite(price), representations)


def line_total_cents(quantity: Column | str, price: Column | str) -> Column:
    """Return quantity times a `to_exact_price` struct in cents, rounded half away from zero."""
    amounts = (
        _to_column(quantity) * _to_column(price)[field]
        for field in ("usual", "large", "huge")
    )
    return coalesce(*((F.round(amount, 2) * 100).cast("double") for amount in amounts))
