"""Sort, rank and scale report rows.

These windows are intended for aggregates with one row per label or calendar period, which do not
grow with sales volume. For running totals over individual sales, see `sequences`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    floor,
    lit,
    nullif,
    row_number,
)

from tillhouse.functions.money import to_cents, percent, integer_divide


def descending_order(value: str, *tiebreakers: str) -> list[Column]:
    """Order by `value` descending, then by `tiebreakers` ascending with nulls last."""
    return [desc(value), *[asc_nulls_last(name) for name in tiebreakers]]


def with_position(
    report: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend `position`, the 1-based row number in each `within` group."""
    position = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return report.select(position.alias("position"), "*")


def top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows, ranked. Each task emits only its local top `n`."""
    return with_position(df.orderBy(*order).limit(n), order)


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked. Spark applies the limit before the shuffle."""
    return with_position(df, order, within).filter(col("position") <= n)


def share_of_total(
    report: DataFrame, amount: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `share_pct`, each amount as a percentage of the total, or 0 if the total is 0."""
    total = F.sum(to_cents(amount)).over(Window.partitionBy(*within))
    return report.withColumn("share_pct", percent(to_cents(amount), total))


def scale_to_max(report: DataFrame, amount: str, width: int) -> DataFrame:
    """Add `bar_length`, each amount scaled so that the maximum equals `width`, rounded down.

    The length is null if the maximum amount is 0.
    """
    max_cents = nullif(F.max(to_cents(amount)).over(Window.partitionBy()), lit(0))
    cents, divisor = (
        value.try_cast("decimal(28, 0)") for value in (to_cents(amount), max_cents)
    )
    length = coalesce(
        integer_divide(cents * width, divisor),
        floor(to_cents(amount) / max_cents * width),
    )
    return report.withColumn("bar_length", length.cast("int"))
