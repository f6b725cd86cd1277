"""Distributed running totals over sequences that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.session import materialize


def with_range_buckets(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows by `order` into balanced buckets, adding the bucket id as `piece`.

    Boundaries follow the data distribution, so hot keys and identical rows can span buckets. They
    are sampled, so the result is materialized to give every downstream stage the same boundaries.
    """
    partitioned = (
        df.withColumn("row_id", monotonically_increasing_id())
        .repartitionByRange(*order, "row_id")
        .drop("row_id")
    )
    return materialize(partitioned.withColumn("piece", spark_partition_id()), "pieces")


def running_totals(
    df: DataFrame,
    key: Sequence[str],
    piece: str,
    order: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative sums and lagged values for each key.

    Rows are ordered by the bucket column `piece`, then by `order`. `totals` maps output names to
    values to sum through the current row, and `previous` maps them to columns to lag by one row.

    Each bucket is sorted independently. One summary row per bucket then carries its totals forward
    to later buckets, so no single task has to process all rows for a key.
    """
    previous = previous or {}
    row_window = Window.partitionBy(*key, piece).orderBy(*order)
    bucket_window = Window.partitionBy(*key).orderBy(piece)
    cumulative_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)

    local_exprs = {}
    carry_exprs = {}
    output_exprs = {}
    for name, value in totals.items():
        local_exprs[name] = F.sum(value).over(cumulative_window)
        carry_exprs[name] = F.sum(F.sum(value)).over(preceding_buckets)
        output_exprs[name] = col(name) + coalesce(f"carried_{name}", lit(0))
    for name, source in previous.items():
        # Wrap in a struct to distinguish a null value from a missing previous row.
        wrapped = struct(source)
        local_exprs[name] = lag(wrapped).over(row_window)
        carry_exprs[name] = lag(max_by(wrapped, struct(*order))).over(bucket_window)
        output_exprs[name] = coalesce(name, f"carried_{name}")[source]

    carry_columns = [f"carried_{name}" for name in carry_exprs]
    carry_df = (
        df.groupBy(*key, piece)
        .agg(*[value.alias(f"carried_{name}") for name, value in carry_exprs.items()])
        .dropna(how="all", subset=carry_columns)
    )
    return (
        df.withColumns(local_exprs)
        .join(carry_df, [*key, piece], "left")
        .select(
            *df.columns, *[value.alias(name) for name, value in output_exprs.items()]
        )
    )
