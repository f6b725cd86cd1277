"""Derive the SCD Type 2 history of each customer's country and segment from their sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    row_number,
    struct,
    when,
)

from tillhouse.operators.sequences import running_totals, with_range_buckets
from tillhouse.schemas import RECORD_ID
from tillhouse.session import materialize

LABELS = ("pays", "segment")
ORDER = ("event_time", *RECORD_ID)


def _with_change_flags(bucketed: DataFrame) -> DataFrame:
    """Forward-fill null labels and flag the sales that start a new version."""
    row_window = Window.partitionBy("client_id", "piece").orderBy(*ORDER)
    bucket_window = Window.partitionBy("client_id").orderBy("piece")
    preceding_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)

    latest = {n: max_by(n, when(isnotnull(n), struct(*ORDER))) for n in LABELS}
    carryover = bucketed.groupBy("client_id", "piece").agg(
        (row_number().over(bucket_window) == 1).alias("first_piece"),
        *[
            last(latest[n], True).over(preceding_buckets).alias(f"carried_{n}")
            for n in LABELS
        ],
    )
    local_labels = {f"local_{n}": last(n, True).over(preceding_rows) for n in LABELS}
    rows = bucketed.withColumns(
        local_labels | {"first_row": row_number().over(row_window) == 1}
    )

    previous = {name: coalesce(f"local_{name}", f"carried_{name}") for name in LABELS}
    filled = {name: coalesce(name, previous[name]) for name in LABELS}
    is_new_version = col("first_piece") & col("first_row")
    for name in LABELS:
        is_new_version |= ~filled[name].eqNullSafe(previous[name])
    flagged = rows.join(carryover, ["client_id", "piece"]).withColumns(
        filled | {"begins": is_new_version}
    )
    return materialize(flagged.select(*bucketed.columns, "begins"), "label-changes")


def label_versions(sales: DataFrame) -> DataFrame:
    """Return one row per run of a customer's consecutive sales with the same country and segment.

    Expects dated sales. Null labels are forward-filled. A version is valid from its first sale
    until the next version's first sale. Sales are range-bucketed so that no single task processes
    the full history of a high-volume customer.
    """
    bucketed = with_range_buckets(
        sales.select("client_id", *ORDER, *LABELS), ["client_id", *ORDER]
    )
    increments = {"version": col("begins").cast("bigint")}
    versioned = running_totals(
        _with_change_flags(bucketed), ["client_id"], "piece", ORDER, increments
    )
    runs = versioned.groupBy("client_id", "version", *LABELS).agg(
        F.min("event_time").alias("valid_from"), count("*").alias("sales_count")
    )
    runs = materialize(runs, "label-runs")
    end_times = runs.select("client_id", col("version") - 1, "valid_from")
    join_keys = ["client_id", "version"]
    versions = runs.join(end_times.toDF(*join_keys, "valid_to"), join_keys, "left")
    return versions.select(*join_keys, *LABELS, "valid_from", "valid_to", "sales_count")
