"""Jobs that build the silver layer from bronze."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, when

from tillhouse.operators import summaries
from tillhouse.operators.cleaning import (
    build_silver,
    filter_valid_sales_strict,
    add_processed_at,
    standardize_timestamp,
    with_event_date,
)
from tillhouse.operators.duplicates import drop_duplicate_rows
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.lookups import check_foreign_key
from tillhouse.operators.rollups import roll_up_sales
from tillhouse.plans.merge import Journal
from tillhouse.plans.reports import (
    MeasuredLayer,
    Rollups,
    store_layer_reports,
    store_revenue_reports,
)
from tillhouse.plans.verification import (
    TableCheck,
    check_table,
    require_agreement,
    require_ok,
    silver_totals,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverRun:
    """Metrics and verification results of a silver job."""

    rows_read: int
    rows_kept: int
    rows_aggregated: int
    checks: list[TableCheck]
    totals: list[dict]
    elapsed_seconds: float

    @property
    def rows_filtered(self) -> int:
        return self.rows_read - self.rows_kept

    def __str__(self) -> str:
        return (
            f"read {self.rows_read} rows, kept {self.rows_kept}, filtered {self.rows_filtered},"
            f" aggregated into {self.rows_aggregated}, in {self.elapsed_seconds:.1f} s"
        )


def run_metrics(spark: SparkSession, run: SilverRun) -> DataFrame:
    """Return a run's metrics as a single-row DataFrame."""
    count_cols = ["rows_read", "rows_kept", "rows_filtered", "rows_aggregated"]
    row = {name: getattr(run, name) for name in [*count_cols, "elapsed_seconds"]}
    schema = ", ".join(
        [*[f"{name} bigint" for name in count_cols], "elapsed_seconds double"]
    )
    return literal_rows(spark, [row], schema)


def _count_if_readable(bronze: Table) -> int:
    """Count bronze rows, failing before anything is overwritten if the table is unreadable."""
    check = check_table(bronze)
    require_ok([check])
    return check.row_count


def rebuild_journal(lake: Lakehouse) -> Journal:
    """Return the journal that counts silver rebuilds performed after incremental updates."""
    return Journal(lake.spark, lake.path("updates/rebuilds"))


def _store_clean(bronze: Table, lake: Lakehouse, now: datetime) -> int:
    if files.exists(lake.spark, lake.path("updates")):
        rebuild_journal(lake).finish(rebuild_journal(lake).next_number())
    sales = with_event_date(build_silver(bronze.read(), now))
    return lake.clean.overwrite(lake.clean.clustered(sales))


def _store_summaries(
    lake: Lakehouse, rollups: Rollups, kept: int, now: datetime
) -> tuple[list[TableCheck], list[dict]]:
    """Overwrite the three summaries, then verify and reconcile all four silver tables."""
    measures = summaries.monthly_measures(*map(col, ("sales", "cents", "customers")))
    monthly = rollups["month"].select(*summaries.MONTHLY_KEYS, *measures)
    renames = {"sales": "ventes_count", "montant": "revenue_total"}
    products = rollups["product"].withColumnsRenamed(
        renames | {"mean_quantity": "quantite_moyenne"}
    )
    hourly = (
        rollups["hour"].withColumnsRenamed(renames).select("heure", *renames.values())
    )
    outputs = [
        (lake.monthly_summary, add_processed_at(monthly, now)),
        (lake.product_summary, summaries.as_product_summary(products)),
        (
            lake.hourly_summary,
            hourly.coalesce(1).sortWithinPartitions(asc_nulls_last("heure")),
        ),
    ]
    writes = {table.name: partial(table.overwrite, df) for table, df in outputs}
    counts = {lake.clean.name: kept} | run_concurrently(lake.spark, writes)

    totals = silver_totals(lake, rollups["hour"])
    checks = [
        TableCheck(t["table_name"], t["row_count"], counts[t["table_name"]])
        for t in totals
    ]
    logger.info("read back %s", "; ".join(map(str, checks)))
    require_ok(checks)
    require_agreement(totals)
    return checks, totals


def build_silver_layer(
    bronze: Table, lake: Lakehouse, now: datetime | None = None, reports: bool = True
) -> SilverRun:
    """Overwrite the clean sales and their three summaries, and verify them by reading them back.

    Bronze is cleaned once, and all aggregates come from two scans of the stored clean table. If
    `reports` is set, the data quality reports, revenue reports and run metrics are also written.
    """
    start_time, now = time.monotonic(), now or datetime.now(UTC)
    for table in lake.silver_tables:
        table.require_no_stream()

    def run_with_report(task: Callable, report: Callable) -> tuple:
        return tuple(
            run_concurrently(lake.spark, {"work": task, "report": report}).values()
        )

    def summarize() -> tuple[list[TableCheck], list[dict]]:
        rollups = roll_up_sales(lake.clean.read(), reports)
        write_summaries = partial(_store_summaries, lake, rollups, rows_kept, now)
        if not reports:
            return write_summaries()
        return run_with_report(
            write_summaries, partial(store_revenue_reports, lake, rollups)
        )[0]

    write_clean = partial(_store_clean, bronze, lake, now)
    if reports and bronze.exists() and not bronze.is_half_written():
        # Reading the stored schema opens every file, so a corrupt file fails the job here.
        rows_kept, profile = run_with_report(
            write_clean, partial(MeasuredLayer.of, bronze.read_as_stored())
        )
        (checks, totals), _ = run_with_report(
            summarize, partial(store_layer_reports, lake, profile)
        )
        rows_read = profile.row_count
    else:
        rows_read, rows_kept = _count_if_readable(bronze), write_clean()
        checks, totals = summarize()

    agg_count = next(
        c.row_count for c in checks if c.table_name == lake.monthly_summary.name
    )
    run = SilverRun(
        rows_read, rows_kept, agg_count, checks, totals, time.monotonic() - start_time
    )
    logger.info("silver: %s", run)
    if reports:
        lake.report("run_metrics").overwrite(run_metrics(lake.spark, run))
    return run


def build_strict_silver(bronze: Table, target: Table) -> tuple[int, int]:
    """Overwrite `target` with strictly validated, deduplicated sales with a parsed event time.

    Returns the number of rows read and the number written.
    """
    rows_read = _count_if_readable(bronze)
    bronze_df = bronze.read()
    rows_kept = target.overwrite(
        standardize_timestamp(drop_duplicate_rows(filter_valid_sales_strict(bronze_df)))
    )
    logger.info("strict silver: read %s rows, kept %s", rows_read, rows_kept)
    return rows_read, rows_kept


def split_by_known_customer(
    sales: DataFrame, customers: DataFrame, lake: Lakehouse
) -> tuple[DataFrame, DataFrame]:
    """Write sales split by customer match, and return the stored matched and unmatched rows.

    Both outputs are written in one pass, as the partitions `customer=known` and `customer=other`.
    """
    label = when(col("status") == "known", "known").otherwise("other")
    labeled_df = check_foreign_key(sales, customers, "client_id").withColumn(
        "customer", label
    )
    stored_df = lake.table("silver/ventes_by_customer", partition_by="customer").store(
        labeled_df
    )
    matched_df, unmatched_df = (
        stored_df.filter(col("customer") == v) for v in ("known", "other")
    )
    return matched_df.drop("customer"), unmatched_df.drop("customer")
