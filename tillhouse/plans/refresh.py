"""End-to-end pipelines that build verified silver tables from the message log or new orders."""

import logging
import time
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillhouse.operators.frames import literal_rows
from tillhouse.plans.bronze import BronzeRun, ingest_bronze
from tillhouse.plans.publish import publish_orders
from tillhouse.plans.silver import SilverRun, build_silver_layer
from tillhouse.plans.verification import TableCheck, require_agreement, silver_totals
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.message_log import MessageLog

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshRun:
    """Per-stage results and reconciliation totals of a full refresh."""

    bronze: BronzeRun
    silver: SilverRun
    totals: DataFrame
    elapsed_seconds: float

    @property
    def checks(self) -> list[TableCheck]:
        return [self.bronze.check, *self.silver.checks]


def _store_totals(
    lake: Lakehouse, bronze_count: int, silver_stats: list[dict]
) -> DataFrame:
    rows = [{"table_name": lake.bronze.name, "row_count": bronze_count}, *silver_stats]
    schema = "table_name string, row_count bigint, sales_count bigint, revenue double"
    return lake.report("layer_totals").store(literal_rows(lake.spark, rows, schema))


def verify_lakehouse(lake: Lakehouse) -> DataFrame:
    """Fail unless both layers are readable and the silver tables reconcile on sales and revenue.

    Returns each table's row count, plus the sales count and revenue for silver tables. These
    totals are also written as a report.
    """
    bronze_count = lake.bronze.read().count()
    silver_stats = silver_totals(lake)
    totals = _store_totals(lake, bronze_count, silver_stats)
    require_agreement(silver_stats)
    return totals


def refresh(
    log: MessageLog, lake: Lakehouse, now: datetime | None = None, reports: bool = False
) -> RefreshRun:
    """Rebuild bronze and then silver from the full message log, and verify both layers.

    Each stage verifies its output by reading it back, so the next never starts on a corrupt table.
    Every table is overwritten, so an interrupted run is safe to retry.
    """
    start_time = time.monotonic()
    now = now or datetime.now(UTC)
    bronze_run = ingest_bronze(log, lake.bronze, now)
    silver_run = build_silver_layer(lake.bronze, lake, now, reports)
    totals = _store_totals(lake, bronze_run.check.row_count, silver_run.totals)
    run = RefreshRun(bronze_run, silver_run, totals, time.monotonic() - start_time)
    row_counts = {check.table_name: check.row_count for check in run.checks}
    logger.info("refreshed %s in %.1f s", row_counts, run.elapsed_seconds)
    return run


def run_cycle(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    log: MessageLog,
    lake: Lakehouse,
    reports: bool = False,
) -> RefreshRun:
    """Run one scheduled cycle: publish orders missing from the log, then run a full refresh."""
    publish_orders(orders, customers, products, log)
    return refresh(log, lake, reports=reports)
