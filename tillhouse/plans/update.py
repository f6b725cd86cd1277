"""Incrementally update the lakehouse from new messages, without rebuilding any table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators import summaries
from tillhouse.operators.cleaning import build_silver, add_processed_at, with_event_date
from tillhouse.operators.offsets import missing_copies
from tillhouse.plans.bronze import filter_new_records, build_bronze_rows
from tillhouse.plans.incremental import KnownBuyers
from tillhouse.plans.merge import Journal, Staging, TotalsMerge
from tillhouse.plans.refresh import verify_lakehouse
from tillhouse.plans.silver import build_silver_layer, rebuild_journal
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.message_log import MessageLog
from tillhouse.sources.tables import Table

logger = logging.getLogger(__name__)


def _append(df: DataFrame, table: Table, is_retry: bool) -> None:
    """Append a batch. On retry, use its ingestion timestamp to skip rows already written."""
    if is_retry and table.exists():
        ingested_at = df.agg(F.max("date_ingestion")).scalar()
        df = missing_copies(
            df, table.read().filter(col("date_ingestion") == ingested_at)
        )
    table.append(table.clustered(df))


@dataclass(frozen=True)
class LakeUpdates:
    """Applies numbered batches of new bronze rows to bronze and the four silver tables.

    Each batch is staged first, and every later step is idempotent. State that cannot be derived
    from the summaries (distinct buyers and the sums used for averages) is stored in `folder`.
    """

    lake: Lakehouse
    bronze: Table
    clean: Table
    folder: str

    @classmethod
    def of(cls, lake: Lakehouse) -> "LakeUpdates":
        """Return the updates since the last silver rebuild, which invalidates all earlier state."""
        state_dir = lake.path(
            f"updates/after-rebuild-{rebuild_journal(lake).next_number()}"
        )
        return cls(lake, lake.bronze.with_stored_columns(), lake.clean, state_dir)

    @property
    def journal(self) -> Journal:
        return Journal(self.lake.spark, f"{self.folder}/finished")

    @property
    def staging(self) -> Staging:
        return Staging(self.lake.spark, f"{self.folder}/new_rows")

    def has_begun(self) -> bool:
        return files.exists(self.lake.spark, self.journal.folder)

    def begin(self) -> None:
        """Take the buyers and product totals from the sales that are already stored."""
        if self.clean.exists():
            sales = self.clean.read()
            self._buyers.create(sales)
            self._products.overwrite(
                summaries.add_up_products(summaries.product_parts(sales))
            )
        files.create_marker(self.lake.spark, self.journal.folder)

    def apply(self, batch_id: int, read_messages: Callable[[], DataFrame]) -> int:
        """Apply the next batch or resume an interrupted one, and return its row count."""
        is_retry = self.staging.holds(batch_id)
        now = datetime.now(UTC)
        batch_df = self.staging.keep(
            batch_id, lambda: build_bronze_rows(self.bronze, read_messages(), now)
        )
        sales = with_event_date(build_silver(batch_df, now))
        tasks = {
            "bronze": lambda: _append(batch_df, self.bronze, is_retry),
            "clean": lambda: _append(sales, self.clean, is_retry),
            "months": lambda: self._merge_months(sales, batch_id, now),
            "products": lambda: self._merge_products(sales, batch_id),
            "hours": lambda: self._merge_hours(sales, batch_id),
            "count": batch_df.count,
        }
        row_count = run_concurrently(self.lake.spark, tasks)["count"]
        self.journal.finish(batch_id)
        return row_count

    @property
    def _buyers(self) -> KnownBuyers:
        return KnownBuyers(self.lake.spark, self.folder)

    @property
    def _products(self) -> Table:
        return Table(self.lake.spark, f"{self.folder}/product_totals")

    def _merge(
        self, table: Table, combine: Callable[[DataFrame], DataFrame]
    ) -> TotalsMerge:
        return TotalsMerge(table, f"{self.folder}/merged_{table.name}", combine)

    def _merge_months(self, sales: DataFrame, batch_id: int, now: datetime) -> None:
        def aggregate_monthly(df: DataFrame) -> DataFrame:
            return add_processed_at(summaries.add_up_monthly(df), now)

        increment = add_processed_at(self._buyers.absorb(sales, batch_id), now)
        self._merge(self.lake.monthly_summary, aggregate_monthly).apply(
            increment, batch_id
        )

    def _merge_products(self, sales: DataFrame, batch_id: int) -> None:
        increment = summaries.add_up_products(summaries.product_parts(sales))
        self._merge(self._products, summaries.add_up_products).apply(
            increment, batch_id
        )
        self.lake.product_summary.overwrite(
            summaries.as_product_summary(self._products.read())
        )

    def _merge_hours(self, sales: DataFrame, batch_id: int) -> None:
        increment = summaries.count_and_revenue(sales, "heure")
        self._merge(self.lake.hourly_summary, summaries.add_up_hours).apply(
            increment, batch_id
        )


def update_lake(log: MessageLog, lake: Lakehouse) -> int:
    """Apply log records missing from bronze to all five tables exactly once, then reconcile them.

    Existing rows are not rewritten. An interrupted update is resumed first. Returns the number of
    bronze rows added by the completed updates.
    """
    lake.bronze.require_no_stream()
    updates = LakeUpdates.of(lake)
    if not updates.has_begun():
        if lake.bronze.exists() and not all(
            table.exists() for table in lake.silver_tables
        ):
            build_silver_layer(lake.bronze, lake, reports=False)
            updates = LakeUpdates.of(lake)
        updates.begin()

    def read_new_records() -> DataFrame:
        return filter_new_records(log.read(), updates.bronze)

    has_pending = updates.staging.holds(updates.journal.next_number())
    rows_added = sum(
        updates.apply(updates.journal.next_number(), read_new_records)
        for _ in range(1 + has_pending)
    )
    verify_lakehouse(lake)
    logger.info("updated %s with %s records", lake.root, rows_added)
    return rows_added
