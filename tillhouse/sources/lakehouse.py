"""The layout of the bronze, silver and gold tables under one root directory."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import BRONZE, DATED_SILVER, QUARANTINE, SILVER, STRICT_SILVER
from tillhouse.session import configure_session, new_work_path
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Lakehouse:
    """The lakehouse tables for a single shop.

    With `by_date`, the bronze and clean silver tables are partitioned by event date, which appends,
    compaction, retention and backfills rely on. All jobs sharing a root must use the same setting.
    """

    spark: SparkSession = field(repr=False)
    root: str
    by_date: bool = False
    format: str = "parquet"

    def __post_init__(self) -> None:
        configure_session(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession, by_date: bool = False) -> "Lakehouse":
        """Return an empty lakehouse rooted at a new scratch path."""
        return cls(spark, new_work_path(spark, "lakehouse"), by_date)

    def path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"

    def table(
        self,
        relative_path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        return Table(
            self.spark, self.path(relative_path), schema, partition_by, self.format
        )

    @property
    def bronze(self) -> Table:
        """All parsed messages, before cleaning."""
        return self.table(
            "bronze/ventes_stream", BRONZE, "jour" if self.by_date else None
        )

    @property
    def quarantine(self) -> Table:
        """Raw messages that could not be parsed into a valid sale."""
        return self.table("bronze/quarantine", QUARANTINE)

    @property
    def clean(self) -> Table:
        """Cleaned sales with calendar columns."""
        if self.by_date:
            return self.table("silver/ventes_clean", DATED_SILVER, "event_date")
        return self.table("silver/ventes_clean", SILVER)

    @property
    def strict_clean(self) -> Table:
        """Deduplicated bronze rows that pass the strict rules, with a parsed event timestamp."""
        return self.table("silver/ventes_clean_strict", STRICT_SILVER)

    @property
    def monthly_summary(self) -> Table:
        """Totals by category, country and month number."""
        return self.table("silver/ventes_aggreges")

    @property
    def product_summary(self) -> Table:
        """Totals by product name and category."""
        return self.table("silver/top_produits")

    @property
    def hourly_summary(self) -> Table:
        """Totals by hour of the day."""
        return self.table("silver/hourly_sales")

    @property
    def cube(self) -> Table:
        """Totals for every combination of category, country, segment and month."""
        return self.table("gold/sales_cube")

    @property
    def silver_tables(self) -> list[Table]:
        return [
            self.clean,
            self.monthly_summary,
            self.product_summary,
            self.hourly_summary,
        ]

    def report(self, name: str) -> Table:
        """Return the named report table, which summarizes the latest run."""
        return self.table(f"reports/{name}")

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named streaming query."""
        return self.path(f"checkpoints/{name}")
