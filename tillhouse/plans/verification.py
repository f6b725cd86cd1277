"""Verify written tables by checking their row counts and reconciling their totals."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.money import exact_sum
from tillhouse.operators.frames import literal_rows, union_with_label
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table

logger = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class VerificationError(RuntimeError):
    """Raised when a table is unreadable or does not contain the expected rows."""


@dataclass(frozen=True)
class TableCheck:
    """Result of a table's row count check. `row_count` is None if the table is unreadable."""

    table_name: str
    row_count: int | None
    expected_count: int | None = None

    @property
    def readable(self) -> bool:
        return self.row_count is not None

    @property
    def status(self) -> str:
        if not self.readable:
            return "missing"
        return "ok" if self.expected_count in (None, self.row_count) else "mismatch"

    def __str__(self) -> str:
        actual = f", {self.row_count} rows" if self.readable else ""
        expected = (
            f" instead of {self.expected_count}" if self.status == "mismatch" else ""
        )
        return f"{self.table_name}: {self.status}{actual}{expected}"


def error_summary(error: Exception) -> str:
    """Return an error's first line, omitting the query plan or stack trace that Spark appends."""
    return str(error).partition("\n")[0]


def _count_rows(table: Table) -> int | None:
    try:
        if not table.is_half_written():
            return table.read().count()
        reason = "a write has not finished"
    except SPARK_ERRORS as error:
        reason = error_summary(error)
    logger.warning("cannot read %s: %s", table.path, reason)
    return None


def check_table(table: Table, expected_count: int | None = None) -> TableCheck:
    """Count a table's rows. Read failures are reported in the result instead of raised."""
    check = TableCheck(table.name, _count_rows(table), expected_count)
    logger.info("%s", check)
    return check


def verify_tables(
    spark: SparkSession, expectations: Sequence[tuple[Table, int | None]]
) -> list[TableCheck]:
    """Check tables against their expected row counts; one failure does not stop the others."""
    checks = {
        table.path: partial(check_table, table, count) for table, count in expectations
    }
    return list(run_concurrently(spark, checks).values())


def require_ok(checks: Sequence[TableCheck]) -> None:
    """Raise VerificationError listing any tables that are missing or have the wrong row count."""
    failures = [str(check) for check in checks if check.status != "ok"]
    if failures:
        raise VerificationError("; ".join(failures))


def checks_report(spark: SparkSession, checks: Sequence[TableCheck]) -> DataFrame:
    """Return the check results as a DataFrame with one row per table."""
    column_types = {
        "table_name": "string",
        "readable": "boolean",
        "row_count": "bigint",
        "expected_count": "bigint",
        "status": "string",
    }
    rows = [{name: getattr(check, name) for name in column_types} for check in checks]
    return literal_rows(spark, rows, ", ".join(map(" ".join, column_types.items())))


def silver_totals(lake: Lakehouse, clean_totals: DataFrame | None = None) -> list[dict]:
    """Return the row count, sales count and revenue of each of the four silver tables.

    To avoid rescanning the clean table, pass `clean_totals` with the `sales` and `montant`
    aggregates just computed from it.
    """
    if clean_totals is None:
        clean_totals = lake.clean.read().withColumn("sales", lit(1))
    summaries = [
        (lake.monthly_summary, "nombre_ventes", "chiffre_affaires"),
        (lake.product_summary, "ventes_count", "revenue_total"),
        (lake.hourly_summary, "ventes_count", "revenue_total"),
    ]
    dfs = {lake.clean.name: clean_totals.select("sales", "sales", "montant")}
    dfs |= {
        t.name: t.read().select(lit(1), sales, revenue)
        for t, sales, revenue in summaries
    }
    dfs = {name: df.toDF("rows", "sales", "montant") for name, df in dfs.items()}
    by_table = union_with_label("table", dfs).groupBy("table")
    totals_df = by_table.agg(F.sum("rows"), F.sum("sales"), exact_sum())
    totals = {table: metrics for table, *metrics in totals_df.collect()}
    fields = ("table_name", "row_count", "sales_count", "revenue")
    return [
        dict(zip(fields, (table, *totals.get(table, (0, 0, 0.0))))) for table in dfs
    ]


def require_agreement(totals: Sequence[dict]) -> None:
    """Raise VerificationError unless all `silver_totals` have the same sales count and revenue."""
    revenues = [table["revenue"] for table in totals]
    # Very large totals lose precision as doubles, and the rounding error differs between tables.
    tolerance = 1e-12 if max(revenues) * 100 > 2**50 else 0
    revenue_matches = math.isclose(min(revenues), max(revenues), rel_tol=tolerance)
    if not revenue_matches or len({table["sales_count"] for table in totals}) > 1:
        raise VerificationError(f"the silver tables disagree: {totals}")
