"""Dashboard feeds, exported from the silver tables as JSON records."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, from_json

from tillhouse.operators import insights
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.ranking import descending_order, top_n
from tillhouse.operators.summaries import MONTHLY_KEYS, PRODUCT_KEYS
from tillhouse.plans.verification import SPARK_ERRORS, error_summary
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import export_records

logger = logging.getLogger(__name__)

FEED_LENGTH = 100


@dataclass(frozen=True)
class Feed:
    """A feed definition: source query, revenue column and sort order."""

    rows: Callable[[Lakehouse], DataFrame]
    revenue: str
    labels: tuple[str, ...] = ()
    by_revenue: bool = True

    def order(self) -> list[Column]:
        if self.by_revenue:
            return descending_order(self.revenue, *self.labels)
        return [asc_nulls_last(label) for label in self.labels]


def _country_revenue(lake: Lakehouse) -> DataFrame:
    return insights.revenue_by(
        lake.monthly_summary.read(), "pays", amount="chiffre_affaires"
    )


FEEDS = {
    "aggregated_sales": Feed(
        lambda lake: lake.monthly_summary.read(), "chiffre_affaires", MONTHLY_KEYS
    ),
    "top_products": Feed(
        lambda lake: lake.product_summary.read(), "revenue_total", PRODUCT_KEYS
    ),
    "hourly_sales": Feed(
        lambda lake: lake.hourly_summary.read(),
        "revenue_total",
        ("heure",),
        by_revenue=False,
    ),
    "overall_statistics": Feed(
        lambda lake: insights.overall_statistics(lake.clean.read()), "total_revenue"
    ),
    "revenue_by_country": Feed(_country_revenue, "total_revenue", ("pays",)),
    "customer_segmentation": Feed(
        lambda lake: insights.segment_summary(lake.clean.read()),
        "segment_revenue",
        ("segment",),
    ),
}


def serve_feed(lake: Lakehouse, name: str, length: int = FEED_LENGTH) -> DataFrame:
    """Return the first `length` records of a feed, with row numbers in `position`."""
    feed = FEEDS[name]
    return top_n(feed.rows(lake), feed.order(), length)


def export_feeds(
    lake: Lakehouse, export_dir: str, length: int = FEED_LENGTH
) -> dict[str, str]:
    """Write each feed to its own subdirectory and return any errors, keyed by feed name."""

    def export_feed(name: str) -> str | None:
        try:
            export_records(serve_feed(lake, name, length), f"{export_dir}/{name}")
        except SPARK_ERRORS as error:
            logger.error("feed %s failed: %s", name, error_summary(error))
            return error_summary(error)
        return None

    results = run_concurrently(
        lake.spark, {name: partial(export_feed, name) for name in FEEDS}
    )
    return {name: error for name, error in results.items() if error is not None}


def read_feeds(
    spark: SparkSession, export_dir: str, names: Iterable[str] = tuple(FEEDS)
) -> DataFrame:
    """Read exported records as JSON text, along with their feed name, position and revenue."""

    def read_feed(name: str) -> DataFrame:
        revenue_column = FEEDS[name].revenue
        fields = from_json("value", f"position int, {revenue_column} double")
        return spark.read.text(f"{export_dir}/{name}").select(
            fields["position"].alias("position"),
            fields[revenue_column].alias("revenue"),
            col("value").alias("record"),
        )

    return union_with_label("feed", {name: read_feed(name) for name in names})
