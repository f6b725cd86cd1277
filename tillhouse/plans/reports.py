"""Build data quality and revenue reports after a run and write them as small tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from tillhouse.operators import insights, quality, trends
from tillhouse.operators.frames import literal_rows, union_with_label
from tillhouse.operators.summaries import PRODUCT_KEYS
from tillhouse.session import run_concurrently
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table

SAMPLE_ROWS = 3

Rollups = Mapping[str, DataFrame]


@dataclass(frozen=True)
class MeasuredLayer:
    """A layer's rows as stored, with their row count and `column_stats`."""

    rows: DataFrame
    row_count: int
    figures: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "MeasuredLayer":
        stats_df = quality.column_stats(
            df, quality.KEY_COLUMNS, quality.PROFILED_COLUMNS
        )
        stats = [row.asDict() for row in stats_df.collect()]
        materialized_stats_df = literal_rows(
            df.sparkSession, stats, stats_df.schema.toDDL()
        )
        return cls(df, stats[0]["row_count"] if stats else 0, materialized_stats_df)

    def sample(self) -> DataFrame:
        record = to_json(struct("*"), {"ignoreNullFields": "false"})
        return self.rows.limit(SAMPLE_ROWS).select(record.alias("record"))


def _select_renamed(totals: DataFrame, *keys: str, **aliases: str) -> DataFrame:
    return totals.select(
        *keys, *[col(source).alias(name) for name, source in aliases.items()]
    )


def _by_product(rollups: Rollups) -> DataFrame:
    aliases = {"revenue_total": "montant", "ventes_count": "sales"}
    return insights.product_insights(
        _select_renamed(rollups["product"], *PRODUCT_KEYS, **aliases)
    )


def _by_country(rollups: Rollups) -> DataFrame:
    aliases = {
        "total_revenue": "montant",
        "sales_count": "sales",
        "unique_customers": "customers",
    }
    return insights.rank_countries(
        _select_renamed(rollups["country"], "pays", **aliases)
    )


def _by_day(rollups: Rollups) -> DataFrame:
    return _select_renamed(
        rollups["day"], date="event_date", daily_revenue="montant", daily_sales="sales"
    )


def _by_segment(rollups: Rollups) -> DataFrame:
    totals = rollups["segment"].withColumn("mean", col("cents") / (col("sales") * 100))
    aliases = {"customer_count": "customers", "segment_revenue": "montant"}
    return insights.rank_segments(
        _select_renamed(totals, "segment", **aliases, avg_transaction_value="mean")
    )


LAYER_REPORTS: Mapping[str, Callable[[MeasuredLayer], DataFrame]] = {
    "layer_description": lambda layer: quality.describe_table(
        layer.rows, layer.row_count
    ),
    "layer_sample": MeasuredLayer.sample,
    "null_report": lambda layer: quality.grade_nulls(layer.figures),
    "numeric_profile": lambda layer: quality.value_ranges(layer.figures),
    "outlier_report": lambda layer: quality.outlier_report(layer.rows, layer.figures),
}

REVENUE_REPORTS: Mapping[str, Callable[[Rollups], DataFrame]] = {
    "revenue_by_product": _by_product,
    "revenue_by_country": _by_country,
    "revenue_by_day": _by_day,
    "revenue_by_segment": _by_segment,
    "revenue_by_category": lambda rollups: insights.category_revenue(
        rollups["product"]
    ),
    "daily_chart": lambda rollups: trends.daily_chart(
        rollups["day"].dropna(subset="event_date")
    ),
    "bar_charts": lambda rollups: insights.build_bar_charts(
        rollups["product"], rollups["hour"]
    ),
}


def store_layer_reports(lake: Lakehouse, bronze: MeasuredLayer) -> None:
    """Write quality reports for bronze and the clean sales. Only outliers need a second scan."""
    layers = {"bronze": bronze, "silver": MeasuredLayer.of(lake.clean.read())}

    def write_report(name: str) -> None:
        dfs_by_layer = {
            label: LAYER_REPORTS[name](layer) for label, layer in layers.items()
        }
        lake.report(name).overwrite(union_with_label("layer", dfs_by_layer))

    run_concurrently(
        lake.spark, {name: partial(write_report, name) for name in LAYER_REPORTS}
    )


def store_revenue_reports(lake: Lakehouse, rollups: Rollups) -> None:
    """Write the revenue reports from materialized rollups."""

    def write_report(name: str) -> None:
        lake.report(name).overwrite(REVENUE_REPORTS[name](rollups))

    run_concurrently(
        lake.spark, {name: partial(write_report, name) for name in REVENUE_REPORTS}
    )


def stored_reports(lake: Lakehouse) -> list[Table]:
    """Return the report tables written by a silver job."""
    return [
        lake.report(name) for name in [*LAYER_REPORTS, *REVENUE_REPORTS, "run_metrics"]
    ]
