"""Read-only reports over the lakehouse tables. None of them reads the message log."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.money import exact_sum
from tillhouse.functions.rules import strict_rules
from tillhouse.operators import (
    baskets,
    customers,
    insights,
    quality,
    sessions,
    summaries,
    trends,
)
from tillhouse.operators.cleaning import filter_dated_sales, with_event_date
from tillhouse.operators.clipping import clip_outliers
from tillhouse.operators.frames import union_with_label
from tillhouse.sources.lakehouse import Lakehouse

Report = Callable[..., DataFrame]


def _totals(
    df: DataFrame, keys: Sequence[str], count: Column, amount_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(
        count.alias("sales_count"), exact_sum(amount_col).alias("revenue")
    )


def _filter_month(df: DataFrame, month: int) -> DataFrame:
    if not 1 <= month <= 12:
        raise ValueError(f"a month is a number from 1 to 12, not {month}")
    # Filtering on event_date enables partition pruning on date-partitioned tables.
    month_col = F.month("event_date") if "event_date" in df.columns else col("mois")
    return df.filter(month_col == month)


def countries_in_month(lake: Lakehouse, month: int) -> DataFrame:
    """Aggregate the monthly summary's sales and revenue by country for a month across all years."""
    summary = _filter_month(lake.monthly_summary.read(), month)
    return _totals(summary, ["pays"], F.sum("nombre_ventes"), "chiffre_affaires")


def categories_in_country(
    lake: Lakehouse, month: int, country: str | None
) -> DataFrame:
    """Break down one row of `countries_in_month` by category, using the monthly summary."""
    summary = _filter_month(lake.monthly_summary.read(), month).filter(
        col("pays") == country
    )
    return _totals(
        summary, ["pays", "categorie"], F.sum("nombre_ventes"), "chiffre_affaires"
    )


def purchases_in_country(lake: Lakehouse, month: int, country: str | None) -> DataFrame:
    """Break down `categories_in_country` by customer and product, using the clean sales."""
    sales = _filter_month(lake.clean.read(), month).filter(col("pays") == country)
    return _totals(
        sales, ["pays", "categorie", "client_id", "produit_id"], F.count("*"), "montant"
    )


def _read_sales(lake: Lakehouse, first: date | None, last: date | None) -> DataFrame:
    """Read clean sales within optional inclusive date bounds. Either bound excludes null dates."""
    sales = lake.clean.read() if lake.by_date else with_event_date(lake.clean.read())
    if first is not None:
        sales = sales.filter(col("event_date") >= first)
    return sales if last is None else sales.filter(col("event_date") <= last)


def _sales_report(operator: Report, dated: bool = False) -> Report:
    def report(
        lake: Lakehouse, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        sales = _read_sales(lake, first, last)
        return operator(filter_dated_sales(sales) if dated else sales)

    return report


def _basket_report(operator: Report) -> Report:
    return _sales_report(
        lambda sales: operator(baskets.basket_slices(sales)), dated=True
    )


def _bronze_report(operator: Report) -> Report:
    return lambda lake: operator(lake.bronze.read())


def _layer_report(operator: Report) -> Report:
    def report(lake: Lakehouse) -> DataFrame:
        layers = {"bronze": lake.bronze, "silver": lake.clean}
        return union_with_label(
            "layer", {n: operator(t.read_as_stored()) for n, t in layers.items()}
        )

    return report


def _revenue_bands(
    lake: Lakehouse,
    bounds: Sequence[float],
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    return insights.revenue_bands(_read_sales(lake, first, last), bounds)


def _country_revenue_for_month(lake: Lakehouse, month: int) -> DataFrame:
    return summaries.country_revenue_for_month(lake.monthly_summary.read(), month)


def _category_rollup(lake: Lakehouse) -> DataFrame:
    return summaries.category_rollup(lake.monthly_summary.read())


_profile = partial(quality.numeric_profile, columns=quality.PROFILED_COLUMNS)

REPORTS: dict[str, Report] = {
    "country": countries_in_month,
    "category": categories_in_country,
    "purchase": purchases_in_country,
    "country_revenue_for_month": _country_revenue_for_month,
    "dashboard_category_rollup": _category_rollup,
    "top_product_insights": lambda lake: insights.product_insights(
        lake.product_summary.read()
    ),
    "revenue_bands": _revenue_bands,
    "overall_statistics": _sales_report(insights.overall_statistics),
    "category_revenue": _sales_report(insights.category_revenue),
    "country_insights": _sales_report(insights.country_insights),
    "country_revenue_top": _sales_report(insights.country_revenue),
    "segment_shares": _sales_report(insights.segment_shares),
    "report_bar_charts": _sales_report(insights.bar_charts),
    "product_ranking": _sales_report(insights.product_ranking),
    "product_by_segment": _sales_report(insights.product_by_segment),
    "product_country_totals": _sales_report(insights.product_country_totals),
    "top_products_per_country": _sales_report(insights.top_products_per_country),
    "iterative_outlier_clipping": _sales_report(clip_outliers),
    "label_variant_audit": _sales_report(quality.label_variants),
    "summary_lineage": _sales_report(summaries.summary_lineage),
    "weekday_sales": _sales_report(
        partial(summaries.count_and_revenue, key="jour_semaine")
    ),
    "daily_trend": _sales_report(trends.daily_trend),
    "daily_trend_chart": _sales_report(trends.daily_chart, dated=True),
    "hourly_series": _sales_report(trends.hourly_series, dated=True),
    "hourly_anomalies": _sales_report(
        lambda sales: trends.hourly_anomalies(trends.hourly_series(sales)), dated=True
    ),
    "year_over_year_growth": _sales_report(trends.year_over_year, dated=True),
    "product_rank_movement": _sales_report(trends.rank_movement, dated=True),
    "revenue_as_of_close": _sales_report(trends.revenue_as_of_close, dated=True),
    "customer_journey": _sales_report(customers.journeys, dated=True),
    "customer_rfm_scores": _sales_report(customers.rfm_scores, dated=True),
    "cohort_retention": _sales_report(customers.cohort_retention, dated=True),
    "purchase_bursts": _sales_report(customers.purchase_bursts, dated=True),
    "customer_sessions": _sales_report(sessions.customer_sessions, dated=True),
    "product_affinity": _basket_report(baskets.product_affinity),
    "frequent_bundles": _basket_report(baskets.frequent_bundles),
    "product_bundle_groups": _basket_report(baskets.product_families),
    "bronze_preview": _bronze_report(quality.preview),
    "cleaning_summary": _bronze_report(quality.cleaning_summary),
    "rejection_report": _bronze_report(
        lambda df: quality.rejection_report(df, strict_rules())
    ),
    "quality_history": _bronze_report(quality.quality_history),
    "ingestion_lag_report": _bronze_report(quality.ingestion_lag),
    "layer_description": _layer_report(quality.describe_table),
    "null_report": _layer_report(quality.null_report),
    "numeric_profile": _layer_report(_profile),
    "outlier_report": _layer_report(
        lambda df: quality.outlier_report(df, _profile(df))
    ),
}


def answer(lake: Lakehouse, name: str, **parameters) -> DataFrame:
    """Run one of the `REPORTS`. Raises ValueError for an unknown name or invalid parameters."""
    if name not in REPORTS:
        raise ValueError(f"no report is named {name}")
    try:
        inspect.signature(REPORTS[name]).bind(lake, **parameters)
    except TypeError as error:
        raise ValueError(f"report {name}: {error}") from None
    return REPORTS[name](lake, **parameters)
