"""Tests for report edge cases and for reports that cannot be expressed in SQL."""

import random
from collections import defaultdict
from datetime import date
from fractions import Fraction

import pytest

from tests.support import (
    assert_rows_equal,
    timestamp_after,
    make_bronze_rows,
    dated_sales,
    create_df,
    collect_sorted_rows,
    query_sales_rows,
)
from tillhouse.operators import (
    clipping,
    customers,
    insights,
    quality,
    summaries,
    trends,
)
from tillhouse.operators.cleaning import build_silver
from tillhouse.queries.quality import layer_description
from tillhouse.schemas import BRONZE, SILVER


def reference_sigma_clip(amounts):
    """Apply iterative three-sigma clipping to (category, cents) pairs using exact arithmetic."""
    groups = defaultdict(list)
    for category, cents in amounts:
        groups[category].append(cents)
    for category, group_amounts in groups.items():
        remaining, iterations = group_amounts, 0
        while True:
            mean = Fraction(sum(remaining), len(remaining))
            squared_threshold = (
                9
                * sum((cents - mean) ** 2 for cents in remaining)
                / max(len(remaining) - 1, 1)
            )
            inliers = [
                cents for cents in remaining if (cents - mean) ** 2 <= squared_threshold
            ]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        removed_count = len(group_amounts) - len(remaining)
        yield category, iterations, len(remaining), removed_count, float(
            mean / 100
        ), max(remaining) / 100


def test_clipping_trims_both_tails_and_keeps_values_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(clipping, "BROADCAST_GROUPS", 0)
    rng = random.Random(8)
    groups = {
        None: [rng.randrange(10**6, 10**6 + 100) for _ in range(80)]
        + [1, 999_000, 10**9],
        "huge and narrow": [10**12] * 30 + [10**12 + 1],
        "on the limit": [500] * 17 + [499, 501],
        "on a rounded limit": [7] * 17 + [0, 14],
        "constant": [1999] * 5,
        "single": [7],
    }
    amounts = [(category, cents) for category in groups for cents in groups[category]]
    sales = [
        {"categorie": category, "montant": cents / 100 or 0.004}
        for category, cents in amounts
    ]
    assert_rows_equal(
        collect_sorted_rows(clipping.clip_outliers(dated_sales(spark, sales))),
        reference_sigma_clip(amounts),
    )


def test_null_report_fails_at_five_percent_threshold(spark):
    overrides = [{"client_id": None}] * 5 + [{"montant": None}] * 4 + [{}] * 91
    bronze_df = create_df(spark, make_bronze_rows(overrides), BRONZE)
    assert collect_sorted_rows(
        quality.null_report(bronze_df, ["client_id", "montant", "pays", "absent"])
    ) == [
        ("client_id", 5, 5.0, "fail"),
        ("montant", 4, 4.0, "warn"),
        ("pays", 0, 0.0, "ok"),
    ]


def test_outlier_report_skips_columns_without_variance(spark):
    overrides = [{"quantite": None}] * 20 + [{"montant": 1000.0, "quantite": 2}]
    bronze_df = create_df(spark, make_bronze_rows(overrides), BRONZE)
    profile_df = quality.numeric_profile(bronze_df, quality.PROFILED_COLUMNS)
    stddevs = dict(collect_sorted_rows(profile_df, "column_name", "stddev"))
    assert (stddevs["client_id"], stddevs["quantite"]) == (0.0, None)
    report_df = quality.outlier_report(bronze_df, profile_df)
    assert collect_sorted_rows(report_df, "column_name", "outlier_count") == [
        ("montant", 1)
    ]


def test_layer_description_handles_edge_case_and_empty_inputs(
    spark, odd_dir, empty_dir
):
    for dataset_dir in (odd_dir, empty_dir):
        row_counts = {
            "bronze": spark.read.parquet(
                f"{dataset_dir}/ventes_stream.parquet"
            ).count(),
            "silver": len(query_sales_rows(dataset_dir, "cents")),
        }
        expected = [
            (
                layer,
                position,
                column.name,
                column.dataType.simpleString(),
                row_counts[layer],
            )
            for layer, schema in {"bronze": BRONZE, "silver": SILVER}.items()
            for position, column in enumerate(schema, start=1)
        ]
        assert_rows_equal(
            collect_sorted_rows(layer_description(spark, dataset_dir)), expected
        )


def test_reports_avoid_division_by_zero_when_revenue_rounds_to_zero(spark):
    sub_cent_sales = [
        {"montant": 0.004, "timestamp": timestamp_after(hours=hour)} for hour in (0, 3)
    ]
    sales_df = dated_sales(spark, sub_cent_sales)
    assert collect_sorted_rows(insights.segment_shares(sales_df), "share_pct") == [
        (0.0,)
    ]
    silver_df = build_silver(create_df(spark, make_bronze_rows(sub_cent_sales), BRONZE))
    assert (
        collect_sorted_rows(insights.bar_charts(silver_df), "bar_length") == [(0,)] * 4
    )
    assert trends.daily_chart(sales_df).isEmpty()
    assert trends.hourly_anomalies(trends.hourly_series(sales_df)).isEmpty()


def test_equal_totals_share_rank_and_top_n_breaks_ties_by_name(spark):
    totals = {"b": 5.0, None: 5.0, "a": 5.0, "B": 5.0, "top": 9.0}
    sales_df = dated_sales(
        spark,
        [{"produit_nom": name, "montant": amount} for name, amount in totals.items()],
    )
    ranking_df = insights.product_ranking(sales_df, n=3)
    assert collect_sorted_rows(ranking_df, "rank", "produit_nom") == [
        (1, "top"),
        (2, "B"),
        (2, "a"),
    ]


def test_revenue_bands_require_ascending_boundaries(spark):
    with pytest.raises(ValueError):
        insights.revenue_bands(dated_sales(spark, []), [50, 20])


def test_profile_covers_all_numeric_columns_by_default(spark):
    profile_df = quality.numeric_profile(
        create_df(spark, make_bronze_rows([{}]), BRONZE)
    )
    column_names = {name for (name,) in collect_sorted_rows(profile_df, "column_name")}
    assert column_names == {*quality.PROFILED_COLUMNS, "partition", "offset"}


def test_layer_description_reads_schema_from_files(spark, tmp_path):
    bronze_df = create_df(spark, make_bronze_rows([{}]), BRONZE).withColumnRenamed(
        "pays", "canal"
    )
    bronze_df.write.parquet(str(tmp_path / "ventes_stream.parquet"))
    description_df = layer_description(spark, str(tmp_path)).filter("position = 10")
    assert collect_sorted_rows(description_df, "layer", "column_name") == [
        ("bronze", "canal"),
        ("silver", "canal"),
    ]


def test_year_over_year_compares_same_month_of_previous_year(spark):
    amounts = {
        "2022-03-31": 5.0,
        "2024-03-01": 80.0,
        "2025-03-15": 100.0,
        "2025-04-01": 7.0,
    }
    sales_df = dated_sales(
        spark,
        [{"timestamp": day, "montant": amount} for day, amount in amounts.items()],
    )
    assert collect_sorted_rows(trends.year_over_year(sales_df).drop("categorie")) == [
        (2022, 3, 5.0, None, None),
        (2024, 3, 80.0, None, None),
        (2025, 3, 100.0, 80.0, 25.0),
        (2025, 4, 7.0, None, None),
    ]


def test_cohort_retention_counts_each_customer_once_per_month(spark):
    purchase_dates = {
        1: ["2024-12-31", "2025-02-01", "2025-02-02"],
        2: ["2024-12-01"],
        3: ["2025-02-28"],
    }
    sales = [
        {"client_id": c, "timestamp": day}
        for c in purchase_dates
        for day in purchase_dates[c]
    ]
    assert collect_sorted_rows(
        customers.cohort_retention(dated_sales(spark, sales))
    ) == [
        (date(2024, 12, 1), 0, 2, 2, 20.0, 100.0),
        (date(2024, 12, 1), 2, 2, 1, 20.0, 50.0),
        (date(2025, 2, 1), 0, 1, 1, 10.0, 100.0),
    ]


def test_rank_movement_compares_only_consecutive_months(spark):
    monthly_totals = {
        "2024-12": {"a": 9, "b": 5, "c": 1},
        "2025-01": {"a": 2, "b": 7},
        "2025-02": {"c": 3},
    }
    sales = [
        {"timestamp": f"{month}-10", "produit_nom": name, "montant": float(amount)}
        for month in monthly_totals
        for name, amount in monthly_totals[month].items()
    ]
    rank_changes_df = trends.rank_movement(dated_sales(spark, sales)).filter(
        "month >= '2025-01-01'"
    )
    actual = collect_sorted_rows(
        rank_changes_df, "produit_nom", "rank", "previous_rank", "places_gained"
    )
    assert actual == [("a", 2, 1, -1), ("b", 1, 2, 1), ("c", 1, None, None)]


def test_label_variants_differ_only_in_case_whitespace_or_unicode_normalization(spark):
    spellings = (
        ["Théière"] * 3 + ["THÉIÈRE"] * 2 + ["Théière ", "The\u0301ière", "Theiere"]
    )
    variants_df = quality.label_variants(
        dated_sales(spark, [{"produit_nom": s} for s in spellings])
    )
    assert set(
        collect_sorted_rows(
            variants_df, "label", "usual_label", "sales_count", "revenue"
        )
    ) == {
        ("THÉIÈRE", "Théière", 2, 20.0),
        ("Théière ", "Théière", 1, 10.0),
        ("The\u0301ière", "Théière", 1, 10.0),
    }


def test_reconcile_reports_missing_extra_and_mismatched_groups(spark):
    def create_silver_df(*sales):
        overrides = [{"pays": country, "montant": amount} for country, amount in sales]
        return build_silver(create_df(spark, make_bronze_rows(overrides), BRONZE))

    sales_df = create_silver_df(
        (None, 1.0), ("a", 2.0), ("b", 3.0), ("c", 2.0), ("c", 2.0)
    )
    summary_df = summaries.monthly_summary(
        create_silver_df((None, 1.0), ("b", 3.01), ("c", 4.0), ("d", 5.0))
    )
    assert collect_sorted_rows(
        summaries.reconcile(sales_df, summary_df).drop("categorie", "mois")
    ) == [
        ("a", "missing", 1, None, 2.0, None),
        ("b", "different", 1, 1, 3.0, 3.01),
        ("c", "different", 2, 1, 4.0, 4.0),
        ("d", "extra", None, 1, None, 5.0),
    ]


def test_reports_handle_extremely_large_amount(spark):
    overrides = [{"client_id": n} for n in range(20)] + [
        {"montant": 1e17, "categorie": "Or"}
    ]
    sales_df = dated_sales(spark, overrides)
    silver_df = build_silver(create_df(spark, make_bronze_rows(overrides), BRONZE))
    assert collect_sorted_rows(
        summaries.monthly_summary(silver_df), "panier_moyen"
    ) == [(10.0,), (1e17,)]
    assert set(collect_sorted_rows(insights.bar_charts(silver_df), "bar_length")) == {
        (0,),
        (50,),
    }
    assert collect_sorted_rows(
        customers.rfm_scores(sales_df).filter("m_score = 5"), "client_id"
    ) == [(10,)]
    assert collect_sorted_rows(clipping.clip_outliers(sales_df, "pays")) == [
        ("Nordie", 1, 20, 1, 10.0, 10.0)
    ]


def test_hourly_series_avoids_partition_skew_with_outlier_date(spark):
    sales_df = dated_sales(
        spark, [{"timestamp": "1725-01-01"}, {"timestamp": "2025-01-01"}]
    )
    partition_ids_df = trends.hourly_series(sales_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == (date(2025, 1, 1) - date(1725, 1, 1)).days * 24 + 1
    assert max(partition_sizes) < 0.7 * sum(partition_sizes)
