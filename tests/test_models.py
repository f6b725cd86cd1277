"""Models outperform simple baselines on held-out data, without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    START,
    assert_rows_equal,
    timestamp_after,
    make_bronze_rows,
    get_dataset_dir,
    dated_sales,
    create_df,
    collect_sorted_rows,
    run_sql,
    query_sales_rows,
    write_inputs,
)
from tillhouse.models import categories, clusters, forecast, fraud, recommendations
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.queries import predictions
from tillhouse.schemas import BRONZE, PRODUCT
from tillhouse.sources.inputs import Inputs

NEW_YEAR = date(2025, 1, 1)


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.array(list(labels))
    positive_count = labels.sum()
    return (ranks[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_hourly_sales",
        "customer_clusters",
        "product_recommendations",
        "repeat_purchase_model",
        "product_category_model",
        "fraud_risk_scores",
    ],
)
def test_models_handle_edge_case_and_empty_inputs(spark, odd_dir, empty_dir, name):
    assert getattr(predictions, name)(spark, empty_dir).isEmpty()
    rows = collect_sorted_rows(getattr(predictions, name)(spark, odd_dir))
    assert rows and not {"NaN", math.inf} & {value for row in rows for value in row}


@pytest.mark.parametrize(
    "name, outcome",
    [
        ("forecast_hourly_sales", "actual_sales"),
        ("product_recommendations", ""),
        ("repeat_purchase_model", "bought_again"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, name, outcome
):
    future_sales = [
        {"timestamp": "2025-03-01", "client_id": n, "partition": 9} for n in range(20)
    ]
    rows = make_edge_case_tables()["ventes_stream"] + make_bronze_rows(future_sales)
    actual_df = getattr(predictions, name)(
        spark, write_inputs(tmp_path, ventes_stream=rows)
    )
    expected_df = getattr(predictions, name)(spark, odd_dir)
    assert_rows_equal(
        collect_sorted_rows(actual_df.drop(outcome)),
        collect_sorted_rows(expected_df.drop(outcome)),
    )


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 0.95), ("sf0.1", 0.8)])
def test_forecast_outperforms_mean_baseline(spark, scale, allowed):
    cutoff = datetime(2025, 3, 1)
    hourly_counts = Counter(
        row[0]
        for row in query_sales_rows(
            get_dataset_dir(scale), "date_trunc('hour', event_time)"
        )
    )
    train_counts = {
        hour: n
        for hour, n in hourly_counts.items()
        if hour is not None and hour < cutoff
    }
    mean = sum(train_counts.values()) / (
        (cutoff - min(train_counts)) / timedelta(hours=1)
    )

    rows = collect_sorted_rows(
        predictions.forecast_hourly_sales(spark, get_dataset_dir(scale))
    )
    assert sorted(row[0] for row in rows) == [
        cutoff + timedelta(hours=n) for n in range(672)
    ]
    assert all(
        predicted >= 0 and actual == hourly_counts[hour]
        for hour, predicted, actual in rows
    )
    total_abs_error = sum(abs(predicted - actual) for _, predicted, actual in rows)
    assert total_abs_error <= allowed * sum(abs(mean - actual) for _, _, actual in rows)


@pytest.mark.parametrize("days, spike", [(21, 0), (140, 5000)])
def test_forecast_recovers_exact_weekly_seasonality_despite_spike(spark, days, spike):
    sales = [
        {"timestamp": timestamp_after(days=day, hours=hour)}
        for day in range(days + 7)
        for hour in [0, 5, 5] * (1 + day % 7)
    ]
    sales += [{"timestamp": timestamp_after(days=3, hours=2)}] * spike
    cutoff = START.replace(hour=0) + timedelta(days=days)
    rows = collect_sorted_rows(
        forecast.forecast_hourly_sales(dated_sales(spark, sales), cutoff, 7 * 24)
    )
    assert [row[1] for row in rows] == pytest.approx([row[2] for row in rows])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_explain_most_of_the_variance(spark, scale):
    customers = predictions.customer_clusters(spark, get_dataset_dir(scale)).toPandas()
    log_rfm = np.log1p(customers[clusters.RFM_COLUMNS])
    features = (log_rfm - log_rfm.mean()) / log_rfm.std()
    residuals = features - features.groupby(customers.cluster).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()
    assert log_rfm.monetary.groupby(customers.cluster).mean().rank().tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    sales = [{"client_id": n, "montant": 5.0 if n % 2 else 500.0} for n in range(6)]
    clustered_df = clusters.cluster_customers(dated_sales(spark, sales))
    assert set(collect_sorted_rows(clustered_df, "monetary", "cluster")) == {
        (5.0, 0),
        (500.0, 1),
    }


def test_recommendations_outperform_popularity_baseline(spark):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for row in query_sales_rows(
        get_dataset_dir("sf0.1"), "client_id, produit_id, event_date"
    ):
        if None not in row:
            (train_purchases if row[2] < NEW_YEAR else holdout_purchases)[row[0]].add(
                row[1]
            )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(set)
    recommendations_df = predictions.product_recommendations(
        spark, get_dataset_dir("sf0.1")
    )
    for customer, product in collect_sorted_rows(
        recommendations_df, "client_id", "produit_id"
    ):
        recommended[customer].add(product)
    assert recommended.keys() == train_purchases.keys()
    assert all(
        len(recommended[c] & buyer_counts.keys() - train_purchases[c]) == 5
        for c in train_purchases
    )

    returning_customers = train_purchases.keys() & holdout_purchases.keys()
    baseline = {
        c: [p for p in best_sellers if p not in train_purchases[c]][:5]
        for c in returning_customers
    }
    hits = sum(
        not holdout_purchases[c].isdisjoint(recommended[c]) for c in returning_customers
    )
    assert hits > 1.2 * sum(
        not holdout_purchases[c].isdisjoint(baseline[c]) for c in returning_customers
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    category_by_product = {p: [None, "a", "b"][p % 3] for p in range(30)}
    purchases = {
        c: rng.sample(range(30), n) for c, n in enumerate([1, 2, 4, 9] * 6 + [27, 30])
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    sales = [
        {
            "client_id": customer,
            "produit_id": product,
            "categorie": category_by_product[product],
        }
        for customer in purchases
        for product in purchases[customer] * 2
    ]

    def compute_score(products, product):
        category_products = [
            other
            for other in buyer_counts
            if category_by_product[other] == category_by_product[product]
        ]
        affinity = (
            len(set(products) & set(category_products))
            * buyer_counts[product]
            / sum(buyer_counts[p] for p in category_products)
        )
        prior = recommendations.PRIOR_PURCHASES
        return (affinity + prior * buyer_counts[product] / buyer_counts.total()) / (
            len(products) + prior
        )

    expected = []
    for customer, products in purchases.items():
        scores = sorted(
            (compute_score(products, p) for p in buyer_counts if p not in products),
            reverse=True,
        )
        expected += [
            (customer, position, score)
            for position, score in enumerate(scores[:5], start=1)
        ]
    actual_df = recommendations.recommend_products(
        dated_sales(spark, sales), date(2026, 1, 1)
    )
    assert_rows_equal(
        collect_sorted_rows(actual_df, "client_id", "position", "score"), expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, scale):
    last_purchase_dates, holdout_buyers = {}, set()
    for customer, day in query_sales_rows(
        get_dataset_dir(scale), "client_id, event_date"
    ):
        if customer is not None and day is not None and day < NEW_YEAR:
            last_purchase_dates[customer] = max(
                day, last_purchase_dates.get(customer, day)
            )
        elif day is not None and NEW_YEAR <= day <= date(2025, 3, 31):
            holdout_buyers.add(customer)

    customer_ids, probabilities, labels = zip(
        *collect_sorted_rows(
            predictions.repeat_purchase_model(spark, get_dataset_dir(scale))
        )
    )
    assert dict(zip(customer_ids, labels)) == {
        customer: customer in holdout_buyers for customer in last_purchase_dates
    }
    recency_auc = compute_roc_auc(
        (last_purchase_dates[customer].toordinal() for customer in customer_ids), labels
    )
    assert compute_roc_auc(probabilities, labels) >= recency_auc - 0.03
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.15


def test_repeat_purchase_model_meets_thresholds_with_eleven_weeks_of_history(spark):
    sales_df = (
        Inputs(spark, get_dataset_dir("sf0.1"))
        .dated_sales()
        .where("event_date >= '2024-10-15'")
    )
    train_by_customer = sales_df.where("event_date < '2025-01-01'").groupBy("client_id")
    last_purchase_dates = dict(
        collect_sorted_rows(train_by_customer.agg({"event_date": "max"}))
    )
    customer_ids, probabilities, labels = zip(
        *collect_sorted_rows(predict_repeat_purchases(sales_df, NEW_YEAR, 90))
    )
    recency_auc = compute_roc_auc(
        (last_purchase_dates[customer].toordinal() for customer in customer_ids), labels
    )
    assert compute_roc_auc(probabilities, labels) >= recency_auc - 0.03
    assert abs(np.mean(probabilities) - np.mean(labels)) <= 0.15


def test_repeat_purchase_model_falls_back_to_recency_without_positive_examples(spark):
    sales_df = dated_sales(
        spark,
        [{"client_id": n, "timestamp": timestamp_after(days=n - 30)} for n in range(9)],
    )
    probabilities = [
        row[1]
        for row in collect_sorted_rows(predict_repeat_purchases(sales_df, NEW_YEAR, 90))
    ]
    assert probabilities == sorted(set(probabilities)) and len(probabilities) == 9


def test_category_model_meets_accuracy_threshold(spark):
    rows = collect_sorted_rows(
        predictions.product_category_model(spark, get_dataset_dir("sf0.01"))
    )
    is_correct = [
        predicted == label for _, label, predicted in rows if label and predicted
    ]
    assert len(is_correct) > 1000 and np.mean(is_correct) >= 0.8


def test_product_label_does_not_leak_into_its_own_prediction(spark):
    def predict(*products):
        rows = [
            {"id": n, "nom": name, "categorie": category}
            for n, (name, category) in enumerate(products)
        ]
        predicted_df = categories.predict_categories(create_df(spark, rows, PRODUCT))
        return [row[2] for row in collect_sorted_rows(predicted_df)]

    other_products = [
        ("Pelle XL", "Jardin"),
        ("Bol rouge", "Cuisine"),
        (None, "Jardin"),
        ("???", ""),
    ]
    for own_label in ("Jardin", "Cuisine", "Autre", None):
        predicted = predict(("pelle rouge", own_label), *other_products)
        assert (
            predicted[0] == "Jardin"
            and predicted[3] is None
            and predicted[4] is not None
        )
    assert predict(("Pelle", "Jardin"), ("Bol", None)) == [None, "Jardin"]


def test_injected_anomalies_are_flagged_with_correct_risk_factor(spark):
    # The suspicious sales are synthetic test data.
    normal_sales = [
        {
            "client_id": n % 50,
            "timestamp": timestamp_after(hours=n),
            "quantite": units,
            "montant": 10.0 * units,
        }
        for n, units in enumerate([1, 2, 3] * 7000)
    ]
    discounted_sale = {"client_id": 90, "montant": 7.5}
    incomplete_sale = {
        "client_id": None,
        "produit_id": None,
        "quantite": None,
        "timestamp": None,
    }
    anomalies = [{"client_id": 91, "montant": 1000.0}]
    anomalies += [{"client_id": 92, "quantite": 80, "montant": 800.0}]
    anomalies += [
        {"client_id": 93, "timestamp": timestamp_after(seconds=second)}
        for second in range(10)
    ]
    anomalies += [
        {"client_id": 94, "timestamp": timestamp_after(seconds=second)}
        for second in range(-5, 5)
    ]
    anomalies += [{"client_id": 95, "quantite": None, "montant": 1_000_000.0}]

    rows = make_bronze_rows(
        [*normal_sales, discounted_sale, incomplete_sale, *anomalies]
    )
    scores = collect_sorted_rows(
        fraud.score_sales(create_df(spark, rows + rows[:1] * 30, BRONZE)),
        "flagged",
        "client_id",
        "main_factor",
    )
    assert len(scores) == len(rows)
    flagged_counts = Counter(row[1:] for row in scores if row[0])
    assert flagged_counts == {
        (91, "amount"): 1,
        (92, "quantity"): 1,
        (93, "pace"): 10,
        (94, "pace"): 10,
        (95, "amount"): 1,
    }


def test_risk_score_detects_overcharges_relative_to_catalog_prices(spark):
    dataset_dir = get_dataset_dir("sf0.1")
    prices = dict(
        collect_sorted_rows(
            run_sql("SELECT id, prix FROM produits WHERE prix > 0", dataset_dir)
        )
    )
    scores_df = predictions.fraud_risk_scores(spark, dataset_dir)
    rows = collect_sorted_rows(
        scores_df, "produit_id", "quantite", "montant", "risk_score"
    )
    scores_and_labels = [
        (risk_score, amount > 20 * quantity * prices[product])
        for product, quantity, amount, risk_score in rows
        if product in prices and (quantity or 0) > 0
    ]
    assert compute_roc_auc(*zip(*scores_and_labels)) > 0.99
