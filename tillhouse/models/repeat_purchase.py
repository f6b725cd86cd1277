"""Predict which customers will buy again."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    log1p,
    median,
    struct,
    when,
)

from tillhouse.operators.customers import filter_identified_customers
from tillhouse.session import materialize

FEATURES = ["days_since_last", "days_since_first", "buying_days", "recent_buying_days"]


def customer_snapshots(
    purchase_days: DataFrame, horizons: dict[date, int]
) -> DataFrame:
    """Build point-in-time features and the `bought_again` label per customer and `as_of` date.

    `horizons` maps each date to the length of its label window in days. The shortest horizon is
    also the lookback window for `recent_buying_days`.
    """
    age_days = datediff("as_of", "event_date")
    history_age = when(age_days > 0, age_days)
    dates = [
        struct(lit(d).alias("as_of"), lit(n).alias("days")) for d, n in horizons.items()
    ]
    return (
        purchase_days.select("*", inline(array(*dates)))
        .groupBy("client_id", "as_of")
        .agg(
            F.min(history_age).alias("days_since_last"),
            F.max(history_age).alias("days_since_first"),
            count(history_age).alias("buying_days"),
            count_if(history_age <= min(horizons.values())).alias("recent_buying_days"),
            bool_or((age_days <= 0) & (age_days > -col("days"))).alias("bought_again"),
        )
        .filter(col("buying_days") > 0)
    )


def _training_horizon(purchase_days: DataFrame, cutoff: date, horizon_days: int) -> int:
    """Return the horizon in days, capped to leave at least half of the history for features."""
    age_days = datediff(lit(cutoff), "event_date")
    (median_age,) = purchase_days.filter(age_days > 0).agg(median(age_days)).first()
    return max(min(horizon_days, math.ceil(median_age or 0) - 1), 1)


def _fitted_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its log odds as a column expression."""
    features = [log1p(name) for name in FEATURES]
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(examples)
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, model.intercept)


def predict_repeat_purchases(
    dated_sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the `probability` that each customer seen before `cutoff` buys within the horizon.

    A logistic regression is trained on snapshots from one horizon earlier, so all labels are
    known by `cutoff`. A short history is split in half instead, and the odds are scaled up to the
    full horizon. Sales from `cutoff` onwards only populate `bought_again`, for evaluation.
    """
    purchase_days = (
        filter_identified_customers(dated_sales)
        .select("client_id", "event_date")
        .distinct()
    )
    purchase_days = materialize(purchase_days, "buying-days")
    train_horizon = _training_horizon(purchase_days, cutoff, horizon_days)
    train_cutoff = cutoff - timedelta(days=train_horizon)
    snapshots = customer_snapshots(
        purchase_days, {train_cutoff: train_horizon, cutoff: horizon_days}
    )
    snapshots = materialize(snapshots, "customer-snapshots")
    train_df = snapshots.filter(col("as_of") == train_cutoff)
    scoring_df = snapshots.filter(col("as_of") == cutoff)

    num_examples, num_positives = train_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < num_positives < num_examples:
        # Some customers have churned, so the odds grow sublinearly with the horizon.
        log_odds = (
            _fitted_log_odds(train_df) + math.log(horizon_days / train_horizon) / 2
        )
    else:
        # With fewer than two classes, fall back to smoothed base odds with an inactivity penalty.
        inactivity_penalty = log1p(col("days_since_last") / horizon_days)
        log_odds = (
            math.log((num_positives + 1) / (num_examples - num_positives + 1))
            - inactivity_penalty
        )
    probability = 1 / (1 + exp(-log_odds))
    return scoring_df.select(
        "client_id", F.round(probability, 8).alias("probability"), "bought_again"
    )
