"""Score sales for fraud risk by their deviation from typical purchasing behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from tillhouse.functions.times import event_time
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.customers import purchase_velocity
from tillhouse.schemas import RECORD_ID
from tillhouse.session import materialize

# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_SIGMA = 1.349

# Log-scale standard deviations: a floor for prices, to tolerate discounts, and a constant for velocity.
MIN_PRICE_SPREAD = 0.25
VELOCITY_SPREAD = 0.5

MINUTES_PER_DAY = 24 * 60


def _log_unit_price() -> Column:
    return log(try_divide("montant", "quantite"))


def _quartiles(value: Column) -> Column:
    return percentile_approx(value, [0.25, 0.5, 0.75], 1000)


def _product_price_quartiles(records: DataFrame) -> DataFrame:
    """Compute per-product quartiles of log unit price (`prices`) and log amount (`amounts`)."""
    return records.groupBy("product").agg(
        _quartiles(_log_unit_price()).alias("prices"),
        _quartiles(log("montant")).alias("amounts"),
    )


def _robust_z_score(value: Column, quartiles_col: str) -> Column:
    q1, median, q3 = (col(quartiles_col)[index] for index in range(3))
    sigma = greatest((q3 - q1) / IQR_PER_SIGMA, lit(MIN_PRICE_SPREAD))
    return F.abs(value - median) / sigma


def _quantity_scores(records: DataFrame) -> DataFrame:
    """Convert each quantity's two-sided tail probability in its segment to an approximate z-score."""
    counts = records.filter(isnotnull("quantite")).groupBy("peers", "quantite").count()
    segment_window = Window.partitionBy("peers")
    tail_count = least(
        F.sum("count").over(segment_window.orderBy("quantite")),
        F.sum("count").over(segment_window.orderBy(desc("quantite"))),
    )
    inverse_p_value = greatest(
        F.sum("count").over(segment_window) / (tail_count * 2), lit(1.0)
    )
    return counts.select(
        "peers", "quantite", sqrt(log(inverse_p_value) * 2).alias("quantity_score")
    )


def _velocity_scores(records: DataFrame) -> DataFrame:
    """Score how far sales in a centred one-minute window exceed the customer's baseline rate."""
    dated_sales = records.dropna(subset=["client_id", "event_time"])
    seconds = unix_seconds("event_time")
    active_minutes = greatest(
        (F.max(seconds) - F.min(seconds)) / 60, lit(MINUTES_PER_DAY)
    )
    baselines = dated_sales.groupBy("client_id").agg(
        (count("*") / active_minutes + 1).alias("usual")
    )
    velocity_score = log(col("recent_sales") / col("usual")) / VELOCITY_SPREAD
    return (
        purchase_velocity(dated_sales, seconds=30, seconds_ahead=30)
        .filter(col("recent_sales") > 1)
        .join(baselines, "client_id")
        .select("client_id", "event_time", velocity_score.alias("pace_score"))
        .filter(col("pace_score") > 0)
    )


def score_sales(bronze: DataFrame, flag_threshold: float = 4) -> DataFrame:
    """Score each sale on its amount, quantity and purchase velocity, without fraud labels.

    The three scores are approximate z-scores and default to 0 when the required fields are missing.
    Without a valid quantity, the amount is compared with the product's typical amounts.
    `risk_score` is the Euclidean norm of the scores and `main_factor` names the largest.
    """
    output_cols = [*RECORD_ID, "client_id", "produit_id", "quantite", "montant"]
    records = filter_valid_sales(bronze).select(
        *output_cols, "segment", event_time().alias("event_time")
    )
    # Wrap the segment and product keys in structs to make the joins null-safe.
    join_keys = {"peers": struct("segment"), "product": struct("produit_id")}
    records = materialize(records.distinct(), "sale-records").withColumns(join_keys)

    # Materialize the lookup tables so Spark knows their size and can avoid shuffling the records.
    price_quartiles = materialize(_product_price_quartiles(records), "usual-prices")
    quantity_scores = materialize(_quantity_scores(records), "quantity-scores")
    velocity_scores = materialize(_velocity_scores(records), "pace-scores")

    amount_score = coalesce(
        _robust_z_score(_log_unit_price(), "prices"),
        _robust_z_score(log("montant"), "amounts"),
    )
    score_cols = {
        factor: f"{factor}_score" for factor in ("amount", "quantity", "pace")
    }
    top_score = greatest(
        *[
            struct(col(s).alias("score"), lit(f).alias("factor"))
            for f, s in score_cols.items()
        ]
    )
    return (
        records.join(price_quartiles, "product", "left")
        .join(quantity_scores, ["peers", "quantite"], "left")
        .join(velocity_scores, ["client_id", "event_time"], "left")
        .withColumn("amount_score", amount_score)
        .select(
            *output_cols,
            *[zeroifnull(score).alias(score) for score in score_cols.values()],
        )
        .withColumn(
            "risk_score", sqrt(sum(F.pow(score, 2) for score in score_cols.values()))
        )
        .withColumn("main_factor", when(col("risk_score") > 0, top_score["factor"]))
        .withColumn("flagged", col("risk_score") >= flag_threshold)
    )
