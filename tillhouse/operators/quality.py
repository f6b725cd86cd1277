"""Data quality reports. Each scans its input once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collate,
    count,
    count_distinct,
    count_if,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType

from tillhouse.functions.money import exact_sum, is_finite, percent
from tillhouse.functions.rules import first_failed_rule, is_sale
from tillhouse.functions.times import MICROS_PER_SECOND, event_time
from tillhouse.operators.frames import evaluate_once, literal_rows
from tillhouse.operators.ranking import descending_order, top_n
from tillhouse.schemas import RECORD_ID

KEY_COLUMNS = ("vente_id", "client_id", "produit_id", "montant", "timestamp")
PREVIEW_COLUMNS = ("vente_id", "client_nom", "produit_nom", "montant", "pays")
GROUPING_LABELS = ("produit_nom", "categorie", "pays", "segment")
PROFILED_COLUMNS = ("vente_id", "client_id", "produit_id", "quantite", "montant")


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Sequence[Column]], schema: str
) -> DataFrame:
    """Compute all column metrics in a single aggregation and return one row per column."""
    rows = array(*[struct(lit(name), *values) for name, values in metrics.items()])
    typed_rows = rows.cast(f"array<struct<column_name string, {schema}>>")
    return df.agg(typed_rows.alias("rows")).select(inline("rows"))


def _finite_value(name: str) -> Column:
    value = col(name).cast("double")
    return when(is_finite(value), value)


def preview(
    layer: DataFrame, n: int = 5, columns: Sequence[str] = PREVIEW_COLUMNS
) -> DataFrame:
    """Return the first `n` records in log order, so the preview is deterministic."""
    return top_n(layer, RECORD_ID, n).select("position", *columns)


def describe_table(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """List each column's position and type with the table's row count, computed if not given."""
    columns = [
        {"position": position, "column_name": name, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema_df = literal_rows(
        df.sparkSession, columns, "position int, column_name string, data_type string"
    )
    total_rows = df.agg(count("*")).scalar() if row_count is None else lit(row_count)
    return schema_df.withColumn("row_count", total_rows.cast("bigint"))


def column_stats(
    df: DataFrame, null_cols: Sequence[str], profile_cols: Sequence[str]
) -> DataFrame:
    """Count nulls in `null_cols` and compute numeric statistics for `profile_cols` in one pass.

    Returns one row per column, as input for `grade_nulls` and `value_ranges`.
    """
    agg_functions = [count, avg, stddev_samp, F.min, F.max]
    names = [
        name
        for name in dict.fromkeys([*profile_cols, *null_cols])
        if name in df.columns
    ]
    finite_values = {
        f"value_{name}": _finite_value(name) for name in names if name in profile_cols
    }
    row_count, null_value = count("*"), lit(None)

    def build_metrics(name: str) -> list[Column]:
        null_count = row_count - count(name) if name in null_cols else null_value
        stats = [
            f(f"value_{name}") if name in profile_cols else null_value
            for f in agg_functions
        ]
        return [row_count, null_count, *stats]

    return _aggregate_per_column(
        df.withColumns(finite_values),
        {name: build_metrics(name) for name in names},
        "row_count bigint, null_count bigint, value_count bigint, mean double, stddev double,"
        " min_value double, max_value double",
    ).filter(col("row_count") > 0)


def grade_nulls(stats: DataFrame, fail_from_pct: float = 5) -> DataFrame:
    """Grade each null-checked column from `column_stats` as `ok`, `warn` or `fail` by null rate."""
    null_count = col("null_count")
    row_count = col("row_count")
    status = when(null_count == 0, "ok").when(
        null_count * 100 < row_count * fail_from_pct, "warn"
    )
    return stats.filter(null_count.isNotNull()).select(
        "column_name",
        "null_count",
        percent(null_count, row_count).alias("null_pct"),
        status.otherwise("fail").alias("status"),
    )


def value_ranges(stats: DataFrame) -> DataFrame:
    """Select the numeric statistics of the profiled columns from `column_stats`."""
    return stats.filter(isnotnull("value_count")).drop("row_count", "null_count")


def null_report(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, fail_from_pct: float = 5
) -> DataFrame:
    """Count and grade the nulls in each column. Missing columns and empty tables yield no rows."""
    return grade_nulls(column_stats(df, columns, []), fail_from_pct)


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation and range of each column's finite values.

    By default all numeric columns are profiled. An empty table yields no rows.
    """
    if columns is None:
        columns = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    return value_ranges(column_stats(df, [], columns))


def outlier_report(
    df: DataFrame, profile: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Count values more than `z_threshold` standard deviations from their `numeric_profile` mean.

    The profile, one row per column, is collected eagerly. Constant columns are omitted.
    """
    metrics = {}
    for stats in profile.filter(col("min_value") < col("max_value")).collect():
        margin = z_threshold * stats.stddev
        lower = lit(stats.mean - margin)
        upper = lit(stats.mean + margin)
        value = _finite_value(stats.column_name)
        outliers = count_if((value < lower) | (value > upper))
        metrics[stats.column_name] = [
            lower,
            upper,
            outliers,
            percent(outliers, count(value)),
        ]
    return _aggregate_per_column(
        df,
        metrics,
        "lower_limit double, upper_limit double, outlier_count bigint, outlier_pct double",
    )


def cleaning_summary(bronze: DataFrame) -> DataFrame:
    """Return a single row counting the bronze rows read, kept and filtered out by cleaning."""
    return bronze.agg(
        count("*").alias("rows_read"), count_if(is_sale()).alias("rows_kept")
    ).withColumn("rows_filtered", col("rows_read") - col("rows_kept"))


def rejection_report(bronze: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rows by outcome: `repeated_row` for duplicates, the first failed rule, or `kept`."""
    reasons = literal_rows(
        bronze.sparkSession,
        [{"reason": reason} for reason in ["repeated_row", *rules, "kept"]],
        "reason string",
    )
    outcome = coalesce(first_failed_rule(rules), lit("kept"))
    records = bronze.groupBy(*RECORD_ID, outcome.alias("fate")).agg(
        count("*").alias("copies")
    )
    counts = (
        records.groupBy("fate")
        .agg(count("*").alias("records"), F.sum(col("copies") - 1).alias("repeats"))
        .selectExpr(
            "stack(2, fate, records, 'repeated_row', repeats) AS (reason, row_count)"
        )
        .groupBy("reason")
        .agg(F.sum("row_count").alias("row_count"))
    )
    total_rows = F.sum("row_count").over(Window.partitionBy())
    return (
        reasons.join(counts, "reason", "left")
        .fillna(0, ["row_count"])
        .withColumn("row_pct", percent("row_count", total_rows))
    )


def quality_history(bronze: DataFrame) -> DataFrame:
    """Count data quality issues per ingestion date. A row may count toward several issues."""
    return (
        bronze.groupBy(col("date_ingestion").cast("date").alias("ingestion_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_sale()).alias("valid_rows"),
            count_if(isnull("client_id")).alias("null_client_rows"),
            (count("*") - count(event_time())).alias("bad_time_rows"),
            (count("*") - count_distinct(*RECORD_ID)).alias("repeated_rows"),
        )
        .withColumn("valid_pct", percent("valid_rows", "row_count"))
    )


def label_variants(
    sales: DataFrame, columns: Sequence[str] = GROUPING_LABELS
) -> DataFrame:
    """Find labels that split a report group by differing only in case, padding or Unicode form.

    Each variant `label` is paired with `usual_label`, the spelling with the most sales.
    """
    label_totals = (
        sales.unpivot("montant", list(columns), "column_name", "label")
        .filter(isnotnull("label"))
        .groupBy("column_name", "label")
        .agg(count("*").alias("sales_count"), exact_sum().alias("revenue"))
    )
    window = Window.partitionBy("column_name", collate(trim("label"), "UNICODE_CI"))
    canonical = first("label").over(
        window.orderBy(*descending_order("sales_count", "label"))
    )
    return label_totals.select(
        "column_name", "label", canonical.alias("usual_label"), "sales_count", "revenue"
    ).filter(col("label") != col("usual_label"))


def ingestion_lag(bronze: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Report the event-to-broker delay and the broker-to-storage wait per broker date."""
    broker_micros = unix_micros("kafka_timestamp")
    delay_seconds = (broker_micros - unix_micros(event_time())) / MICROS_PER_SECOND
    wait_seconds = (unix_micros("date_ingestion") - broker_micros) / MICROS_PER_SECOND
    return (
        evaluate_once(bronze, "delay", delay_seconds)
        .groupBy(col("kafka_timestamp").cast("date").alias("broker_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("delay") > late_after_seconds).alias("late_rows"),
            count_if(col("delay") < 0).alias("early_rows"),
            F.max("delay").alias("max_delay_seconds"),
            avg(wait_seconds).alias("mean_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )
