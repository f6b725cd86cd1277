"""Profiling, data quality and cleaning queries for the bronze and silver layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.rules import strict_rules
from tillhouse.operators import duplicates, lookups, quality
from tillhouse.operators.cleaning import build_silver
from tillhouse.operators.frames import union_with_label
from tillhouse.plans.silver import split_by_known_customer
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import RECORD_ID
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse

_LAYERS = f"""
    {sql.SALES},
    layers AS (
        SELECT 'bronze' AS layer, * FROM ventes_stream
        UNION ALL BY NAME SELECT 'silver' AS layer, * REPLACE (cents / 100 AS montant) FROM sales
    ),
    numbers AS (
        SELECT layer,
            unnest(['vente_id', 'client_id', 'produit_id', 'quantite', 'montant']) AS column_name,
            unnest([
                vente_id, client_id, produit_id, quantite, if(isfinite(montant), montant, NULL)
            ]) AS value
        FROM layers
    )"""


def _for_both_layers(
    inputs: Inputs, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    layers = {"bronze": inputs.bronze.read(), "silver": inputs.silver()}
    return union_with_label("layer", {name: report(df) for name, df in layers.items()})


def _event_profile(layer: DataFrame) -> DataFrame:
    return quality.numeric_profile(layer, quality.PROFILED_COLUMNS)


def layer_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and row count of bronze as stored and of the silver derived from it."""
    bronze = Inputs(spark, data_dir).bronze.read_as_stored()
    layers = {"bronze": bronze, "silver": build_silver(bronze)}
    return union_with_label(
        "layer", {n: quality.describe_table(df) for n, df in layers.items()}
    )


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bronze records, ordered by partition and offset."""
    return quality.preview(Inputs(spark, data_dir).bronze.read())


BRONZE_PREVIEW_SQL = """
    SELECT row_number() OVER (ORDER BY "partition", "offset")::INT AS position,
        vente_id, client_nom, produit_nom, montant, pays
    FROM ventes_stream QUALIFY position <= 5
"""


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls per key column in both layers: ok (none), warn (under 5%) or fail."""
    return _for_both_layers(Inputs(spark, data_dir), quality.null_report)


NULL_REPORT_SQL = f"""
    WITH {_LAYERS},
    cells AS (
        SELECT layer,
            unnest(['vente_id', 'client_id', 'produit_id', 'montant', 'timestamp']) AS column_name,
            unnest([
                vente_id IS NULL, client_id IS NULL, produit_id IS NULL, montant IS NULL,
                "timestamp" IS NULL
            ]) AS absent
        FROM layers
    )
    SELECT layer, column_name, count(*) FILTER (absent) AS null_count,
        100 * null_count / count(*) AS null_pct,
        CASE WHEN null_count = 0 THEN 'ok' WHEN null_pct < 5 THEN 'warn' ELSE 'fail' END AS status
    FROM cells GROUP BY layer, column_name
"""


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of each numeric event column in both layers."""
    return _for_both_layers(Inputs(spark, data_dir), _event_profile)


NUMERIC_PROFILE_SQL = f"""
    WITH {_LAYERS}
    SELECT layer, column_name, count(value) AS value_count, avg(value) AS mean,
        stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
    FROM numbers GROUP BY ALL
"""


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count three-sigma outliers in the numeric event columns of both layers."""
    return _for_both_layers(
        Inputs(spark, data_dir),
        lambda df: quality.outlier_report(df, _event_profile(df)),
    )


OUTLIER_REPORT_SQL = f"""
    WITH {_LAYERS},
    limits AS (
        SELECT layer, column_name, avg(value) - 3 * stddev_samp(value) AS lower_limit,
            avg(value) + 3 * stddev_samp(value) AS upper_limit
        FROM numbers GROUP BY ALL HAVING min(value) < max(value)
    )
    SELECT layer, column_name, lower_limit, upper_limit,
        count(*) FILTER (value NOT BETWEEN lower_limit AND upper_limit) AS outlier_count,
        100 * outlier_count / count(value) AS outlier_pct
    FROM numbers JOIN limits USING (layer, column_name)
    GROUP BY layer, column_name, lower_limit, upper_limit
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows read, kept and filtered out during cleaning."""
    return quality.cleaning_summary(Inputs(spark, data_dir).bronze.read())


CLEANING_SUMMARY_SQL = f"""
    SELECT count(*) AS rows_read, count(*) FILTER ({sql.IS_SALE}) AS rows_kept,
        rows_read - rows_kept AS rows_filtered
    FROM ventes_stream
"""


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bronze rows rejected by the strict rules, by reason, along with the pass rate."""
    return quality.rejection_report(
        Inputs(spark, data_dir).bronze.read(), strict_rules()
    )


REJECTION_REPORT_SQL = """
    WITH fates AS (
        SELECT CASE
            WHEN row_number() OVER (PARTITION BY "partition", "offset") > 1 THEN 'repeated_row'
            WHEN montant IS NULL OR NOT isfinite(montant) OR montant < 0 THEN 'bad_montant'
            WHEN client_id IS NULL THEN 'null_client_id'
            WHEN quantite IS NULL OR quantite <= 0 THEN 'bad_quantite'
            ELSE 'kept' END AS fate
        FROM ventes_stream
    )
    SELECT reason, count(fate) AS row_count,
        coalesce(100 * row_count / nullif((SELECT count(*) FROM fates), 0), 0) AS row_pct
    FROM unnest(['repeated_row', 'bad_montant', 'null_client_id', 'bad_quantite', 'kept']) r(reason)
    LEFT JOIN fates ON fate = reason GROUP BY reason
"""


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per ingestion date to track quality over time."""
    return quality.quality_history(Inputs(spark, data_dir).bronze.read())


QUALITY_HISTORY_SQL = f"""
    SELECT date_ingestion::DATE AS ingestion_date, count(*) AS row_count,
        count(*) FILTER ({sql.IS_SALE}) AS valid_rows,
        count(*) - count(client_id) AS null_client_rows,
        count(*) - count({sql.EVENT_TIME}) AS bad_time_rows,
        count(*) - count(DISTINCT ("partition", "offset")) AS repeated_rows,
        100 * valid_rows / row_count AS valid_pct
    FROM {sql.BRONZE_ROWS} GROUP BY ingestion_date
"""


def ingestion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-to-broker and broker-to-ingestion lag per day."""
    return quality.ingestion_lag(Inputs(spark, data_dir).bronze.read())


INGESTION_LAG_REPORT_SQL = f"""
    WITH lags AS (
        SELECT kafka_timestamp::DATE AS broker_date,
            (epoch_us(kafka_timestamp) - epoch_us({sql.EVENT_TIME})) / 1000000 AS delay,
            (epoch_us(date_ingestion) - epoch_us(kafka_timestamp)) / 1000000 AS wait
        FROM {sql.BRONZE_ROWS}
    )
    SELECT broker_date, count(*) AS row_count, count(*) FILTER (delay > 3600) AS late_rows,
        count(*) FILTER (delay < 0) AS early_rows, max(delay) AS max_delay_seconds,
        avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
    FROM lags GROUP BY broker_date
"""


def label_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-canonical label spellings and the sales and revenue misgrouped under each."""
    return quality.label_variants(Inputs(spark, data_dir).sales())


LABEL_VARIANT_AUDIT_SQL = f"""
    WITH {sql.SALES},
    cells AS (
        SELECT unnest(['produit_nom', 'categorie', 'pays', 'segment']) AS column_name,
            unnest([produit_nom, categorie, pays, segment]) AS label, cents
        FROM sales
    )
    SELECT column_name, label,
        first(label) OVER (
            PARTITION BY column_name, lower(nfc_normalize(trim(label, ' ')))
            ORDER BY count(*) DESC, label
        ) AS usual_label,
        count(*) AS sales_count, sum(cents) / 100 AS revenue
    FROM cells WHERE label IS NOT NULL GROUP BY column_name, label QUALIFY label != usual_label
"""


def dedupe_by_sale_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze by sale ID, keeping the earliest record."""
    return duplicates.deduplicate_by_sale_id(Inputs(spark, data_dir).bronze.read())


DEDUPE_BY_SALE_ID_SQL = f"""
    SELECT * FROM {sql.BRONZE_ROWS}
    QUALIFY row_number() OVER (
        PARTITION BY vente_id ORDER BY kafka_timestamp, "partition", "offset"
    ) = 1
"""


def dedupe_resent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent events and count their copies, keeping distinct sales that share an ID."""
    return duplicates.deduplicate_resent_events(Inputs(spark, data_dir).bronze.read())


DEDUPE_RESENT_SALES_SQL = f"""
    SELECT *, count(*) OVER event AS copies FROM {sql.BRONZE_ROWS}
    WINDOW event AS (PARTITION BY {sql.EVENT_COLUMNS})
    QUALIFY row_number() OVER (event ORDER BY kafka_timestamp, "partition", "offset") = 1
"""


def customer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales with and without a matching customer separately; return each sale's status."""
    inputs = Inputs(spark, data_dir)
    matched_df, unmatched_df = split_by_known_customer(
        inputs.sales(), inputs.customers.read(), Lakehouse.scratch(spark)
    )
    return matched_df.unionByName(unmatched_df).select(
        *RECORD_ID, "client_id", "montant", "status"
    )


CUSTOMER_KEY_CHECK_SQL = f"""
    WITH {sql.SALES}
    SELECT "partition", "offset", client_id, cents / 100 AS montant,
        CASE WHEN client_id IS NULL THEN 'missing'
            WHEN client_id IN (SELECT id FROM clientele) THEN 'known'
            ELSE 'unknown' END AS status
    FROM sales
"""


def price_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-product differences between sale amounts and quantity times catalogue price."""
    inputs = Inputs(spark, data_dir)
    return lookups.price_mismatches(inputs.sales(), inputs.products.read())


PRICE_MISMATCH_AUDIT_SQL = f"""
    WITH {sql.SALES},
    checked AS (
        SELECT produit_id,
            cents - (100 * round(quantite * prix::VARCHAR::DECIMAL(27, 15), 2))::BIGINT AS excess
        FROM sales JOIN (FROM produits WHERE isfinite(prix)) ON id = produit_id
        WHERE quantite IS NOT NULL
    )
    SELECT produit_id, count(*) AS checked_count, count(*) FILTER (excess > 0) AS over_count,
        count(*) FILTER (excess < 0) AS under_count, sum(excess) / 100 AS net_difference
    FROM checked GROUP BY produit_id HAVING bool_or(excess != 0)
"""


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's labels, filling nulls from the customer and product tables."""
    inputs = Inputs(spark, data_dir)
    label_columns = ["client_nom", "produit_nom", "categorie", "pays", "segment"]
    sales = inputs.sales().select(*RECORD_ID, "client_id", "produit_id", *label_columns)
    return lookups.fill_missing_labels(
        sales, inputs.customers.read(), inputs.products.read()
    )


FILL_MISSING_LABELS_SQL = f"""
    WITH {sql.SALES},
    filled AS (
        SELECT "partition", "offset", client_id, produit_id,
            coalesce(s.client_nom, c.nom) AS client_nom,
            coalesce(s.produit_nom, p.nom) AS produit_nom,
            coalesce(s.categorie, p.categorie) AS categorie,
            coalesce(s.pays, c.pays) AS pays, coalesce(s.segment, c.segment) AS segment,
            list_count([s.client_nom, s.produit_nom, s.categorie, s.pays, s.segment]) AS present
        FROM sales s LEFT JOIN clientele c ON c.id = client_id
        LEFT JOIN produits p ON p.id = produit_id
    )
    SELECT * EXCLUDE (present),
        (list_count([client_nom, produit_nom, categorie, pays, segment]) - present)::INT
            AS filled_count
    FROM filled
"""
