"""Replay and audit queries for the message log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import log_audit
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.offsets import offsets_for_times
from tillhouse.plans.bronze import quarantine_messages
from tillhouse.queries import shared_sql as sql
from tillhouse.schemas import RECORD_ID, SALE_EVENT
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse


def offset_range_replay(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 5, 1, tzinfo=UTC),
    end: datetime = datetime(2025, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Replay and parse each log partition's offset range between two broker timestamps."""
    log = Inputs(spark, data_dir).log
    return parse_messages(log.read(offsets_for_times(log.read(), start, end)))


OFFSET_RANGE_REPLAY_SQL = f"""
    WITH {sql.PARSED},
    bounds AS (
        SELECT "partition", min("offset") FILTER (kafka_timestamp >= '2025-05-01') AS low,
            min("offset") FILTER (kafka_timestamp >= '2025-06-01') AS high
        FROM parsed GROUP BY ALL
    )
    SELECT {sql.EVENT_COLUMNS}, kafka_timestamp, "partition", "offset"
    FROM parsed JOIN bounds USING ("partition")
    WHERE "offset" >= low AND (high IS NULL OR "offset" < high)
"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from both bronze and the log."""
    inputs = Inputs(spark, data_dir)
    bronze, log = (
        source.read().select(*RECORD_ID) for source in (inputs.bronze, inputs.log)
    )
    return log_audit.offset_gaps(bronze.unionByName(log))


OFFSET_GAP_AUDIT_SQL = """
    WITH present AS (
        SELECT "partition", "offset" FROM ventes_stream
        UNION SELECT "partition", "offset" FROM ventes_messages
    )
    SELECT "partition",
        lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") + 1 AS first_missing,
        "offset" - 1 AS last_missing, "offset" - first_missing AS missing_count
    FROM present QUALIFY missing_count > 0
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid sale messages with their raw payload and rejection reason."""
    quarantine = Lakehouse.scratch(spark).quarantine
    quarantine_messages(Inputs(spark, data_dir).log.read(), quarantine)
    return quarantine.read()


MESSAGE_QUARANTINE_SQL = f"""
    WITH {sql.PARSED}
    SELECT DISTINCT "partition", "offset", kafka_timestamp,
        CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN vente_id IS NULL THEN 'no_vente_id'
            ELSE 'bad_montant' END AS reason,
        value
    FROM parsed WHERE {sql.IS_SALE} IS NOT TRUE
"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day for each unexpected or missing JSON key."""
    return log_audit.schema_drift(Inputs(spark, data_dir).log.read())


SCHEMA_DRIFT_REPORT_SQL = f"""
    WITH {sql.PARSED},
    keys AS (
        SELECT kafka_timestamp::DATE AS broker_date, json_keys(doc) AS found,
            {SALE_EVENT.names} AS expected, unnest(list_distinct(found || expected)) AS key_name
        FROM parsed WHERE doc IS NOT NULL
    )
    SELECT broker_date, key_name, if(key_name IN found, 'unexpected', 'missing') AS kind,
        count(*) AS message_count
    FROM keys WHERE (key_name IN found) != (key_name IN expected) GROUP BY ALL
"""


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the log's schema: each JSON key's observed types, with first and last seen times."""
    return log_audit.infer_schema(Inputs(spark, data_dir).log.read())


SCHEMA_INFERENCE_SQL = rf"""
    WITH {sql.PARSED}
    SELECT field.key AS key_name,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN field.type != 'DOUBLE' THEN lower(field.type)
            WHEN regexp_matches(doc, '"' || field.key || '"\s*:\s*-?\d+\s*[,}}]') THEN 'integer'
            ELSE 'float' END AS json_type,
        count(*) AS message_count, min(kafka_timestamp) AS first_seen,
        max(kafka_timestamp) AS last_seen
    FROM parsed, json_each(doc) AS field GROUP BY ALL
"""


def bronze_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log records with bronze, marking each as intact, altered, skipped or pending."""
    inputs = Inputs(spark, data_dir)
    return log_audit.audit_integrity(inputs.log.read(), inputs.bronze.read())


_DIFFERING = ", ".join(
    f"""CASE WHEN m."{name}" IS DISTINCT FROM b."{name}" THEN '{name}' END"""
    for name in [*SALE_EVENT.names, "kafka_timestamp"]
)

BRONZE_INTEGRITY_AUDIT_SQL = f"""
    WITH {sql.PARSED},
    compared AS (
        SELECT DISTINCT "partition", "offset", b.date_ingestion IS NOT NULL AS is_stored,
            CASE WHEN is_stored THEN nullif(concat_ws(',', {_DIFFERING}), '') END AS altered_columns
        FROM parsed m LEFT JOIN {sql.BRONZE_ROWS} b USING ("partition", "offset")
    )
    SELECT "partition", "offset",
        CASE WHEN altered_columns IS NOT NULL THEN 'altered' WHEN is_stored THEN 'intact'
            WHEN c."offset" < (
                SELECT max(b."offset") FROM ventes_stream b WHERE b."partition" = c."partition"
            ) THEN 'skipped' ELSE 'pending' END AS status,
        altered_columns
    FROM compared c
"""
