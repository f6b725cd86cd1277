"""Message log audits: schema drift, schema inference, offset gaps and bronze reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    equal_null,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    map_entries,
    map_keys,
    nullif,
    regexp_replace,
    sequence,
    shiftright,
    size,
    struct,
    substr,
    to_date,
    when,
)
from pyspark.sql.types import MapType

from tillhouse.operators.messages import message_text, parse_messages, with_json_object
from tillhouse.operators.offsets import (
    offset_bit,
    offset_ranges,
    within_offsets,
    word_start,
)
from tillhouse.schemas import RECORD_ID, SALE_EVENT, STRING

EVENT_KEYS = tuple(SALE_EVENT.names)
JSON_FIELDS = MapType(STRING, STRING)

# Captures a JSON string literal without its opening quote. Possessive quantifiers avoid a stack
# overflow on long input.
STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'

# Offsets are sorted in blocks of 2 ** 22.
BLOCK_BITS = 22


def schema_drift(
    messages: DataFrame, expected_keys: Sequence[str] = EVENT_KEYS
) -> DataFrame:
    """Per broker date, count the JSON objects with each `unexpected` or `missing` top-level key."""
    # There are few distinct key lists, so pre-aggregate by key list before comparing keys.
    key_list_counts = (
        with_json_object(messages, "fields", message_text(), JSON_FIELDS)
        .filter(col("fields").isNotNull())
        .groupBy(
            to_date("timestamp").alias("broker_date"), map_keys("fields").alias("keys")
        )
        .count()
    )
    expected = lit(list(expected_keys))
    drifted_keys = concat(
        array_except("keys", expected), array_except(expected, "keys")
    )
    kind = when(col("key_name").isin(*expected_keys), "missing").otherwise("unexpected")
    return (
        key_list_counts.withColumn("key_name", explode(drifted_keys))
        .groupBy("broker_date", "key_name", kind.alias("kind"))
        .agg(F.sum("count").alias("message_count"))
    )


def _last_entry_per_key(map_column: str) -> Column:
    """Deduplicate the entries of a parsed JSON object, keeping the last entry for each key."""
    keys = map_keys(map_column)
    entries = map_entries(map_column)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def infer_schema(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times per top-level JSON key and type."""
    # The string "12" and the number 12 are indistinguishable once parsed as strings, so first
    # prefix every string, including keys, with `s`. No other JSON value starts with that letter.
    prefixed_json = regexp_replace(message_text(), STRING_LITERAL, '"s$1')
    value = col("value")
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?\d+$"), "integer")
        .otherwise("float")
    )
    return (
        with_json_object(messages, "fields", prefixed_json, JSON_FIELDS)
        .select("timestamp", inline(_last_entry_per_key("fields")))
        .groupBy("key", json_type.alias("json_type"))
        .agg(
            count("*").alias("message_count"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("key", substr("key", lit(2)))
        .withColumnRenamed("key", "key_name")
    )


def _gaps_between(ranges: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Find the gaps between consecutive offset ranges, each from `first` to `last` inclusive."""
    expected_offset = (
        lag("last").over(Window.partitionBy(*partition_by).orderBy("first")) + 1
    )
    return ranges.select(
        "partition",
        expected_offset.alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        (col("first") - expected_offset).alias("missing_count"),
    ).filter(col("missing_count") > 0)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between the records of each log partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. Gaps are then found within and
    between offset blocks, so no single task has to sort an entire log partition.
    """
    words = records.groupBy("partition", word_start().alias("word")).agg(
        bit_or(offset_bit()).alias("bits"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
    )
    is_contiguous = bit_count("bits") == col("last") - col("first") + 1
    starts = when(is_contiguous, array("first")).otherwise(sequence("first", "last"))
    ranges = (
        words.withColumn("offset", explode(starts))
        .filter(col("bits").bitwiseAND(offset_bit()) != 0)
        .select(
            "partition",
            shiftright("offset", BLOCK_BITS).alias("block"),
            col("offset").alias("first"),
            when(is_contiguous, col("last")).otherwise(col("offset")).alias("last"),
        )
    )
    blocks = ranges.groupBy("partition", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return _gaps_between(ranges, ["partition", "block"]).unionByName(
        _gaps_between(blocks, ["partition"])
    )


def audit_integrity(messages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Reconcile every distinct log record with its bronze row, field by field.

    `status` is `intact` or `altered`, with mismatches listed in `altered_columns`. A record missing
    from bronze is `skipped` if its partition has a higher stored offset, and `pending` otherwise.
    Full bronze rows are read only within the log's offset ranges.
    """
    columns = [*SALE_EVENT.names, "kafka_timestamp"]

    def pack_distinct_records(df: DataFrame, alias: str) -> DataFrame:
        deduplicated = df.select(*RECORD_ID, *columns).distinct()
        return deduplicated.select(*RECORD_ID, struct(*columns).alias(alias))

    stored = pack_distinct_records(
        bronze.filter(within_offsets(offset_ranges(messages))), "stored"
    )
    # One row per log partition, so this is safe to broadcast at any data volume.
    max_offsets = bronze.groupBy("partition").agg(F.max("offset").alias("last_stored"))
    mismatches = [
        when(~equal_null(f"sent.{name}", f"stored.{name}"), name) for name in columns
    ]
    altered = when(isnotnull("stored"), nullif(concat_ws(",", *mismatches), lit("")))
    status = (
        when(isnotnull("altered_columns"), "altered")
        .when(isnotnull("stored"), "intact")
        .when(col("offset") < col("last_stored"), "skipped")
        .otherwise("pending")
    )
    return (
        pack_distinct_records(parse_messages(messages), "sent")
        .join(stored, RECORD_ID, "left")
        .join(broadcast(max_offsets), "partition", "left")
        .withColumn("altered_columns", altered)
        .select(*RECORD_ID, status.alias("status"), "altered_columns")
    )
