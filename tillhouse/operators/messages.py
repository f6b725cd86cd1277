"""Serialize sale events as JSON messages and parse messages into bronze rows."""

import secrets
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from tillhouse.functions.money import is_finite
from tillhouse.functions.rules import first_failed_rule, has_positive_amount
from tillhouse.functions.times import event_time, format_iso_timestamp, run_timestamp
from tillhouse.operators.frames import evaluate_once
from tillhouse.schemas import BOOLEAN, RECORD_ID, SALE_EVENT, STRING, schema_of

# The message header that holds the id of an event's source order.
ORDER_HEADER = "commande_id"

# JSON does not support non-finite numbers, so producers encode such amounts as strings.
NON_FINITE_TEXTS = ("NaN", "Infinity")

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Used as a JSON key and to delimit raw numbers. Random, so producers cannot forge it.
_NUMBER_SENTINEL = f"seal_{secrets.token_hex(8)}"

# Matches the start of a string field in which the parser may have reformatted a number.
_REFORMATTED_VALUE_PATTERN = r'^(?:[\[{]|0$|-?[0-9]+\.[0-9]|"?-?Infinity)'
# Captures the JSON text up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'


def encode_messages(priced_orders: DataFrame) -> DataFrame:
    """Encode each priced order as an unkeyed UTF-8 JSON message with the order id in a header."""
    event = to_json(struct(*SALE_EVENT.names), {"ignoreNullFields": "false"})
    header = struct(
        lit(ORDER_HEADER).alias("key"),
        col("commande_id").cast("string").cast("binary").alias("value"),
    )
    return priced_orders.withColumn(
        "timestamp", format_iso_timestamp("timestamp")
    ).select(event.cast("binary").alias("value"), array(header).alias("headers"))


def order_id() -> Column:
    """Return the `commande_id` from the message headers, or null if missing or invalid."""
    position = array_position(col("headers.key"), ORDER_HEADER).cast("int")
    value = get(col("headers.value"), position - 1)
    return value.cast("string").try_cast("bigint").alias("commande_id")


def published_orders(messages: DataFrame) -> DataFrame:
    """Return the non-null `commande_id` values from the message headers."""
    return messages.select(order_id()).dropna()


def message_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def with_json_object(
    df: DataFrame, name: str, text: Column, data_type: StructType | MapType
) -> DataFrame:
    """Parse `text` into the column `name`, which is null unless `text` is exactly one JSON object.

    Also adds `mistyped`, which flags objects with a field that does not match its declared type.

    On its own, `from_json` ignores trailing content and cannot distinguish malformed JSON from an
    object of nulls. The text is therefore parsed as the first element of an array, and is valid
    only if the second element is a sentinel. Input that closes the array early can neither forge
    nor reach the sentinel.
    """
    if isinstance(data_type, StructType):
        data_type = schema_of(data_type, **{_NUMBER_SENTINEL: STRING})
    prefix = f'{{"{_NUMBER_SENTINEL}":['
    suffix = f',{{"{_NUMBER_SENTINEL}":"-"}}],"closed":true}}'
    envelope = from_json(
        concat(lit(prefix), text, lit(suffix)),
        schema_of(
            **{_NUMBER_SENTINEL: ArrayType(data_type)},
            closed=BOOLEAN,
            faulty_text=STRING,
        ),
        STRICT_JSON | {"columnNameOfCorruptRecord": "faulty_text"},
    )
    elements = col(name)[_NUMBER_SENTINEL]
    is_well_formed = (
        col(f"{name}.closed") & get(elements, 1)[_NUMBER_SENTINEL].isNotNull()
    )
    has_type_mismatch = is_well_formed & isnotnull(f"{name}.faulty_text")
    return evaluate_once(df, name, envelope).withColumns(
        {"mistyped": has_type_mismatch, name: when(is_well_formed, get(elements, 0))}
    )


def _parse_raw_fields(field_names: Sequence[str]) -> Column:
    """Parse the given fields as strings, wrapping numbers in sentinels to keep them verbatim."""
    quoted = regexp_replace(
        message_text(),
        _NEXT_NUMBER_PATTERN,
        f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"',
    )
    return from_json(quoted, schema_of(**dict.fromkeys(field_names, STRING)))


def _strip_sentinels(raw: Column) -> Column:
    return regexp_replace(raw, f'"?{_NUMBER_SENTINEL}"?', "")


def _numeric_field(field: StructField) -> Column:
    """Read a numeric field from the raw `written` struct if populated, otherwise from `event`."""
    parsed = col("event")[field.name]
    raw = col("written")[field.name]
    is_valid = raw.startswith(_NUMBER_SENTINEL)
    value = _strip_sentinels(raw).try_cast(field.dataType)
    if isinstance(field.dataType, FractionalType):
        parsed = when(is_finite(parsed), parsed)
        is_valid &= is_finite(value)
    if field.name == "montant":
        is_valid |= raw.isin(*NON_FINITE_TEXTS)
    return when(isnull("written"), parsed).when(is_valid, value)


def _text_field(name: str) -> Column:
    """Read a string field from the raw `written` struct, falling back to `event`."""
    return coalesce(_strip_sentinels(col("written")[name]), col("event")[name])


def _with_event(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the message value into an `event` struct, which is null if it is not a JSON object.

    The few messages with a type mismatch, or a number in a string field, are reparsed as raw text.
    This detects amounts encoded as strings, lets a mistyped value override an earlier value for
    the same key, and prevents 1.10 in a string field from becoming 1.1.
    """
    text_fields = {f.name: _text_field(f.name) for f in schema if f.dataType == STRING}
    reparsed = text_fields | {
        f.name: _numeric_field(f) for f in schema if isinstance(f.dataType, NumericType)
    }
    reformatted = (
        col("event")[name].rlike(_REFORMATTED_VALUE_PATTERN) for name in text_fields
    )
    fields = [
        reparsed.get(name, col("event")[name]).alias(name) for name in schema.names
    ]
    events = with_json_object(messages, "event", message_text(), schema).withColumn(
        "written",
        when(
            reduce(or_, reformatted, col("mistyped")), _parse_raw_fields(list(reparsed))
        ),
    )
    return evaluate_once(events, "event", when(isnotnull("event"), struct(*fields)))


def parse_messages(
    messages: DataFrame, extra_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Parse each message into a row with the event fields, broker timestamp and record id.

    A missing or mistyped field becomes null without affecting the others. All event fields are
    null if the value is not a JSON object. `extra_fields` are additional JSON keys to keep as
    columns.
    """
    return _with_event(messages, StructType([*SALE_EVENT, *extra_fields])).select(
        "event.*", col("timestamp").alias("kafka_timestamp"), *RECORD_ID
    )


def add_ingestion_columns(events: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the ingestion timestamp `date_ingestion` and the event date `jour`."""
    return events.withColumns(
        {"date_ingestion": run_timestamp(now), "jour": event_time().cast("date")}
    )


def build_bronze(
    messages: DataFrame,
    now: datetime | None = None,
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Build one bronze row per message, even if duplicated or malformed. Supports streaming."""
    return add_ingestion_columns(parse_messages(messages, extra_fields), now)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages that fail sale validation, with their raw value and first failed rule."""
    rules = {
        "empty": octet_length("value") > 0,
        "malformed": col("event").isNotNull(),
        "no_vente_id": col("vente_id").isNotNull(),
        "bad_montant": has_positive_amount(),
    }
    broker_time = col("timestamp").alias("kafka_timestamp")
    return (
        _with_event(messages, SALE_EVENT)
        .select("*", "event.vente_id", "event.montant")
        .select(
            *RECORD_ID, broker_time, first_failed_rule(rules).alias("reason"), "value"
        )
        .filter(col("reason").isNotNull())
    )
