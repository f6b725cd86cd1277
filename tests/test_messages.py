"""Parsing, auditing and storing messages. All corrupted messages are made up for the tests."""

import json
import math
from itertools import product

import pytest

from tests.support import (
    START,
    assert_rows_equal,
    make_bronze_rows,
    make_event,
    create_df,
    make_message,
    collect_sorted_rows,
)
from tillhouse.operators.cleaning import filter_valid_sales
from tillhouse.operators.log_audit import audit_integrity, infer_schema, schema_drift
from tillhouse.operators.messages import parse_messages, rejected_messages
from tillhouse.operators.offsets import (
    new_records,
    offset_words,
    offsets_for_times,
    within_offsets,
)
from tillhouse.schemas import BRONZE, MESSAGE, RECORD_ID, SALE_EVENT
from tillhouse.sources.message_log import FolderLog, KafkaLog, open_log

SALE = b'{"vente_id": 1, "montant": 2.5}'

INVALID_JSON_OBJECTS = [
    b"null",
    b'"text"',
    b"   ",
    b"[" + SALE + b"]",
    SALE[:-1],
    SALE + b"}",
    SALE + b" trailing",
    SALE + SALE,
    SALE + b"," + SALE,
    SALE + b', "key": {}',
    SALE + b'],"x":[1',
    SALE + b'],"closed":true} junk',
    SALE + b',{}],"x":[1',
    b'1],"body":[' + SALE,
    b"{'vente_id': 1, 'montant': 2.5}",
    b'{"vente_id": 1, "montant": 2.5,}',
    b'{"vente_id": 1, "montant": NaN}',
    b'{"vente_id": 1, "montant": "NaN"} trailing',
    b'{"vente_id": 1, "montant": 2.5, "livraison": {"mode": "relais"}',
    b'{"vente_id": 1, "quantite": "deux", "montant": 2.5, "pays": "cut',
    b'{"vente_id": 1, "montant": 2.5, "pays": "\xff"}',
]


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE,
    )


def test_invalid_json_objects_parse_to_nulls_and_are_rejected(spark):
    messages_df = create_messages_df(spark, INVALID_JSON_OBJECTS)
    assert set(collect_sorted_rows(parse_messages(messages_df), *SALE_EVENT.names)) == {
        (None,) * 11
    }
    assert collect_sorted_rows(rejected_messages(messages_df), "reason") == [
        ("malformed",)
    ] * len(INVALID_JSON_OBJECTS)


def test_invalid_field_parses_to_null_without_affecting_other_fields(spark):
    expected = {
        b'{"vente_id": "1", "quantite": 2, "montant": 3}': (None, 2, 3.0, None),
        b'{"vente_id": 1.0, "quantite": 4294967296, "montant": "NaN"}': (
            None,
            None,
            "NaN",
            None,
        ),
        b'{"vente_id": 1, "montant": "Infinity"}': (1, None, math.inf, None),
        b'{"vente_id": 1, "montant": "+INF"}': (1, None, None, None),
        b'{"vente_id": 1, "montant": 1e999}': (1, None, None, None),
        b'{"vente_id": [], "montant": 1e999}': (None, None, None, None),
        b'{"vente_id": 1, "vente_id": "1", "montant": 1.005}': (
            None,
            None,
            1.005,
            None,
        ),
        b'{"vente_id": "1", "vente_id": 1, "montant": 2, "montant": ""}': (
            1,
            None,
            None,
            None,
        ),
        b'{"vente_id": 9223372036854775807, "montant": {"a": 1}}': (
            2**63 - 1,
            None,
            None,
            None,
        ),
        b'{"vente_id": 9223372036854775808, "Montant": 1, "pays": ""}': (
            None,
            None,
            None,
            "",
        ),
        b'{"vente_id": 1, "vente_id": 2, "pays": {"code":[1]}}': (
            2,
            None,
            None,
            '{"code":[1]}',
        ),
        b'\n{"quantite":true, "montant":"2.5", "p\\u0061ys":"\\u00e9"} ': (
            None,
            None,
            None,
            "é",
        ),
    }
    parsed_df = parse_messages(create_messages_df(spark, expected))
    actual = collect_sorted_rows(
        parsed_df, "offset", "vente_id", "quantite", "montant", "pays"
    )
    assert_rows_equal(
        actual, [(offset, *fields) for offset, fields in enumerate(expected.values())]
    )

    payloads = [
        *expected,
        *INVALID_JSON_OBJECTS,
        SALE,
        b'{"vente_id":1,"montant":2,"montant":"x"}',
    ]
    valid_offsets = collect_sorted_rows(
        filter_valid_sales(parse_messages(create_messages_df(spark, payloads))),
        "offset",
    )
    rejected_offsets = collect_sorted_rows(
        rejected_messages(create_messages_df(spark, payloads)), "offset"
    )
    assert valid_offsets == [(payloads.index(SALE),)]
    assert sorted(valid_offsets + rejected_offsets) == list(zip(range(len(payloads))))


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    json_literals = [
        "1.10",
        "12345678901234567890.12",
        "-0",
        "1e2",
        "-1E-7",
        "1e999",
        "7",
        "true",
    ]
    json_literals += ['{"a":[1.50,"2.50",-3e0],"b\\"4.0":""}']
    name = 'quote " 1.0 slash \\' * 20_000
    other_fields = (
        f'"client_nom": {json.dumps(name)}, "montant": 2.50, "segment": "3.10"'
    )
    messages_df = create_messages_df(
        spark,
        [
            f'{{"pays": 9.0, {other_fields}, "pays": {literal}}}'.encode()
            for literal in json_literals
        ],
    )
    actual = collect_sorted_rows(
        parse_messages(messages_df),
        "pays",
        "client_nom",
        "montant",
        "segment",
        "categorie",
    )
    assert_rows_equal(
        actual, [(literal, name, 2.5, "3.10", None) for literal in json_literals]
    )


def test_schema_inference_derives_types_from_json_syntax(spark):
    long_text = json.dumps('quote " and slash \\ ' * 20_000)
    fields = {
        "huge": ("1" + "0" * 60, "integer"),
        "negative": ("-3", "integer"),
        "whole": ("18.0", "float"),
        "exponent": ("1e2", "float"),
        "digits": ('"12"', "string"),
        "braces": ('"{}"', "string"),
        "ends\\": ('"true\\\\"', "string"),
        "long": (long_text, "string"),
        "": ("null", "null"),
        "flag": ("false", "boolean"),
        "list": ('["s"]', "array"),
        "nested": ('{"inner": 1}', "object"),
    }
    members = ", ".join(
        f"{json.dumps(key)}: {literal}" for key, (literal, _) in fields.items()
    )
    messages_df = create_messages_df(
        spark, [f'{{"flag": "given twice", {members}}}'.encode(), *INVALID_JSON_OBJECTS]
    )
    actual = collect_sorted_rows(
        infer_schema(messages_df), "key_name", "json_type", "message_count"
    )
    assert set(actual) == {
        (key, json_type, 1) for key, (_, json_type) in fields.items()
    }


def test_schema_drift_counts_each_message_once_per_key(spark):
    messages_df = create_messages_df(
        spark, [b'{"a": null, "B": 1, "B": 2}', b'{"b": {"a": 1}}', b"{}", b"[]"]
    )
    assert collect_sorted_rows(
        schema_drift(messages_df, ["a", "b"]), "key_name", "kind", "message_count"
    ) == [
        ("B", "unexpected", 1),
        ("a", "missing", 2),
        ("b", "missing", 2),
    ]


def test_replay_filters_by_offset_range_not_timestamp(spark, tmp_path):
    hours_by_partition = {0: [0, 2, 1, 3, 9, 4], 1: [0, 1], 2: [5, 0]}
    records = [
        make_message(offset * 2, make_event(), partition, hours=hour)
        for partition in hours_by_partition
        for offset, hour in enumerate(hours_by_partition[partition])
    ]
    log = FolderLog(spark, str(tmp_path / "log"))
    log.table.overwrite(create_df(spark, records, MESSAGE))

    offset_ranges = offsets_for_times(
        log.read(), START.replace(hour=12), START.replace(hour=18)
    )
    assert offset_ranges == {0: range(2, 8), 2: range(0, 3)}
    assert collect_sorted_rows(log.read(offset_ranges), *RECORD_ID) == [
        (0, 2),
        (0, 4),
        (0, 6),
        (2, 0),
        (2, 2),
    ]


def test_new_records_deduplicates_across_bitmap_word_boundaries(spark):
    def create_records_df(record_ids):
        return create_df(
            spark,
            [make_message(offset, SALE, partition) for partition, offset in record_ids],
            MESSAGE,
        )

    existing_df = create_records_df(
        [(0, 0), (0, 63), (0, 63), (0, 64), (0, 2**40), (1, 62)]
    )
    new_ids = [(0, 62), (0, 65), (0, 127), (1, 63), (2, 64)]
    adjacent_ids = [(0, 63), (0, 64)]
    sparse_ids = [(0, 0), (0, 2**40)]
    for known_df, duplicate_ids in product(
        [existing_df, offset_words(existing_df)], [adjacent_ids, sparse_ids]
    ):
        incoming_df = create_records_df([*duplicate_ids, *new_ids, *new_ids])
        assert (
            sorted(collect_sorted_rows(new_records(incoming_df, known_df), *RECORD_ID))
            == new_ids
        )


def test_kafka_url_and_offset_ranges_map_to_connector_options(spark):
    log = open_log(spark, "kafka://one:9092,two:9092/sales")
    assert log == KafkaLog(spark, "one:9092,two:9092", "sales")
    full_read_options = {
        "subscribe": "sales",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert full_read_options.items() <= log.read_options().items()

    options = log.read_options({1: range(5, 9), 0: range(3, 3)})
    assert "subscribe" not in options
    assert json.loads(options["assign"]) == {"sales": [1]}
    assert json.loads(options["startingOffsets"]) == {"sales": {"1": 5}}
    assert json.loads(options["endingOffsets"]) == {"sales": {"1": 9}}
    with pytest.raises(ValueError):
        open_log(spark, "kafka://one:9092")


@pytest.mark.parametrize("numbers", [range(200), [-5, 0, 2**30]])
def test_offset_filter_handles_many_or_sparse_partitions(spark, numbers):
    offset_ranges = {
        partition: range(10 * i, 10 * i + 2)
        for i, partition in enumerate(numbers)
        if i != 1
    }
    record_ids = [
        (partition, 10 * i + delta)
        for i, partition in enumerate(numbers)
        for delta in (-1, 0, 1, 2)
    ]
    messages_df = create_df(
        spark,
        [make_message(offset, SALE, partition) for partition, offset in record_ids],
        MESSAGE,
    )
    expected = [
        (partition, offset)
        for partition, offset in record_ids
        if offset in offset_ranges.get(partition, [])
    ]
    assert (
        sorted(
            collect_sorted_rows(
                messages_df.filter(within_offsets(offset_ranges)), *RECORD_ID
            )
        )
        == expected
    )


def test_audit_classifies_intact_altered_skipped_and_pending_records(spark):
    altered_fields = {
        "montant": 10.001,
        "pays": None,
        "kafka_timestamp": START.replace(minute=1),
    }
    bronze_rows = make_bronze_rows(
        [{"montant": math.nan}, altered_fields, {"offset": 3}, {"offset": 4}]
    )
    payloads = {
        0: make_event(montant="NaN"),
        1: make_event(),
        2: None,
        3: make_event(),
        5: make_event(),
    }
    messages = [
        make_message(offset, payload) for offset, payload in payloads.items()
    ] + [make_message(0, SALE, 1)]
    audit_df = audit_integrity(
        create_df(spark, messages * 2, MESSAGE),
        create_df(spark, bronze_rows * 2, BRONZE),
    )
    assert collect_sorted_rows(audit_df) == [
        (0, 0, "intact", None),
        (0, 1, "altered", "montant,pays,kafka_timestamp"),
        (0, 2, "skipped", None),
        (0, 3, "intact", None),
        (0, 5, "pending", None),
        (1, 0, "pending", None),
    ]
