"""Incremental lake updates match a full rebuild, regardless of where an update is interrupted."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stop,
    timestamp_after,
    make_bronze_rows,
    make_event,
    create_df,
    make_message,
    collect_sorted_rows,
    stopping,
)
from tillhouse.operators import summaries
from tillhouse.operators.cleaning import build_silver
from tillhouse.operators.messages import parse_messages
from tillhouse.plans.dashboard import export_feeds
from tillhouse.plans.history import CustomerHistory
from tillhouse.plans.incremental import KnownBuyers
from tillhouse.plans.merge import COMPACTION_INTERVAL
from tillhouse.plans.refresh import refresh
from tillhouse.plans.silver import build_silver_layer
from tillhouse.plans.update import update_lake
from tillhouse.schemas import BRONZE, MESSAGE, PARSED_MESSAGE, RECORD_ID, SILVER
from tillhouse.session import temporary_setting
from tillhouse.sources.message_log import FolderLog
from tillhouse.sources.tables import LayoutConflict
from tillhouse.streaming.ingest import stream_lake
from tillhouse.streaming.sinks import Schedule


def deliver(lake, messages):
    log = FolderLog(lake.spark, lake.path("log"))
    log.table.append(create_df(lake.spark, messages, MESSAGE).coalesce(1))
    return log


def assert_silver_matches_bronze(lake):
    sales_df = build_silver(lake.bronze.read())
    columns = SILVER.names[:-1]
    assert collect_sorted_rows(lake.clean.read(), *columns) == collect_sorted_rows(
        sales_df, *columns
    )
    stored_summaries = [
        collect_sorted_rows(table.read().drop("processed_at"))
        for table in lake.silver_tables[1:]
    ]
    summary_builders = (
        summaries.monthly_summary,
        summaries.product_summary,
        summaries.hour_of_day_summary,
    )
    assert stored_summaries == [
        collect_sorted_rows(build_summary(sales_df))
        for build_summary in summary_builders
    ]
    assert export_feeds(lake, lake.path("feeds")) == {}


def test_interrupted_updates_match_full_rebuild(inputs, lake):
    lake.bronze.overwrite(inputs.bronze.read())
    messages = make_edge_case_tables()["ventes_messages"]
    update_lake(deliver(lake, messages[:60]), lake)
    existing_files = {*lake.bronze.read().inputFiles(), *lake.clean.read().inputFiles()}

    log = deliver(lake, messages[60:150])
    for failure_point in [
        ("append", "ventes_clean", False),
        ("overwrite", "ventes_aggreges", True),
    ]:
        with stopping(*failure_point), pytest.raises(Stop):
            update_lake(log, lake)
    assert update_lake(deliver(lake, messages[150:]), lake) > 0
    assert update_lake(log, lake) == 0

    existing_ids = collect_sorted_rows(inputs.bronze.read(), *RECORD_ID)
    new_ids = set(collect_sorted_rows(log.read(), *RECORD_ID)) - set(existing_ids)
    assert sorted(collect_sorted_rows(lake.bronze.read(), *RECORD_ID)) == sorted(
        [*existing_ids, *new_ids]
    )
    assert existing_files < {
        *lake.bronze.read().inputFiles(),
        *lake.clean.read().inputFiles(),
    }
    assert_silver_matches_bronze(lake)


def test_refresh_between_updates_resets_known_buyers(lake):
    update_lake(deliver(lake, [make_message(0, make_event(client_id=1))]), lake)
    refresh(deliver(lake, [make_message(1, make_event(client_id=2))]), lake)
    assert (
        update_lake(
            deliver(lake, [make_message(2, make_event(client_id=2, quantite=2))]), lake
        )
        == 1
    )
    assert collect_sorted_rows(
        lake.monthly_summary.read(), "nombre_ventes", "clients_uniques"
    ) == [(3, 2)]
    assert collect_sorted_rows(lake.product_summary.read(), "quantite_moyenne") == [
        (1.33,)
    ]


def test_stream_recovers_all_tables_after_failure_between_writes(inputs, dated_lake):
    def publish_and_ingest(messages):
        schedule = Schedule(dated_lake.checkpoint("lake"))
        stream_lake(
            deliver(dated_lake, messages).stream(), dated_lake, schedule
        ).awaitTermination()

    messages = make_edge_case_tables()["ventes_messages"]
    publish_and_ingest(messages[:100])
    with stopping("append", "ventes_clean"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        publish_and_ingest(messages[90:180])
    publish_and_ingest(messages[180:])

    expected_df = parse_messages(
        create_df(dated_lake.spark, messages + messages[90:100], MESSAGE)
    )
    assert collect_sorted_rows(
        dated_lake.bronze.read(), *PARSED_MESSAGE.names
    ) == collect_sorted_rows(expected_df)
    assert_silver_matches_bronze(dated_lake)
    for batch_job in (update_lake, refresh):
        with pytest.raises(LayoutConflict):
            batch_job(inputs.log, dated_lake)


def test_compaction_bounds_known_buyers_file_count(spark, tmp_path):
    buyers = KnownBuyers(spark, str(tmp_path))
    for batch_id in range(2 * COMPACTION_INTERVAL):
        bronze_df = create_df(
            spark, make_bronze_rows([{"client_id": batch_id}, {"client_id": 0}]), BRONZE
        )
        assert collect_sorted_rows(
            buyers.absorb(build_silver(bronze_df), batch_id), "clients_uniques"
        ) == [(1,)]
        assert len(buyers.table.read().inputFiles()) <= COMPACTION_INTERVAL
    assert collect_sorted_rows(buyers.table.read(), "client_id") == list(
        zip(range(2 * COMPACTION_INTERVAL))
    )


def test_history_splits_version_on_late_sale_and_forward_fills_nulls(spark, lake):
    def make_sale(day_offset, country, segment="Foyer"):
        return {
            "timestamp": timestamp_after(days=day_offset),
            "pays": country,
            "segment": segment,
        }

    def day(day_offset):
        return datetime(2025, 1, 6 + day_offset, 10)

    existing_rows = make_bronze_rows(
        [
            make_sale(0, None),
            make_sale(1, "A"),
            make_sale(3, None, None),
            make_sale(4, "A"),
        ]
    )
    existing_rows += make_bronze_rows([{"client_id": 11, "partition": 1}])
    incoming_messages = [
        make_message(0, make_event(**make_sale(0, None))),
        make_message(9, make_event(**make_sale(2, "B", None))),
    ]
    history = CustomerHistory(lake, buckets=1)
    messages_df = create_df(spark, incoming_messages * 2, MESSAGE)
    # Disable AQE partition coalescing so that each sale lands in its own partition.
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        history.create(create_df(spark, existing_rows * 2, BRONZE))
        with stopping("append", "sightings", after=True), pytest.raises(Stop):
            history.merge(messages_df)
        assert history.merge(messages_df) == 0
    assert collect_sorted_rows(history.versions.read().drop("bucket")) == [
        (10, 1, None, "Foyer", day(0), day(1), 1),
        (10, 2, "A", "Foyer", day(1), day(2), 1),
        (10, 3, "B", "Foyer", day(2), day(4), 2),
        (10, 4, "A", "Foyer", day(4), None, 1),
        (11, 1, "Nordie", "Foyer", day(0), None, 1),
    ]
