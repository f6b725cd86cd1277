"""Test that streaming results do not depend on batch order or on where a job is interrupted."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    timestamp_after,
    make_event,
    create_df,
    make_message,
    collect_sorted_rows,
    stopping,
)
from tillhouse.operators.offsets import OFFSET_BLOCK_BITS
from tillhouse.plans.silver import build_silver_layer
from tillhouse.queries import streams
from tillhouse.schemas import MESSAGE
from tillhouse.sources.message_log import FolderLog
from tillhouse.sources.tables import LayoutConflict
from tillhouse.streaming import ingest, sessions, totals, watermark
from tillhouse.streaming.sinks import Schedule


class StreamHarness:
    """Appends messages to a test log and runs streaming jobs until they have consumed it."""

    def __init__(self, lake):
        self.lake = lake
        self.log = FolderLog(lake.spark, lake.path("log"))

    def deliver(self, *messages):
        self.log.table.append(create_df(self.lake.spark, messages, MESSAGE).coalesce(1))

    def run(self, job, table):
        job(
            self.log.stream(), table, Schedule(self.lake.checkpoint(table.name))
        ).awaitTermination()
        return table.read()


@pytest.fixture
def feed(dated_lake):
    return StreamHarness(dated_lake)


MERGING_JOBS = {
    "unique records": (
        ingest.stream_unique_records,
        ingest.unique_records_table,
        lambda df: df.drop("offset_block"),
        streams.STREAM_DEDUPLICATE_SQL,
    ),
    "hourly totals": (
        totals.stream_hourly_totals,
        totals.hourly_totals_table,
        lambda df: df.drop("month"),
        streams.STREAM_HOURLY_TOTALS_SQL,
    ),
    "product totals": (
        totals.stream_product_totals,
        totals.product_totals_table,
        lambda df: df.select(df.columns[:5]),
        streams.STREAM_SUMMARY_UPSERT_SQL,
    ),
    "window totals": (
        totals.stream_window_totals,
        totals.window_totals_table,
        totals.trending_products,
        streams.STREAM_TRENDING_PRODUCTS_SQL,
    ),
    "sessions": (
        sessions.stream_sessions,
        sessions.daily_sessions_table,
        sessions.current_sessions,
        streams.STREAM_CUSTOMER_SESSIONS_SQL,
    ),
}


@pytest.mark.parametrize("name", MERGING_JOBS)
def test_out_of_order_and_replayed_batches_do_not_change_result(feed, odd_dir, name):
    job, get_table, get_result, expected_sql = MERGING_JOBS[name]
    table = get_table(feed.lake)
    messages = make_edge_case_tables()["ventes_messages"]
    random.Random(10).shuffle(messages)

    feed.deliver(*messages[:100])
    feed.run(job, table)
    feed.deliver(*messages[100:180])
    write_method = "append" if name == "unique records" else "overwrite_partitions"
    expect_failure = pytest.raises(StreamingQueryException, match="Stop")
    with stopping(write_method, table.name, after=True), expect_failure:
        feed.run(job, table)
    feed.deliver(*messages[180:])
    assert_matches_sql(get_result(feed.run(job, table)), expected_sql, odd_dir)


def test_bronze_and_silver_ingest_incrementally_and_restart_idempotently(feed):
    bronze, clean = feed.lake.bronze, feed.lake.clean

    def run_and_count():
        feed.run(ingest.stream_bronze, bronze)
        schedule = Schedule(feed.lake.checkpoint("silver"))
        ingest.stream_silver(bronze.stream(), clean, schedule).awaitTermination()
        return bronze.read().count(), clean.read().count()

    feed.deliver(make_message(0, make_event()), make_message(1, None))
    assert run_and_count() == (2, 1)
    feed.deliver(
        make_message(0, make_event()),
        make_message(2, make_event(timestamp=timestamp_after(days=-400))),
    )
    assert run_and_count() == run_and_count() == (4, 3)
    for batch_write in (bronze.append, bronze.overwrite):
        with pytest.raises(LayoutConflict):
            batch_write(bronze.read())


def test_rejects_new_checkpoint_for_existing_table(feed):
    table = totals.product_totals_table(feed.lake)
    feed.deliver(make_message(0, make_event()))
    feed.run(totals.stream_product_totals, table)
    with pytest.raises(LayoutConflict):
        totals.stream_product_totals(
            feed.log.stream(), table, Schedule(feed.lake.path("new"))
        )


def test_deduplicates_across_offset_blocks(feed):
    table = ingest.unique_records_table(feed.lake)
    block_size = 2**OFFSET_BLOCK_BITS
    for offsets in (
        [block_size - 1, block_size],
        [5 * block_size],
        [block_size - 1, block_size, block_size + 1],
        [5 * block_size],
    ):
        feed.deliver(*[make_message(offset, make_event()) for offset in offsets])
        result_df = feed.run(ingest.stream_unique_records, table)
    assert sorted(collect_sorted_rows(result_df, "offset")) == list(
        zip([block_size - 1, block_size, block_size + 1, 5 * block_size])
    )


def test_sale_is_late_only_beyond_allowed_lateness(feed):
    feed.deliver(
        make_message(0, make_event(), hours=2),
        make_message(1, make_event(), hours=2, microseconds=1),
    )
    result_df = feed.run(
        totals.stream_hourly_totals, totals.hourly_totals_table(feed.lake)
    )
    assert collect_sorted_rows(
        result_df, "ventes_count", "revenue_total", "late_count"
    ) == [(1, 10.0, 1)]


def test_late_sale_merges_two_existing_sessions(feed):
    def ingest_and_get_sizes(*minutes):
        feed.deliver(
            *[
                make_message(n, make_event(timestamp=timestamp_after(minutes=n)))
                for n in minutes
            ]
        )
        changes_df = feed.run(
            sessions.stream_sessions, sessions.daily_sessions_table(feed.lake)
        )
        return collect_sorted_rows(sessions.current_sessions(changes_df), "sales_count")

    assert ingest_and_get_sizes(0, 60, 70, 5000) == [(1,), (1,), (2,)]
    assert ingest_and_get_sizes() == [(1,), (1,), (2,)]
    assert ingest_and_get_sizes(30, 65) == [(1,), (5,)]
    month_end = (26 * 24 - 10) * 60
    assert ingest_and_get_sizes(month_end - 10, month_end + 50) == [
        (1,),
        (1,),
        (1,),
        (5,),
    ]
    assert ingest_and_get_sizes(month_end + 20) == [(1,), (3,), (5,)]


def test_alert_is_raised_once_and_retracted_when_hourly_revenue_recovers(feed):
    table = totals.alerts_table(feed.lake)
    history = [
        make_message(day, make_event(montant=100.0 + day % 2), days=day)
        for day in range(14)
    ]
    feed.deliver(*history, make_message(14, make_event(montant=1.0), days=14))
    for _ in range(2):
        alerts = collect_sorted_rows(feed.run(totals.stream_alerts, table))
        assert alerts == [(datetime(2025, 1, 20, 10), 1.0, 100.5, "drop")]
    feed.deliver(make_message(15, make_event(montant=99.0), days=14, minutes=30))
    assert feed.run(totals.stream_alerts, table).isEmpty()


def test_closed_window_is_emitted_once_and_late_sales_are_counted_as_dropped(feed):
    table = watermark.closed_hours_table(feed.lake)

    def ingest_and_report(*hours, arrival_hour=12):
        # Add a sale dated a year ahead to simulate clock skew.
        sales = [
            make_event(timestamp=timestamp_after(hours=hour))
            for hour in [*hours, 365 * 24]
        ]
        feed.deliver(
            *[make_message(n, sale, hours=arrival_hour) for n, sale in enumerate(sales)]
        )
        emitted = collect_sorted_rows(feed.run(watermark.stream_closed_hours, table))
        rows = collect_sorted_rows(watermark.with_dropped_counts(table))
        assert emitted == [row[:3] for row in rows if row[1]]
        return [(hour.hour, *metrics) for hour, *metrics in sorted(rows)]

    assert ingest_and_report(0, 0.5, 2, 8, 19) == [(10, 2, 20.0, 0)]
    assert ingest_and_report(-1, 0, 0, 2, 12) == [
        (9, 0, 0.0, 1),
        (10, 2, 20.0, 2),
        (12, 2, 20.0, 0),
    ]
    # The sale that arrived seven hours early is counted in its event-time window.
    assert ingest_and_report(26, arrival_hour=26)[-1] == (5, 1, 10.0, 0)


def test_stateful_deduplication_drops_duplicates_across_batches(feed):
    table = ingest.recent_records_table(feed.lake)
    feed.deliver(
        make_message(0, make_event()), make_message(1, make_event(), minutes=20)
    )
    feed.run(ingest.stream_without_redeliveries, table)
    feed.deliver(
        make_message(0, make_event()),
        make_message(2, make_event(timestamp=timestamp_after(days=-30)), minutes=10),
    )
    result_df = feed.run(ingest.stream_without_redeliveries, table)
    assert collect_sorted_rows(result_df, "offset") == [(0,), (1,), (2,)]


def test_stateful_deduplication_keeps_records_from_partition_lagging_by_months(feed):
    table = ingest.recent_records_table(feed.lake)
    for partition, days in enumerate([90, 89, 0]):
        feed.deliver(
            *[
                make_message(offset, make_event(), partition, days=days)
                for offset in (0, 1, 1)
            ]
        )
        result_df = feed.run(ingest.stream_without_redeliveries, table)
    assert collect_sorted_rows(result_df, "partition", "offset") == [
        (p, n) for p in range(3) for n in range(2)
    ]


def test_batch_job_does_not_overwrite_streaming_table(feed, inputs):
    feed.deliver(make_message(0, make_event()))
    totals_df = feed.run(
        totals.stream_product_totals, totals.product_totals_table(feed.lake)
    )
    with pytest.raises(LayoutConflict, match="kept by a stream"):
        build_silver_layer(inputs.bronze, feed.lake)
    assert (
        collect_sorted_rows(totals_df, "ventes_count") == [(1,)]
        and not feed.lake.clean.exists()
    )


@pytest.mark.parametrize(
    "name, instant, count, first, last",
    [
        (
            "hourly totals",
            "heure",
            "ventes_count + late_count",
            "0000-12-31 23",
            "+10000-01-01 00",
        ),
        (
            "window totals",
            "window_start",
            "sales_count",
            "0000-12-31 00",
            "+10000-01-01 00",
        ),
        (
            "sessions",
            "session_start",
            "sales_count",
            "0000-12-31 23",
            "+10000-01-01 00",
        ),
    ],
)
def test_includes_min_and_max_parseable_timestamps(
    feed, name, instant, count, first, last
):
    job, get_table, get_result, _ = MERGING_JOBS[name]
    timestamps = ["0001-01-01T00:00:00", "9999-12-31T23:00:00"]
    timestamps += [f"{timestamps[0]}+01:00", f"{timestamps[1]}-01:00"]
    for _ in range(2):
        feed.deliver(
            *[
                make_message(n, make_event(timestamp=ts))
                for n, ts in enumerate(timestamps)
            ]
        )
        result_df = get_result(feed.run(job, get_table(feed.lake)))
    rows = result_df.orderBy(instant).selectExpr(f"string({instant})", count).collect()
    assert (rows[0], rows[-1]) == ((f"{first}:00:00", 2), (f"{last}:00:00", 2))
    assert sum(row[1] for row in rows) == (32 if name == "window totals" else 8)
