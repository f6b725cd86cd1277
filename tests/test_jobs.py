"""Test the lakehouse batch jobs: idempotency, failure recovery, verification and output tables."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.support import (
    Stop,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    stopping,
)
from tillhouse.operators.log_audit import offset_gaps
from tillhouse.operators.messages import published_orders
from tillhouse.plans.bronze import ingest_bronze, quarantine_messages
from tillhouse.plans.publish import publish_orders
from tillhouse.plans.refresh import refresh, run_cycle, verify_lakehouse
from tillhouse.plans.silver import build_silver_layer, split_by_known_customer
from tillhouse.plans.verification import VerificationError, require_ok, verify_tables
from tillhouse.queries import jobs, products, streams
from tillhouse.schemas import RECORD_ID
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.message_log import FolderLog
from tillhouse.sources.tables import Table


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    """Build the silver layer and return the lakehouse and the job result."""
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("built")))
    return lake, build_silver_layer(Inputs(spark, odd_dir).bronze, lake)


def test_publishing_resumes_without_duplicates_or_offset_gaps(spark, inputs, tmp_path):
    orders = inputs.orders.read()
    lookups = (inputs.customers.read(), inputs.products.read())
    log = FolderLog(spark, str(tmp_path / "log"))
    initial_count = publish_orders(orders.filter(col("vente_id") < 3), *lookups, log)
    remaining_count = publish_orders(orders, *lookups, log)
    assert publish_orders(orders, *lookups, log) == 0

    expected = collect_sorted_rows(
        run_sql(streams.STREAM_ENRICH_ORDERS_SQL, inputs.folder), "commande_id"
    )
    assert initial_count > 0 and initial_count + remaining_count == len(expected)
    assert collect_sorted_rows(published_orders(log.read())) == expected
    assert log.read().select(*RECORD_ID).distinct().count() == len(expected)
    assert offset_gaps(log.read()).isEmpty()


def test_cycle_aborts_if_published_messages_are_lost(spark, inputs, lake, monkeypatch):
    original_publish = FolderLog.publish

    def publish_with_message_loss(log, messages, used):
        return original_publish(log, messages.limit(0), used) + 5

    monkeypatch.setattr(FolderLog, "publish", publish_with_message_loss)
    tables = inputs.orders.read(), inputs.customers.read(), inputs.products.read()
    with pytest.raises(VerificationError, match="0 of 5"):
        run_cycle(*tables, FolderLog(spark, lake.path("log")), lake)
    assert not lake.bronze.exists()


def test_bronze_is_overwritten_verified_and_sampled(inputs, lake, caplog):
    ingest_bronze(inputs.log, lake.bronze)
    caplog.clear()
    with caplog.at_level(logging.INFO, "tillhouse"):
        result = ingest_bronze(inputs.log, lake.bronze)
    assert (result.check.status, result.check.row_count) == (
        "ok",
        inputs.log.read().count(),
    )
    assert len(result.sample) == caplog.text.count("sample record") == 5
    assert lake.bronze.read().select("date_ingestion").distinct().count() == 1


def test_quarantine_is_idempotent(inputs, lake):
    initial_count = quarantine_messages(
        inputs.log.read().filter("`partition` = 0"), lake.quarantine
    )
    remaining_count = quarantine_messages(inputs.log.read(), lake.quarantine)
    assert quarantine_messages(inputs.log.read(), lake.quarantine) == 0
    assert (
        0
        < initial_count
        < initial_count + remaining_count
        == len(set(collect_sorted_rows(lake.quarantine.read(), *RECORD_ID)))
    )


def test_product_summary_is_written_in_descending_revenue_order(built):
    summary = (
        built[0]
        .product_summary.read()
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )
    revenues = [row.revenue_total for row in summary.collect()]
    assert revenues == sorted(revenues, reverse=True)


def test_refresh_from_empty_log_empties_all_five_tables(spark, inputs, empty_dir, lake):
    tables = [lake.bronze, *lake.silver_tables]
    refresh(inputs.log, lake)
    schemas = [table.read().dtypes for table in tables]
    result = refresh(Inputs(spark, empty_dir).log, lake, reports=True)
    assert [check.row_count for check in result.checks] == [0] * 5
    assert [spark.read.parquet(table.path).dtypes for table in tables] == schemas


def test_cycle_recovers_from_failure_at_each_stage(spark, inputs, dated_lake):
    log = FolderLog(spark, dated_lake.path("log"))
    log.table.overwrite(inputs.log.read())
    tables = inputs.orders.read(), inputs.customers.read(), inputs.products.read()
    for table_name in ("ventes_stream", "ventes_clean", "top_produits"):
        with stopping("overwrite", table_name), pytest.raises(Stop):
            run_cycle(*tables, log, dated_lake)
    run_cycle(*tables, log, dated_lake)

    summary = dated_lake.monthly_summary.read().drop("processed_at")
    assert_matches_sql(summary, jobs.SCHEDULED_CYCLE_JOB_SQL, inputs.folder)
    published = log.read().filter(isnotnull("headers"))
    assert published.join(inputs.log.read(), RECORD_ID).isEmpty()


def test_silver_does_not_run_on_bronze_row_count_mismatch(inputs, lake, monkeypatch):
    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table, "overwrite", lambda table, df: original_overwrite(table, df.limit(1)) + 1
    )
    with pytest.raises(VerificationError, match="ventes_stream: mismatch"):
        refresh(inputs.log, lake)
    assert not lake.clean.exists()


def test_interrupted_overwrite_is_not_treated_as_empty_table(lake):
    Path(lake.bronze.path, "_temporary").mkdir(parents=True)
    with pytest.raises(VerificationError, match="ventes_stream: missing"):
        build_silver_layer(lake.bronze, lake)
    assert not lake.clean.exists()


def test_verification_fails_for_tables_from_different_runs(inputs, lake):
    refresh(inputs.log, lake)
    lake.clean.overwrite(inputs.silver())
    with pytest.raises(VerificationError, match="disagree"):
        verify_lakehouse(lake)


def test_verification_continues_after_corrupt_table(spark, built, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_bytes(b"not Parquet at all")
    lake, result = built
    checks = verify_tables(
        spark,
        [
            (replace(lake.clean, path=str(tmp_path)), None),
            (lake.bronze, None),
            (lake.hourly_summary, 999),
            (lake.clean, result.rows_kept),
        ],
    )
    assert [check.status for check in checks] == [
        "missing",
        "missing",
        "mismatch",
        "ok",
    ]
    with pytest.raises(VerificationError):
        require_ok(checks)


def test_splits_matched_and_unmatched_sales_preserving_all_columns(inputs, lake):
    matched_df, unmatched_df = split_by_known_customer(
        inputs.sales(), inputs.customers.read(), lake
    )
    assert set(collect_sorted_rows(matched_df, "status")) == {("known",)}
    assert set(collect_sorted_rows(unmatched_df, "status")) == {
        ("missing",),
        ("unknown",),
    }
    assert collect_sorted_rows(
        matched_df.union(unmatched_df).drop("status")
    ) == collect_sorted_rows(inputs.sales())
