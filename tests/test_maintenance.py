"""Tests for appends, schema evolution, compaction, retention, backfills, merges and recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    Stop,
    assert_matches_sql,
    timestamp_after,
    make_bronze_rows,
    create_df,
    make_message,
    collect_sorted_rows,
    stopping,
)
from tillhouse.operators.cleaning import build_silver, with_event_date
from tillhouse.plans.bronze import append_bronze, evolve_bronze_schema
from tillhouse.plans.incremental import IncrementalSummary
from tillhouse.plans.maintenance import (
    archive_bronze,
    backfill_silver,
    compact_table,
    retention_date,
)
from tillhouse.plans.verification import VerificationError
from tillhouse.queries.maintenance import SUMMARY_INCREMENTAL_MERGE_SQL
from tillhouse.schemas import BRONZE, DOUBLE, INT, MESSAGE, RECORD_ID, STRING, schema_of
from tillhouse.session import temporary_setting
from tillhouse.sources.tables import LayoutConflict, SchemaConflict, Table

CUTOFF = date(2025, 1, 1)


def list_data_files(table):
    return set(Path(table.path).rglob("part-*.parquet"))


def test_append_completes_partial_load_and_preserves_existing_files(inputs, dated_lake):
    bronze = dated_lake.bronze
    messages_df = inputs.log.read()
    initial_count = bronze.overwrite(inputs.bronze.read())
    existing_files = list_data_files(bronze)
    new_ids = set(collect_sorted_rows(messages_df, *RECORD_ID)) - set(
        collect_sorted_rows(bronze.read(), *RECORD_ID)
    )

    appended_counts = [
        append_bronze(batch_df, bronze)
        for batch_df in (messages_df.filter("`offset` < 120"), messages_df)
    ]
    assert append_bronze(messages_df, bronze) == 0
    assert min(appended_counts) > 0 and sum(appended_counts) == len(new_ids)
    assert bronze.read().count() == initial_count + len(new_ids)
    assert existing_files < list_data_files(bronze)


def test_append_does_not_commit_task_output_from_killed_write(inputs, lake):
    messages_df = inputs.log.read()
    # Hadoop stages a completed task's files at this path until the whole job commits.
    uncommitted_table = replace(
        lake.bronze, path=f"{lake.bronze.path}/_temporary/0/task_1_0001_m_000000"
    )
    record_count = append_bronze(messages_df, uncommitted_table)
    assert (
        append_bronze(messages_df, lake.bronze)
        == record_count
        == lake.bronze.read().count()
    )


def test_append_rejects_mismatched_partition_layout(inputs, lake, dated_lake):
    for existing_table, conflicting_table in [
        (lake.bronze, dated_lake.bronze),
        (dated_lake.bronze, lake.bronze),
    ]:
        existing_table.overwrite(inputs.bronze.read())
        with pytest.raises(LayoutConflict):
            conflicting_table.append(inputs.bronze.read())


def test_overwrite_rejects_non_table_directory(spark, inputs, tmp_path):
    (tmp_path / "notes.txt").write_text("made up for the test")
    with pytest.raises(LayoutConflict):
        Table(spark, str(tmp_path)).overwrite(inputs.bronze.read())
    assert (tmp_path / "notes.txt").exists()


def test_added_numeric_column_accepts_only_json_numbers(spark, lake):
    discounts = [0, 0.1, "NaN", "Infinity", "0.1", None]
    messages = [
        make_message(offset, {"remise": value})
        for offset, value in enumerate(discounts)
    ]
    messages += [
        make_message(6, b'{"remise":0.1,"remise":"aucune"}'),
        make_message(7, b'{"remise":1e999}'),
    ]
    evolved_table = evolve_bronze_schema(lake.bronze, schema_of(remise=DOUBLE))
    append_bronze(create_df(spark, messages, MESSAGE), evolved_table)
    assert collect_sorted_rows(evolved_table.read(), "offset", "remise") == list(
        enumerate([0.0, 0.1] + [None] * 6)
    )

    append_bronze(
        create_df(spark, [make_message(8, {"remise": 0.5})], MESSAGE), lake.bronze
    )
    assert collect_sorted_rows(evolved_table.read(), "offset", "remise")[-1] == (8, 0.5)


def test_schema_evolution_adds_columns_and_rejects_type_changes(inputs, lake):
    lake.bronze.overwrite(inputs.bronze.read())
    existing_files = list_data_files(lake.bronze)
    evolved_table = evolve_bronze_schema(
        lake.bronze, schema_of(canal=STRING, remise=DOUBLE)
    )
    append_bronze(inputs.log.read(), evolved_table)
    assert evolved_table.read().columns == [*BRONZE.names, "canal", "remise"]
    assert collect_sorted_rows(
        evolved_table.read().dropna(subset="canal"), "canal", "remise"
    ) == [("web", 0.25)]
    assert existing_files < list_data_files(evolved_table)

    for conflicting_schema in (schema_of(montant=STRING), schema_of(remise=INT)):
        with pytest.raises(SchemaConflict):
            evolve_bronze_schema(lake.bronze, conflicting_schema)
    with pytest.raises(SchemaConflict):
        lake.bronze.append(inputs.bronze.read().withColumn("quantite", lit(1.5)))


def test_compaction_splits_large_partition_of_identical_rows(spark, dated_lake):
    rows = make_bronze_rows([{}, {"jour": None}, {"jour": CUTOFF}])
    source = dated_lake.bronze
    for _ in range(3):
        source.append(create_df(spark, rows[:1] * 400 + rows[1:], BRONZE))
    target = replace(source, path=dated_lake.path("compacted"))

    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        report_df = compact_table(source, target.path, rows_per_file=300)
    file_counts = dict(collect_sorted_rows(report_df, "jour", "files_after"))
    assert (file_counts[None], file_counts[CUTOFF]) == (1, 1) and 2 <= file_counts[
        rows[0]["jour"]
    ] <= 4
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(source.read())
    with pytest.raises(ValueError, match="outside"):
        compact_table(source, f"{source.path}/../../bronze")


def test_archiving_moves_rows_exactly_once_across_retries(inputs, dated_lake):
    bronze = dated_lake.bronze
    archive = dated_lake.table("archive", BRONZE, "jour")
    bronze.overwrite(inputs.bronze.read())
    recent_files = {
        path for path in list_data_files(bronze) if "jour=2025-03" in path.parent.name
    }
    # Simulate an interrupted run that archived a single copy of some expired rows.
    archive.append(bronze.read().filter(col("jour") < date(2024, 4, 1)).distinct())
    failure_points = [
        ("append", "archive", True),
        ("overwrite", "jour=2024-03-31", False),
    ]
    failure_points += [
        ("overwrite_partitions", "ventes_stream", after) for after in (False, True)
    ]
    for failure_point in failure_points:
        with stopping(*failure_point), pytest.raises(Stop):
            archive_bronze(bronze, archive.path, CUTOFF)

    for cutoff in (CUTOFF, date(2025, 3, 1)):
        archive_bronze(bronze, archive.path, cutoff)
        is_expired = retention_date() < cutoff
        assert collect_sorted_rows(archive.read()) == collect_sorted_rows(
            inputs.bronze.read().filter(is_expired)
        )
        assert collect_sorted_rows(bronze.read()) == collect_sorted_rows(
            inputs.bronze.read().filter(~is_expired)
        )
    assert recent_files and recent_files < list_data_files(bronze)


def test_failed_archive_verification_preserves_bronze_rows(
    inputs, dated_lake, monkeypatch
):
    initial_count = dated_lake.bronze.overwrite(inputs.bronze.read())
    original_append = Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df: original_append(table, df.fillna("?", ["pays"])),
    )
    with pytest.raises(VerificationError):
        archive_bronze(dated_lake.bronze, dated_lake.path("archive"), CUTOFF)
    assert dated_lake.bronze.read().count() == initial_count


def test_backfill_overwrites_only_requested_dates_and_clears_stale_partitions(
    spark, dated_lake
):
    def create_sales_df(*days):
        overrides = [
            {"timestamp": timestamp_after(days=day - 6), "jour": date(2025, 1, day)}
            for day in days
        ]
        return create_df(
            spark,
            make_bronze_rows(overrides + [{"timestamp": None, "jour": None}]),
            BRONZE,
        )

    silver = dated_lake.clean
    dated_lake.bronze.overwrite(create_sales_df(6, 7, 7, 9, 10))
    silver.overwrite(with_event_date(build_silver(create_sales_df(6, 6, 7, 8))))
    out_of_range_files = {
        path
        for path in list_data_files(silver)
        if path.parent.name[-2:] not in ("07", "08")
    }

    for _ in range(2):
        assert (
            backfill_silver(
                dated_lake.bronze, silver, date(2025, 1, 7), date(2025, 1, 9)
            )
            == 3
        )
        assert dict(collect_sorted_rows(silver.read().groupBy("jour").count())) == {
            None: 1,
            6: 2,
            7: 2,
            9: 1,
        }
    assert out_of_range_files < list_data_files(silver)


@pytest.mark.parametrize(
    "write, table_name, after",
    [
        ("overwrite", "new_sales", True),
        ("append", "buyers", True),
        ("overwrite", "staging", False),
        ("overwrite_partitions", "ventes_aggreges", False),
        ("overwrite_partitions", "ventes_aggreges", True),
    ],
)
def test_interrupted_merges_match_full_rebuild(inputs, lake, write, table_name, after):
    incremental = IncrementalSummary(lake)
    messages_df = inputs.log.read()
    incremental.create(inputs.bronze.read())
    with stopping(write, table_name, after), pytest.raises(Stop):
        incremental.merge(messages_df.filter("`offset` < 120"))
        incremental.merge(messages_df.filter("`offset` < 140"))
    assert incremental.merge(messages_df) > 0
    assert incremental.merge(messages_df) == 0
    assert_matches_sql(
        incremental.summary.read(), SUMMARY_INCREMENTAL_MERGE_SQL, inputs.folder
    )
