"""End-to-end tests that run the CLI commands in the order an operator would use them."""

import pytest
from tillhouse.cli import main
from tillhouse.queries.catalog import named_queries
from tillhouse.sources.inputs import Inputs
from tillhouse.streaming.ingest import priced_orders_table


def run(command, *flags, **options):
    assert (
        main([command, *flags, *[f"--{key}={value}" for key, value in options.items()]])
        == 0
    )


def test_lists_queries_with_descriptions(capsys):
    run("queries")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(named_queries())


def test_builds_serves_and_maintains_lakehouse(inputs, dated_lake, tmp_path):
    lake_args = ["--by-date", f"--lake={dated_lake.root}"]
    new_log = tmp_path / "log"
    old_log = inputs.log.path
    run("cycle", *lake_args, data=inputs.folder, log=new_log)
    run("verify", *lake_args)
    run("reconcile", *lake_args)
    run("gold", *lake_args)
    run("dashboard", *lake_args, output=tmp_path / "feeds")
    run("append", *lake_args, log=old_log, fields="canal string")
    with pytest.raises(SystemExit, match="disagree"):
        run("reconcile", *lake_args)
    run("quarantine", *lake_args, log=old_log)
    run("backfill", *lake_args, first="2024-01-01", last="2025-06-30")
    run("merge-summary", *lake_args, log=old_log)
    run("stream", *lake_args, job="hourly-totals", log=new_log)
    run("compact", *lake_args, output=tmp_path / "compacted")

    def count_rows_and_non_null_channels(*paths):
        dfs = [inputs.spark.read.parquet(str(path), mergeSchema=True) for path in paths]
        return sum(df.count() for df in dfs), sum(
            df.dropna(subset="canal").count() for df in dfs
        )

    expected_counts = count_rows_and_non_null_channels(dated_lake.bronze.path)
    assert count_rows_and_non_null_channels(tmp_path / "compacted") == expected_counts
    run("archive", *lake_args, before="2025-01-01", archive=tmp_path / "old")
    assert (
        count_rows_and_non_null_channels(tmp_path / "old", dated_lake.bronze.path)
        == expected_counts
    )


def test_stages_run_individually(inputs, lake, tmp_path, capsys):
    run("publish", data=inputs.folder, log=tmp_path / "log")
    run("bronze", log=tmp_path / "log", lake=lake.root)
    run("strict-silver", lake=lake.root)
    run("silver", lake=lake.root)
    assert "null_pct" in capsys.readouterr().out
    assert not lake.clean.read().isEmpty() and not lake.strict_clean.read().isEmpty()


def test_streaming_commands_consume_bronze_and_orders(spark, inputs, lake, tmp_path):
    stream_inputs = Inputs(spark, str(tmp_path / "data"))
    for name in ("orders", "customers", "products"):
        getattr(stream_inputs, name).overwrite(getattr(inputs, name).read())
    lake.bronze.overwrite(inputs.bronze.read())
    run("stream-silver", lake=lake.root)
    run("stream-orders", data=stream_inputs.folder, lake=lake.root)
    assert lake.clean.read().count() == inputs.sales().count()
    assert not priced_orders_table(lake).read().isEmpty()
