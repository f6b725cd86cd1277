"""Command-line interface with one subcommand per job, for manual, scheduled or `spark-submit` runs.

A command exits with a non-zero status if its job fails or its output fails verification.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.cleaning import build_silver
from tillhouse.operators.log_audit import audit_integrity
from tillhouse.operators.summaries import reconcile, sales_cube
from tillhouse.plans.bronze import (
    append_bronze,
    ingest_bronze,
    quarantine_messages,
    evolve_bronze_schema,
)
from tillhouse.plans.dashboard import export_feeds
from tillhouse.plans.history import CustomerHistory
from tillhouse.plans.incremental import IncrementalSummary
from tillhouse.plans.maintenance import archive_bronze, backfill_silver, compact_table
from tillhouse.plans.publish import publish_orders
from tillhouse.plans.questions import REPORTS, answer
from tillhouse.plans.refresh import refresh, run_cycle, verify_lakehouse
from tillhouse.plans.reports import stored_reports
from tillhouse.plans.silver import build_silver_layer, build_strict_silver
from tillhouse.plans.update import update_lake
from tillhouse.plans.verification import require_ok, verify_tables
from tillhouse.queries.catalog import named_queries
from tillhouse.session import build_session
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.message_log import MessageLog, open_log
from tillhouse.streaming import ingest, sessions, totals, watermark
from tillhouse.streaming.sinks import Schedule

# Streaming jobs that consume the message log: name -> (start function, sink factory).
LOG_STREAMS = {
    "lake": (ingest.stream_lake, lambda lake: lake),
    "bronze": (ingest.stream_bronze, lambda lake: lake.bronze),
    "unique-records": (ingest.stream_unique_records, ingest.unique_records_table),
    "recent-records": (ingest.stream_without_redeliveries, ingest.recent_records_table),
    "hourly-totals": (totals.stream_hourly_totals, totals.hourly_totals_table),
    "product-totals": (totals.stream_product_totals, totals.product_totals_table),
    "window-totals": (totals.stream_window_totals, totals.window_totals_table),
    "alerts": (totals.stream_alerts, totals.alerts_table),
    "sessions": (sessions.stream_sessions, sessions.daily_sessions_table),
    "closed-hours": (watermark.stream_closed_hours, watermark.closed_hours_table),
}

OPTIONS = {
    "data": {"help": "folder of input tables, each stored as <name>.parquet"},
    "log": {"help": "kafka://host:port/topic, or a folder of Parquet messages"},
    "lake": {"help": "root folder of the bronze, silver and gold tables"},
    "output": {"help": "folder to write"},
    "name": {"help": "the query or report; see the commands `queries` and `reports`"},
    "job": {"help": "the table to keep current", "choices": list(LOG_STREAMS)},
    "every": {"help": "keep running, with a batch every so often, such as '2 minutes'"},
    "fields": {
        "help": "further JSON keys to store, such as 'canal string, remise double'"
    },
    "archive": {"help": "folder of the append-only archive"},
    "before": {"help": "first date that stays live", "type": date.fromisoformat},
    "first": {"help": "first event date", "type": date.fromisoformat},
    "last": {"help": "last event date", "type": date.fromisoformat},
    "month": {"help": "month number, of any year", "type": int},
    "country": {"help": "country, exactly as the sales spell it"},
    "bounds": {"help": "amounts at which bands begin", "type": float, "nargs": "+"},
}


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show()
    else:
        df.write.parquet(output)


def queries_command() -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def query_command(name: str, data: Inputs, output: str | None = None) -> None:
    """Run a named query and preview the result or write it to a new directory."""
    if name not in named_queries():
        raise SystemExit(f"no query is named {name}; the command `queries` lists them")
    _show_or_write(named_queries()[name](data.spark, data.folder), output)


def reports_command() -> None:
    """List the available lakehouse reports and their parameters."""
    for name, report in REPORTS.items():
        _lake, *parameters = inspect.signature(report).parameters.values()
        options = [
            f"--{p.name}" if p.default is p.empty else f"[--{p.name}]"
            for p in parameters
        ]
        print(f"{name:28}{' '.join(options)}".rstrip())


def report_command(
    name: str,
    lake: Lakehouse,
    month: int | None = None,
    country: str | None = None,
    first: date | None = None,
    last: date | None = None,
    bounds: Sequence[float] | None = None,
    output: str | None = None,
) -> None:
    """Run a lakehouse report and preview the result or write it to a new directory."""
    options = {
        "month": month,
        "country": country,
        "first": first,
        "last": last,
        "bounds": bounds,
    }
    try:
        result_df = answer(
            lake, name, **{k: v for k, v in options.items() if v is not None}
        )
    except ValueError as error:
        raise SystemExit(f"{error}; the command `reports` lists them") from None
    _show_or_write(result_df, output)


def publish_command(data: Inputs, log: MessageLog) -> None:
    """Price the orders and publish those not already in the log."""
    publish_orders(data.orders.read(), data.customers.read(), data.products.read(), log)


def bronze_command(log: MessageLog, lake: Lakehouse) -> None:
    """Overwrite bronze with a full load of the log."""
    ingest_bronze(log, lake.bronze)


def append_command(log: MessageLog, lake: Lakehouse, fields: str | None = None) -> None:
    """Append log records that are not already in bronze."""
    bronze = (
        evolve_bronze_schema(lake.bronze, StructType.fromDDL(fields))
        if fields
        else lake.bronze
    )
    append_bronze(log.read(), bronze)


def quarantine_command(log: MessageLog, lake: Lakehouse) -> None:
    """Quarantine raw messages that cannot be parsed into a valid sale."""
    quarantine_messages(log.read(), lake.quarantine)


def silver_command(lake: Lakehouse) -> None:
    """Overwrite the four silver tables from bronze, and show the quality and revenue reports."""
    build_silver_layer(lake.bronze, lake)
    for report in stored_reports(lake):
        print(report.path)
        report.read().show()


def strict_silver_command(lake: Lakehouse) -> None:
    """Overwrite the strictly cleaned table from bronze."""
    build_strict_silver(lake.bronze, lake.strict_clean)


def gold_command(lake: Lakehouse) -> None:
    """Overwrite the sales cube from the clean sales."""
    lake.cube.overwrite(sales_cube(lake.clean.read()))


def refresh_command(log: MessageLog, lake: Lakehouse) -> None:
    """Rebuild bronze and silver from the log, with reports, and verify them."""
    refresh(log, lake, reports=True).totals.show()


def cycle_command(data: Inputs, log: MessageLog, lake: Lakehouse) -> None:
    """Publish new orders, then rebuild and verify bronze and silver."""
    input_dfs = data.orders.read(), data.customers.read(), data.products.read()
    run_cycle(*input_dfs, log, lake, reports=True).totals.show()


def update_command(log: MessageLog, lake: Lakehouse, output: str | None = None) -> None:
    """Incrementally update all five tables from the log; export feeds if an output is given."""
    update_lake(log, lake)
    if output is not None:
        dashboard_command(lake, output)


def audit_command(log: MessageLog, lake: Lakehouse) -> None:
    """Audit bronze against the log; save altered or skipped records and fail if any exist."""
    report = lake.report("integrity")
    audit_df = audit_integrity(log.read(), lake.bronze.read())
    if violation_count := report.overwrite(
        audit_df.filter("status IN ('altered', 'skipped')")
    ):
        raise SystemExit(
            f"{violation_count} records are altered or skipped; see {report.path}"
        )


def history_command(log: MessageLog, lake: Lakehouse) -> None:
    """Merge new sales from the log into the customer history, creating it if needed."""
    history = CustomerHistory(lake)
    if not history.exists():
        history.create(lake.bronze.read())
    history.merge(log.read())


def verify_command(lake: Lakehouse) -> None:
    """Check that all five tables are readable and that the silver tables are consistent."""
    tables = [lake.bronze, *lake.silver_tables]
    require_ok(verify_tables(lake.spark, [(table, None) for table in tables]))
    verify_lakehouse(lake).show()


def reconcile_command(lake: Lakehouse) -> None:
    """Reconcile the monthly summary with bronze; save mismatched groups and fail if any exist."""
    report = lake.report("reconciliation")
    mismatches_df = reconcile(
        build_silver(lake.bronze.read()), lake.monthly_summary.read()
    )
    if mismatch_count := report.overwrite(mismatches_df):
        raise SystemExit(
            f"{mismatch_count} groups disagree with bronze; see {report.path}"
        )


def dashboard_command(lake: Lakehouse, output: str) -> None:
    """Export the dashboard feeds as JSON records."""
    failed_feeds = export_feeds(lake, output)
    if failed_feeds:
        raise SystemExit(f"feeds that failed: {', '.join(failed_feeds)}")


def merge_summary_command(log: MessageLog, lake: Lakehouse) -> None:
    """Merge new log records into the incremental monthly summary, creating it if needed."""
    summary = IncrementalSummary(lake)
    if not summary.exists():
        summary.create(lake.bronze.read())
    summary.merge(log.read())


def compact_command(lake: Lakehouse, output: str) -> None:
    """Write a compacted copy of a date-partitioned bronze table to a new location."""
    compact_table(replace(lake, by_date=True).bronze, output).show()


def archive_command(lake: Lakehouse, before: date, archive: str) -> None:
    """Move old rows from a date-partitioned bronze table to an archive."""
    archive_bronze(lake.bronze, archive, before)


def backfill_command(lake: Lakehouse, first: date, last: date) -> None:
    """Backfill a range of event dates in a date-partitioned clean table."""
    backfill_silver(lake.bronze, lake.clean, first, last)


def stream_command(
    job: str, log: MessageLog, lake: Lakehouse, every: str | None = None
) -> None:
    """Run a streaming job on the log, resuming from its checkpoint."""
    start_stream, get_sink = LOG_STREAMS[job]
    start_stream(
        log.stream(), get_sink(lake), Schedule(lake.checkpoint(job), every)
    ).awaitTermination()


def stream_silver_command(lake: Lakehouse, every: str | None = None) -> None:
    """Stream new bronze records into the clean table."""
    schedule = Schedule(lake.checkpoint("silver"), every)
    ingest.stream_silver(lake.bronze.stream(), lake.clean, schedule).awaitTermination()


def stream_orders_command(
    data: Inputs, lake: Lakehouse, every: str | None = None
) -> None:
    """Price orders as new files arrive in the `commandes.parquet` directory."""
    input_dfs = data.orders.stream(), data.customers.read(), data.products.read()
    table = ingest.priced_orders_table(lake)
    schedule = Schedule(lake.checkpoint("orders"), every)
    ingest.stream_priced_orders(*input_dfs, table, schedule).awaitTermination()


COMMANDS: dict[str, Callable[..., None]] = {
    "queries": queries_command,
    "query": query_command,
    "reports": reports_command,
    "report": report_command,
    "publish": publish_command,
    "bronze": bronze_command,
    "append": append_command,
    "quarantine": quarantine_command,
    "silver": silver_command,
    "strict-silver": strict_silver_command,
    "gold": gold_command,
    "refresh": refresh_command,
    "cycle": cycle_command,
    "update": update_command,
    "audit": audit_command,
    "history": history_command,
    "verify": verify_command,
    "reconcile": reconcile_command,
    "dashboard": dashboard_command,
    "merge-summary": merge_summary_command,
    "compact": compact_command,
    "archive": archive_command,
    "backfill": backfill_command,
    "stream": stream_command,
    "stream-silver": stream_silver_command,
    "stream-orders": stream_orders_command,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one option per command parameter, required unless it has a default."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parameters = inspect.signature(command).parameters
        for option, parameter in parameters.items():
            required = parameter.default is parameter.empty
            subparser.add_argument(f"--{option}", required=required, **OPTIONS[option])
        if "lake" in parameters:
            subparser.add_argument(
                "--by-date", action="store_true", help="one folder per date"
            )
            subparser.add_argument(
                "--format", default="parquet", help="format of the tables"
            )
    return parser


def _open_sources(spark: SparkSession, options: dict) -> dict:
    """Resolve the `data`, `log` and `lake` path options to their source objects."""
    resolved = dict(options)
    if "data" in resolved:
        resolved["data"] = Inputs(spark, resolved["data"])
    if "log" in resolved:
        resolved["log"] = open_log(spark, resolved["log"])
    if "lake" in resolved:
        layout = resolved.pop("by_date"), resolved.pop("format")
        resolved["lake"] = Lakehouse(spark, resolved["lake"], *layout)
    return resolved


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    if options:
        options = _open_sources(build_session(f"tillhouse {name}"), options)
    COMMANDS[name](**options)
    return 0
