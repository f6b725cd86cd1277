"""Table maintenance jobs: compaction, retention and backfills."""

import logging
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    isnull,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.operators.cleaning import build_silver, filter_date_range
from tillhouse.operators.offsets import (
    count_copies,
    missing_copies,
    offset_ranges,
    within_offsets,
)
from tillhouse.plans.merge import Journal, Staging
from tillhouse.plans.verification import VerificationError
from tillhouse.schemas import RECORD_ID
from tillhouse.session import materialize
from tillhouse.sources.files import require_disjoint_paths
from tillhouse.sources.tables import LayoutConflict, Table

logger = logging.getLogger(__name__)

# About 100 MB of bronze rows.
ROWS_PER_FILE = 2_000_000


def _partition_key(table: Table) -> Column:
    """Wrap the partition value in a struct for use as a null-safe join key."""
    return struct(table.partition_by).alias("folder")


def _partition_stats(table: Table, suffix: str) -> DataFrame:
    """Count rows and data files per partition, as `rows_<suffix>` and `files_<suffix>`."""
    rows_column = f"rows_{suffix}"
    files_column = f"files_{suffix}"
    return (
        table.read()
        .groupBy(table.partition_by)
        .agg(
            count("*").alias(rows_column),
            count_distinct("_metadata.file_path").alias(files_column),
        )
        .select(_partition_key(table), rows_column, files_column)
    )


def compact_table(
    source: Table, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact a partitioned Parquet table into `target_path`, minimizing files per partition.

    The source is not modified and stays available to readers. The job fails if any partition's
    row count changes. Returns row and file counts per partition, before and after compaction.
    """
    require_disjoint_paths(source.spark, source.path, target_path)
    source = source.with_stored_columns()
    target = replace(source, path=target_path)
    source_stats = materialize(_partition_stats(source, "before"), "folder-sizes")

    # Salt large partitions by file path and row index, which also spreads out duplicate rows.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "stored_at"
    )
    salt = pmod("stored_at", ceil(col("rows_before") / rows_per_file))
    rows = (
        source.read()
        .select("*", _partition_key(source), position_hash)
        .join(source_stats, "folder")
    )
    target.overwrite(rows.repartition(source.partition_by, salt))

    joined_stats = source_stats.join(
        _partition_stats(target, "after"), "folder", "full"
    )
    report = materialize(
        joined_stats.select("folder.*", "*").drop("folder"), "compaction"
    )
    mismatch = report.filter(~equal_null("rows_before", "rows_after")).head()
    if mismatch is not None:
        raise VerificationError(
            f"compaction changed the rows of {target.name}: {mismatch}"
        )
    return report


def retention_date() -> Column:
    """Return a bronze row's retention date: the event date, falling back to the message date."""
    return coalesce("jour", col("kafka_timestamp").cast("date"))


def _add_to_archive(df: DataFrame, archive: Table) -> int:
    """Append rows missing from the archive, then verify all input rows are stored unchanged."""
    missing_rows = missing_copies(df, archive.read()) if archive.exists() else df
    archive.append(archive.clustered(missing_rows))

    checksum = xxhash64(*df.columns, *map(isnull, df.columns)).alias("checksum")
    archived_in_range = archive.read().filter(within_offsets(offset_ranges(df)))
    copy_counts = count_copies(df, archived_in_range, *RECORD_ID, checksum)
    total, mismatch_count = copy_counts.agg(
        F.sum("wanted"), count_if(expr("stored < wanted"))
    ).first()
    if mismatch_count:
        raise VerificationError(
            f"{archive.name} lacks or has changed {mismatch_count} records"
        )
    return total or 0


def _purge_null_partition(
    bronze: Table, staging: Staging, journal: Journal, cutoff: date
) -> None:
    """Remove expired rows from the null partition, staging retained rows for crash recovery."""
    undated_rows = bronze.read_folders([None])
    batch_id = journal.next_number()
    if undated_rows.filter(retention_date() < cutoff).isEmpty():
        return
    retained_rows = staging.keep(
        batch_id, lambda: undated_rows.filter(retention_date() >= cutoff)
    )
    if not bronze.overwrite_partitions(retained_rows):
        bronze.empty_folders([None])
    journal.finish(batch_id)


def archive_bronze(bronze: Table, archive_path: str, cutoff: date) -> Table:
    """Move rows dated before `cutoff` from a date-partitioned bronze table to an archive.

    The archive is append-only and is verified before any row is deleted from bronze. Expired
    partitions are then truncated and the null partition is rewritten; no other files are modified.
    Safe to rerun after an interruption at any point. Returns the archive table.
    """
    if bronze.partition_by != "jour":
        raise LayoutConflict(f"{bronze.name} must be laid out by jour to be archived")
    bronze.require_no_stream()
    require_disjoint_paths(bronze.spark, bronze.path, archive_path)
    bronze = bronze.with_stored_columns()
    archive = replace(bronze, path=archive_path)
    staging = Staging(bronze.spark, f"{bronze.path}/_retention/undated")
    journal = Journal(bronze.spark, f"{bronze.path}/_retention/finished")
    if staging.holds(pending_batch_id := journal.next_number()):
        bronze.append(missing_copies(staging.read(), bronze.read_folders([None])))
        journal.finish(pending_batch_id)

    expired_dates = bronze.folders_of(bronze.read().filter(col("jour") < cutoff))
    expired_rows = bronze.read_folders([*expired_dates, None]).filter(
        retention_date() < cutoff
    )
    archived_count = _add_to_archive(expired_rows, archive)
    bronze.empty_folders(expired_dates)
    _purge_null_partition(bronze, staging, journal, cutoff)
    logger.info(
        "moved %s rows dated before %s to %s", archived_count, cutoff, archive.path
    )
    return archive


def backfill_silver(
    bronze: Table,
    silver: Table,
    start_date: date,
    end_date: date,
    now: datetime | None = None,
) -> int:
    """Recompute a date-partitioned silver table from `start_date` to `end_date`, inclusive.

    Partitions outside the range are not modified. Returns the number of sales now in the range.
    """
    if silver.partition_by != "event_date":
        raise LayoutConflict(
            f"{silver.name} must be laid out by event_date to be backfilled"
        )
    rows = bronze.read()
    if bronze.partition_by == "jour":
        rows = rows.filter(col("jour").between(start_date, end_date) | isnull("jour"))
    sales = filter_date_range(build_silver(rows, now), start_date, end_date)
    written_count = silver.overwrite_range(
        silver.clustered(sales), start_date, end_date
    )
    logger.info(
        "backfilled %s to %s with %s sales", start_date, end_date, written_count
    )
    return written_count
