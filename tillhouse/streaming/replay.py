"""Replay historical data through streaming jobs for backfills or testing."""

from collections.abc import Callable
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import new_work_path
from tillhouse.sources.tables import Table

StreamingJob = Callable[[DataFrame], StreamingQuery]

DELIVERIES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into equal time intervals of `arrival_col`, with nulls in the first batch."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(arrival_col)), unix_micros(F.max(arrival_col))
    ).first()
    if min_micros is None:
        return [df]
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        timestamp_micros(lit(min_micros + i * interval)) for i in range(num_batches + 1)
    ]
    predicates = [
        (col(arrival_col) >= low) & (col(arrival_col) < high)
        for low, high in pairwise(bounds)
    ]
    predicates[0] |= isnull(arrival_col)
    return [df.filter(predicate) for predicate in predicates]


def replay(
    history: Table, arrival_col: str, *jobs: StreamingJob, num_batches: int = DELIVERIES
) -> None:
    """Replay `history` in batches ordered by `arrival_col` through jobs that stop once caught up.

    The jobs restart for every batch, so each batch after the first resumes from the checkpoint,
    as it would under a scheduler.
    """
    path = new_work_path(history.spark, "inbox")
    staging_table = replace(history, path=path, partition_by=None, format="parquet")
    for batch_df in split_by_arrival(history.read(), arrival_col, num_batches):
        staging_table.append(batch_df)
        queries = [start_job(staging_table.stream()) for start_job in jobs]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
