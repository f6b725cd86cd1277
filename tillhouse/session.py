"""Spark session configuration and shared caching, checkpointing and concurrency utilities."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

K = TypeVar("K")
V = TypeVar("V")

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session without the web UI. Master and resources come from `spark-submit`."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column costs more than planning a small query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single job or micro-batch overflows the default codegen cache of 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, which all date and time logic assumes, and tune unset configs."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tuning_defaults = {
        # Optimize skewed joins even when that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Per-file overhead dominates writes to many small date partitions, so preserve parallelism.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # The default INT96 encoding has no statistics, which prevents data skipping on timestamps.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Arrow batches of long strings have several copies in off-heap memory, so keep them small.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        # Run partition discovery with one task per core instead of one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(spark.sparkContext.defaultParallelism, 8)
        ),
    }
    for key, value in tuning_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Override a Spark SQL config for the duration of a `with` block."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce the partitions of a small result, as it does for uncached plans.
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with temporary_setting(df.sparkSession, conf_key, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a local session may go without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/tillhouse/{name}-{uuid.uuid4().hex}"


def checkpoint_and_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Checkpoint to truncate lineage between iterations, counting matching rows in the same job."""
    checkpoint_root(df.sparkSession)
    observation = Observation()
    checkpointed_df = df.observe(
        observation, count_if(condition).alias("rows")
    ).checkpoint()
    return checkpointed_df, observation.get["rows"]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a scratch directory as Parquet and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the
    result only when it is actually small.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
