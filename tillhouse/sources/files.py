"""Path and marker utilities for any Hadoop-compatible file system configured in Spark."""

from itertools import pairwise

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker as an empty directory, so a crash cannot leave it partially written."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        match.getPath().getName() for match in file_system.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no relative segments."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ValueError for identical or nested paths, since writing one would corrupt another."""
    qualified_paths = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in paths
    )
    for parent, child in pairwise(qualified_paths):
        if child.startswith(parent):
            raise ValueError(f"{child} must lie outside {parent}")
