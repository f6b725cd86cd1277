"""Read and write path-based tables, with schema and partition layout validation."""

import secrets
from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.functions.rules import null_safe_isin
from tillhouse.schemas import schema_of
from tillhouse.session import run_concurrently
from tillhouse.sources import files

# Placeholder that Spark uses for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_STREAM_MARKER = "_kept_by_stream"
_MAX_CONCURRENT_WRITES = 8


class SchemaConflict(ValueError):
    """Raised when incoming data does not match the target table's schema."""


class LayoutConflict(ValueError):
    """Raised when a write is incompatible with the table's file layout."""


@dataclass(frozen=True)
class Table:
    """A path-based table in Parquet or any other format the session can write.

    If `schema` is set, reads and writes select exactly those columns, even when the table has no
    data files. `partition_by` names the partition column, with one directory per value.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType | None = field(default=None, repr=False)
    partition_by: str | None = None
    format: str = "parquet"
    claimed: bool = field(default=False, repr=False)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_committed(self) -> bool:
        """Return whether a file-based batch write has committed, leaving a `_SUCCESS` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def is_half_written(self) -> bool:
        """Return whether an overwrite or initial append has started but not committed."""
        return (
            files.exists(self.spark, f"{self.path}/_temporary")
            and not self.is_committed()
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the table. The DataFrame does not include files written later."""
        return self._load(self.spark.read)

    def folders_of(self, df: DataFrame) -> list[str | None]:
        """Return the partition values in `df` as strings, since some dates overflow in Python."""
        values_df = df.select(self.partition_by).distinct()
        return [
            value
            for (value,) in values_df.select(values_df[0].cast("string")).collect()
        ]

    def read_folders(self, values: Collection[str | None]) -> DataFrame:
        """Read the partitions for numeric or date `values`, as returned by `folders_of`.

        Filtering `read` also prunes partitions, but only after listing all of their files.
        """
        if self.format == "delta":
            return self.read().filter(null_safe_isin(self.partition_by, list(values)))
        existing = set(
            files.matching_names(self.spark, f"{self.path}/{self.partition_by}=*")
        )
        paths = [
            f"{self.path}/{name}"
            for name in map(self._folder_name, values)
            if name in existing
        ]
        reader = self.spark.read.format(self.format).schema(self.schema)
        options = {"basePath": self.path} if paths else {}
        return self._own_columns(reader.load(paths, **options))

    def stream(self, **options) -> DataFrame:
        """Read the table as a stream of appended rows."""
        return self._load(self.spark.readStream.options(**options))

    def read_as_stored(self) -> DataFrame:
        """Read with the schema inferred from the files, falling back to `schema` if none can be."""
        try:
            return self.spark.read.load(self.path, self.format, mergeSchema=True)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read()

    def with_stored_columns(self) -> "Table":
        """Return this table with `schema` extended by any columns that later appends added."""
        if not self.exists():
            return self
        stored_schema = self.read_as_stored().schema
        new_columns = {
            c.name: c.dataType for c in stored_schema if c.name not in self.schema.names
        }
        return replace(self, schema=schema_of(self.schema, **new_columns))

    def claim_for_stream(self) -> "Table":
        """Mark the table as kept by a stream. From then on only the result can write to it."""
        files.create_marker(self.spark, f"{self.path}/{_STREAM_MARKER}")
        return replace(self, claimed=True)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table, including its schema, and return the written row count."""
        self.require_no_stream()
        _require_replaceable(self.spark, self.path)
        return self._write(
            df, "overwrite", partitionOverwriteMode="static", overwriteSchema=True
        )

    def overwrite_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df` and return the written row count."""
        if self.partition_by is None:
            raise LayoutConflict(f"{self.name} has no partitions to replace")
        self._require_own_layout()
        return self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def overwrite_range(self, df: DataFrame, start_date: date, end_date: date) -> int:
        """Overwrite all partitions in the inclusive date range and return the written row count."""
        in_range = f"`{self.partition_by}` BETWEEN '{start_date}' AND '{end_date}'"
        if self.format == "delta":
            return self._write(df.filter(in_range), "overwrite", replaceWhere=in_range)
        incoming_partitions = self.folders_of(df.filter(in_range))
        stale_partitions = set(self.folders_of(self.read().filter(in_range))) - set(
            incoming_partitions
        )
        row_count = self.overwrite_partitions(df.filter(in_range))
        self.empty_folders(stale_partitions)
        return row_count

    def empty_folders(self, values: Collection[str | None]) -> None:
        """Truncate the given partitions, which `overwrite_partitions` cannot do."""
        self._require_own_layout()
        nulls = [
            lit(None).cast(column.dataType).alias(column.name) for column in self.schema
        ]
        empty_df = self.spark.range(0).select(*nulls)

        def truncate(partition_values: list[str | None]) -> None:
            for value in partition_values:
                if self.format == "delta":
                    predicate = "IS NULL" if value is None else f"= '{value}'"
                    self._write(
                        empty_df,
                        "overwrite",
                        replaceWhere=f"`{self.partition_by}` {predicate}",
                    )
                else:
                    partition_path = f"{self.path}/{self._folder_name(value)}"
                    partition_df = empty_df.drop(self.partition_by)
                    Table(self.spark, partition_path, format=self.format).overwrite(
                        partition_df
                    )

        workers = range(min(len(values), _MAX_CONCURRENT_WRITES))
        run_concurrently(
            self.spark,
            {i: partial(truncate, [*values][i :: len(workers)]) for i in workers},
        )

    def append(self, df: DataFrame) -> int:
        """Append `df` to the table and return the written row count."""
        self._require_own_layout()
        return self._write(df, "append", mergeSchema=True)

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.overwrite(df)
        return replace(self, schema=self.schema or df.schema).read()

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition column to avoid writing many small files.

        Unlike `repartition`, this lets Spark split a skewed partition across several tasks.
        """
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _folder_name(self, value: str | None) -> str:
        return f"{self.partition_by}={NULL_PARTITION if value is None else value}"

    def require_no_stream(self) -> None:
        """Reject batch writes to a stream-managed table.

        Such rows would be invisible to readers or would corrupt the stream's aggregates.
        """
        markers = (
            ["_spark_metadata"] if self.claimed else ["_spark_metadata", _STREAM_MARKER]
        )
        if any(files.exists(self.spark, f"{self.path}/{marker}") for marker in markers):
            raise LayoutConflict(
                f"{self.name} is kept by a stream and takes no batch writes"
            )

    def _require_own_layout(self) -> None:
        """Reject layout conflicts that would make readers silently skip new or existing files."""
        self.require_no_stream()
        conflicting_glob = "part-*" if self.partition_by else "*=*"
        if files.count_matches(self.spark, f"{self.path}/{conflicting_glob}"):
            raise LayoutConflict(
                f"{self.name} is not stored with partition_by={self.partition_by}"
            )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format(self.format)
        if self.schema is None:
            return reader.load(self.path)
        # Delta stores the schema in its transaction log and rejects a user-specified one.
        typed_reader = reader if self.format == "delta" else reader.schema(self.schema)
        return self._own_columns(typed_reader.load(self.path))

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def _write(self, df: DataFrame, mode: str, **options) -> int:
        if self.schema is not None:
            df = self._own_columns(df)
            require_same_types(self.schema, df.schema, self.name)
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        writer = observed_df.write.options(**_commit_options(), **options)
        writer.save(self.path, self.format, mode, self.partition_by)
        return observation.get["rows"]


def _commit_options() -> dict[str, object]:
    return {
        # Writes with the same attempt ID share a staging directory. Without a unique ID, a write
        # would also commit the completed tasks of a killed write and duplicate their rows.
        "mapreduce.job.application.attempt.id": secrets.randbits(30) + 1,
        # Jobs use the `_SUCCESS` marker to distinguish committed writes from interrupted ones.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `LayoutConflict` if overwriting `path` would delete anything but Spark output."""
    spark_output_count = files.count_matches(spark, f"{path}/{{part-*,*=*,_*,.*}}")
    if files.count_matches(spark, f"{path}/*") > spark_output_count:
        raise LayoutConflict(f"{path} holds files that do not belong to a table")


def require_same_types(
    stored_schema: StructType, new_schema: StructType, table_name: str
) -> None:
    """Raise `SchemaConflict` if `new_schema` changes the type of an existing column."""
    stored_types = {
        column.name.lower(): column.dataType.simpleString() for column in stored_schema
    }
    for column in new_schema:
        new_type = column.dataType.simpleString()
        old_type = stored_types.get(column.name.lower(), new_type)
        if new_type != old_type:
            raise SchemaConflict(
                f"{table_name}.{column.name} is {old_type}, not {new_type}"
            )


def export_records(df: DataFrame, path: str) -> None:
    """Overwrite `path` with `df` as JSON Lines, including null fields."""
    _require_replaceable(df.sparkSession, path)
    df.write.json(
        path,
        mode="overwrite",
        ignoreNullFields=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
