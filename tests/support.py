"""Test data builders and helpers for comparing Spark results against DuckDB."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.cleaning import clean_sales, filter_dated_sales
from tillhouse.queries.shared_sql import SALES
from tillhouse.session import build_session
from tillhouse.sources.tables import Table

INPUT_SCHEMAS = {
    "ventes_stream": schemas.BRONZE,
    "ventes_messages": StructType(schemas.MESSAGE.fields[:4]),
    "commandes": schemas.ORDER,
    "clientele": schemas.CUSTOMER,
    "produits": schemas.PRODUCT,
}

START = datetime(2025, 1, 6, 10, tzinfo=UTC)


def local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("tillhouse-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_dataset_dir(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def timestamp_after(**elapsed: float) -> str:
    """Return `START` plus the elapsed time as an ISO 8601 string without a time zone."""
    return (START + timedelta(**elapsed)).replace(tzinfo=None).isoformat()


def make_event(**overrides) -> dict:
    """An ordinary sale event; the names in it are made up for the tests."""
    return {
        "vente_id": 1,
        "client_id": 10,
        "produit_id": 100,
        "timestamp": timestamp_after(),
        "quantite": 1,
        "montant": 10.0,
        "client_nom": "Client Un",
        "produit_nom": "Théière",
        "categorie": "Cuisine",
        "pays": "Nordie",
        "segment": "Foyer",
    } | overrides


def make_bronze_rows(row_overrides: Iterable[dict]) -> list[dict]:
    """Build one bronze row per set of overrides to the default event, at consecutive offsets."""
    lineage = {"kafka_timestamp": START, "partition": 0, "date_ingestion": START}
    return [
        make_event() | lineage | {"offset": offset, "jour": START.date()} | overrides
        for offset, overrides in enumerate(row_overrides)
    ]


def make_message(
    offset: int, value: dict | bytes | None, partition: int = 0, **elapsed: float
) -> dict:
    """Build a message log record timestamped at `START` plus the elapsed time."""
    return {
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "timestamp": START + timedelta(**elapsed),
        "partition": partition,
        "offset": offset,
    }


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def dated_sales(spark: SparkSession, row_overrides: Iterable[dict]) -> DataFrame:
    """Build bronze rows from the overrides and return the cleaned sales with a valid event time."""
    return filter_dated_sales(
        clean_sales(create_df(spark, make_bronze_rows(row_overrides), schemas.BRONZE))
    )


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(write: str, table_name: str, after: bool = False) -> Iterator[None]:
    """Raise `Stop` just before (or after) the method named by `write` runs on the given table."""
    original_write = getattr(Table, write)

    def failing_write(table: Table, df: DataFrame) -> int:
        if table.name != table_name:
            return original_write(table, df)
        if after:
            original_write(table, df)
        raise Stop

    with patch.object(Table, write, failing_write):
        yield


def write_inputs(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all five input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(files).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes and NaN as "NaN"."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        (tuple(map(_normalize_value, row)) for row in zip(*values)), key=_sort_key
    )


def query_sales_rows(data_dir: str, columns: str) -> list[tuple]:
    """Evaluate a SQL select list in DuckDB for every valid sale in the dataset's bronze table."""
    return collect_sorted_rows(
        run_sql(f"WITH {SALES} SELECT {columns} FROM sales", data_dir)
    )


def assert_rows_equal(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the sorted `actual` rows match `expected`, which may be in any order.

    Whole-cent amounts must match exactly; other floats are compared with a tolerance.
    """
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float) and left != right:
                both_whole_cents = round(left, 2) == left and round(right, 2) == right
                is_match = not both_whole_cents and math.isclose(
                    left, right, rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                is_match = left == right
            assert is_match, f"{actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame,
    statement: str,
    data_dir: str,
    processing_time_col: str | None = None,
) -> None:
    """Assert that a Spark result matches the result of a DuckDB statement.

    `processing_time_col` differs between runs, so it is only checked for nulls.
    """
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert processing_time_col is None or actual[processing_time_col].null_count == 0
    columns = [name for name in actual.column_names if name != processing_time_col]
    assert_rows_equal(
        collect_sorted_rows(actual, *columns), collect_sorted_rows(expected, *columns)
    )
