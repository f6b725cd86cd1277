"""Helpers for operators implemented as Spark column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 1_000_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated once, however often `body` references it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in O(n log n). `combine` must be associative."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(exponents, items, scan_step)

    return let(values, scan)


def hash_bits(num_bits: int, *values: Column | str) -> Column:
    """Hash the values to a deterministic integer from 0 to 2**num_bits - 1."""
    return shiftrightunsigned(xxhash64(*values), 64 - num_bits)


def uniform(*values: Column | str) -> Column:
    """Return a hash-based uniform sample in the open interval (0, 1), stable across task retries."""
    return (hash_bits(52, *values) + 0.5) / float(2**52)


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Perform integer division, avoiding the precision loss of doubles."""
    return call_function("div", dividend, divisor)


def constant_array(items: Sequence, element_type: str) -> Column:
    """Build an array as a single literal in the query plan instead of one expression per item."""
    return from_json(lit(json.dumps(list(items))), f"array<{element_type}>")


def sanitize_utf8_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def row_to_struct(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all but `exclude_cols` into a struct to avoid name collisions with temporary columns."""
    col_names = df.drop(*exclude_cols).columns
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in col_names))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame to avoid a shuffle if its row count bound is small enough."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df
