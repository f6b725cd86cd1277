"""Discover the named queries and their equivalent SQL statements."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    customers,
    estimates,
    jobs,
    lake,
    log,
    maintenance,
    predictions,
    products,
    quality,
    revenue,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

SECTIONS = (
    jobs,
    maintenance,
    lake,
    revenue,
    trends,
    products,
    customers,
    quality,
    log,
    streams,
    estimates,
    predictions,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in SECTIONS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return a query's equivalent DuckDB statement, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
