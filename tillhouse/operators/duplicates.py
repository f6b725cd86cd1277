"""Deduplicate records.

All operators here are aggregations, so duplicates are reduced map-side before the shuffle and
heavily duplicated records do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tillhouse.schemas import RECORD_ID, SALE_EVENT

ARRIVAL_ORDER = ("kafka_timestamp", *RECORD_ID)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all columns."""
    return df.distinct()


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per key according to `order_by`, with the key's row count in `copies`.

    Nulls compare equal to each other, as do NaNs.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    sort_cols = [name for name in order_by if name not in keys] + other_cols
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*sort_cols)).alias("first"), count("*").alias("copies"))
        .select(
            *[name if name in keys else f"first.{name}" for name in df.columns],
            "copies",
        )
    )


def deduplicate_by_sale_id(bronze: DataFrame) -> DataFrame:
    """Keep the earliest record for each sale id.

    Sale ids restart with every producer run, so this also removes distinct sales that share
    an id. `deduplicate_resent_events` does not.
    """
    return deduplicate(bronze, ["vente_id"]).drop("copies")


def deduplicate_resent_events(bronze: DataFrame) -> DataFrame:
    """Keep the earliest record for each event payload, regardless of record id."""
    return deduplicate(bronze, SALE_EVENT.names)
