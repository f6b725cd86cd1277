"""Filter by offset range and deduplicate incoming records against stored ones.

One small range per log partition is collected to the driver. A few simple predicates covering the
ranges are pushed down to the file scan, so only overlapping files are read as history grows.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    when,
    zeroifnull,
)

from tillhouse.schemas import RECORD_ID
from tillhouse.session import materialize

# Maps each log partition to an offset range.
OffsetRanges = Mapping[int, range]

WORD_LENGTH = 64

# Tables queried by record id have one partition directory per 2 ** 26 consecutive offsets.
OFFSET_BLOCK_BITS = 26

# Broadcast threshold in bitmap words: about 30 MB, covering 64 million offsets.
BROADCAST_WORDS = 1_000_000

# Maximum number of offset ranges pushed down to the file scan, regardless of partition count.
MAX_SCAN_RANGES = 4

# Use an array lookup if partition numbers span at most this many values, otherwise a map lookup.
DENSE_PARTITIONS = 65_536


def _collect_ranges(records: DataFrame, start: Column, stop: Column) -> OffsetRanges:
    bounds = records.groupBy("partition").agg(start, stop).collect()
    return {
        partition: range(low, high)
        for partition, low, high in bounds
        if low is not None
    }


def offset_ranges(records: DataFrame) -> OffsetRanges:
    """Return the range covering the minimum through the maximum offset of each partition."""
    return _collect_ranges(records, F.min("offset"), F.max("offset") + 1)


def offsets_for_times(
    messages: DataFrame, start: datetime, end: datetime
) -> OffsetRanges:
    """Return each partition's offset range from `start` (inclusive) to `end` (exclusive).

    Each timestamp resolves to the first offset at or after it. A partition with no start offset is
    omitted, and one with no end offset extends through its last offset.
    """

    def first_offset_from(timestamp: datetime) -> Column:
        return F.min(when(col("timestamp") >= timestamp, col("offset")))

    stop = coalesce(first_offset_from(end), F.max("offset") + 1)
    return _collect_ranges(messages, first_offset_from(start), stop)


def _covering_ranges(ranges: Iterable[range]) -> list[tuple[int, int]]:
    """Merge ranges into at most `MAX_SCAN_RANGES` (start, stop) pairs, split at the widest gaps."""
    ranges = sorted(ranges, key=lambda r: r.start)
    max_stops = list(accumulate((r.stop for r in ranges), max))
    gaps = [(stop, r.start) for stop, r in zip(max_stops, ranges[1:]) if stop < r.start]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SCAN_RANGES - 1])
    starts = [ranges[0].start, *(start for _, start in gaps)]
    return list(zip(starts, [*(stop for stop, _ in gaps), max_stops[-1]]))


def _partition_offset_sql(offsets: Mapping[int, int]) -> str:
    """Build a SQL expression that looks up the offset for a record's partition, defaulting to 0."""
    partitions = range(min(offsets), max(offsets) + 1)
    if len(partitions) <= DENSE_PARTITIONS:
        entries = ", ".join(f"{offsets.get(partition, 0)}L" for partition in partitions)
        return f"zeroifnull(get(array({entries}), try_subtract(`partition`, {partitions.start})))"
    entries = ", ".join(
        f"{partition}, {offset}L" for partition, offset in offsets.items()
    )
    return f"zeroifnull(try_element_at(map({entries}), `partition`))"


def within_offsets(ranges: OffsetRanges) -> Column:
    """Check whether a record is in its partition's offset range, at constant cost per record."""
    if not ranges:
        return lit(False)
    bounds = _covering_ranges(ranges.values())
    pushdown = " OR ".join(
        f"`offset` >= {start}L AND `offset` < {stop}L" for start, stop in bounds
    )
    start = _partition_offset_sql(
        {partition: r.start for partition, r in ranges.items()}
    )
    stop = _partition_offset_sql({partition: r.stop for partition, r in ranges.items()})
    return expr(f"({pushdown}) AND `offset` >= {start} AND `offset` < {stop}")


def offset_block() -> Column:
    """Return the index of the block containing a record's offset."""
    return shiftright("offset", OFFSET_BLOCK_BITS).alias("offset_block")


def word_start() -> Column:
    """Round a record's offset down to the first offset of its 64-bit bitmap word."""
    return col("offset").bitwiseAND(-WORD_LENGTH)


def offset_bit() -> Column:
    """Return the bitmask for a record's offset within its bitmap word."""
    return expr(f"shiftleft(1L, int(`offset` & {WORD_LENGTH - 1}))")


def offset_words(records: DataFrame) -> DataFrame:
    """Pack record ids into one row per bitmap word: `partition`, starting `offset` and `bits`.

    Map-side aggregation reduces the shuffle by up to 64 times. Rows that already have `bits` are
    treated as packed words.
    """
    bits = coalesce("bits", offset_bit()) if "bits" in records.columns else offset_bit()
    words = records.groupBy("partition", word_start().alias("word")).agg(bit_or(bits))
    return words.toDF("partition", "offset", "bits")


def new_records(
    records: DataFrame, stored: DataFrame, ranges: OffsetRanges | None = None
) -> DataFrame:
    """Return the distinct records not in `stored`, which may hold records or `offset_words`.

    Pass the `offset_ranges` of the records, if already known, to avoid recomputing them.
    """
    ranges = offset_ranges(records) if ranges is None else ranges
    aligned_ranges = {
        p: range(r.start & -WORD_LENGTH, r.stop) for p, r in ranges.items()
    }
    stored_words = offset_words(stored.filter(within_offsets(aligned_ranges)))
    if (
        sum(len(r) // WORD_LENGTH + 1 for r in aligned_ranges.values())
        <= BROADCAST_WORDS
    ):
        stored_words = broadcast(stored_words)
    return (
        # Records appended to a live log after the ranges were computed are left for the next run.
        records.filter(within_offsets(ranges))
        .withColumn("word", word_start())
        .join(
            stored_words.withColumnRenamed("offset", "word"),
            ["partition", "word"],
            "left",
        )
        .filter(zeroifnull("bits").bitwiseAND(offset_bit()) == 0)
        .select(*records.columns)
        .distinct()
    )


def count_copies(
    source: DataFrame, stored: DataFrame, *keys: Column | str
) -> DataFrame:
    """For each key in `source`, count its source rows (`wanted`) and stored rows (`stored`)."""
    tagged = source.select(*keys, lit(True).alias("own")).union(
        stored.select(*keys, lit(False))
    )
    counts = tagged.groupBy(*tagged.columns[:-1]).agg(
        count_if("own").alias("wanted"), count_if(~col("own")).alias("stored")
    )
    return counts.filter(col("wanted") > 0)


def missing_copies(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of `df` still missing from `stored` after an interrupted write.

    Unlike `new_records`, this preserves duplicates by comparing row counts per record id.
    """
    stored_in_range = stored.filter(within_offsets(offset_ranges(df)))
    overlap = count_copies(df, stored_in_range, *RECORD_ID).filter(col("stored") > 0)
    overlap = materialize(overlap, "stored-copies")
    if overlap.isEmpty():
        return df
    incomplete = df.join(
        overlap.filter(col("stored") < col("wanted")), RECORD_ID
    ).distinct()
    remaining = incomplete.withColumn(
        "copy", explode(sequence(col("stored") + 1, "wanted"))
    )
    unwritten = df.join(overlap, RECORD_ID, "left_anti")
    return unwritten.select(*df.columns).union(remaining.select(*df.columns))
