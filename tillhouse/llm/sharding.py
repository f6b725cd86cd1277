"""Size-balanced sharding by range partitioning on sampled splitters.

Keys are sampled in proportion to their record sizes, and the sample's quantiles split the key
space into many more ranges than there are shards. Exact range sizes are then computed, and
oversized ranges are resampled and split again. A shard is a run of consecutive ranges. Records are
numbered within each range, so no task has to hold an entire shard.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from tillhouse.llm.columns import constant_array, hash_bits, uniform, row_to_struct
from tillhouse.session import materialize

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
# Caps the sample size and splitter count. Larger inputs get larger ranges, which spill when sorted.
MAX_RANGES = 65_536

SortKey = tuple[int, int]


class _RangeStats(NamedTuple):
    """A range's record count and size, and whether it can be split at a group or key boundary."""

    records: int = 0
    size: int = 0
    several_groups: bool = False
    several_keys: bool = False


def record_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null), plus one byte for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _sort_key(group_col: str, seed: int) -> Column:
    return struct(
        hash_bits(62, lit(seed), group_col).alias("group"),
        hash_bits(62, lit(seed), "doc_id").alias("member"),
    )


def _find_range_index(splitters: Sequence[SortKey]) -> Column:
    """Count the splitters less than or equal to the row's `key`, using binary search."""
    splitter_array = constant_array(
        [{"group": group, "member": member} for group, member in splitters],
        "struct<group:bigint,member:bigint>",
    )
    steps = [2**power for power in range(len(splitters).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(splitter_array, index + step - 1) <= col("key")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def _compute_range_stats(
    keys: DataFrame, splitters: Sequence[SortKey]
) -> list[_RangeStats]:
    totals = keys.groupBy(_find_range_index(splitters)).agg(
        F.sum("records"),
        F.sum("size"),
        F.min("key.group") < F.max("key.group"),
        F.count("*") > 1,
    )
    range_stats = {index: _RangeStats(*values) for index, *values in totals.collect()}
    return [
        range_stats.get(index, _RangeStats()) for index in range(len(splitters) + 1)
    ]


def _sample_splitters(
    range_keys: DataFrame,
    range_stats: Sequence[_RangeStats],
    target_bytes: float,
    attempt: int,
) -> set[SortKey]:
    """Sample keys that split ranges into about `target_bytes` each, preferring group boundaries."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    sampled = range_keys.filter(
        uniform("key", lit(attempt)) * bytes_per_sample < col("size")
    )
    weight = greatest(col("size").cast("double"), lit(bytes_per_sample))
    samples = sorted(
        (index, group, 0 if range_stats[index].several_groups else member, weight)
        for index, group, member, weight in sampled.select(
            "range", "key.*", weight
        ).collect()
    )
    splitters, running_size = set(), 0.0
    for (index, group, member), key_samples in groupby(
        samples, key=lambda sample: sample[:3]
    ):
        size = sum(sample[3] for sample in key_samples)
        if running_size + size > target_bytes:
            splitters.add((group, member))
            running_size = 0.0
        running_size += size
        if size > target_bytes:
            splitters.add(
                (group + 1, 0)
                if range_stats[index].several_groups
                else (group, member + 1)
            )
            running_size = 0.0
    return splitters


def _split_ranges(
    keys: DataFrame, shards: int, range_bytes: int
) -> tuple[list[SortKey], list[_RangeStats]]:
    """Subdivide the key space until no splittable range exceeds twice the target size."""
    splitters: list[SortKey] = []
    range_stats = _compute_range_stats(keys, splitters)
    total_bytes = range_stats[0].size
    desired_ranges = max(
        shards * RANGES_PER_SHARD, math.ceil(total_bytes / range_bytes)
    )
    target_bytes = total_bytes / max(min(desired_ranges, MAX_RANGES), 4 * shards)
    for attempt in count():
        oversized = [
            stats.size > 2 * target_bytes and stats.several_keys
            for stats in range_stats
        ]
        if not any(oversized):
            break
        range_keys = keys.withColumn("range", _find_range_index(splitters))
        range_keys = range_keys.filter(
            get(constant_array(oversized, "boolean"), "range")
        )
        splitters = sorted(
            {
                *splitters,
                *_sample_splitters(range_keys, range_stats, target_bytes, attempt),
            }
        )
        range_stats = _compute_range_stats(keys, splitters)
    return splitters, range_stats


def _find_shard_boundaries(
    splitters: Sequence[SortKey],
    range_stats: Sequence[_RangeStats],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return the index of the first range in each shard."""
    offsets = [0, *accumulate(stats.size for stats in range_stats)]
    shard_bytes = offsets[-1] / shards
    group_boundaries = [
        0,
        *(n + 1 for n, key in enumerate(splitters) if key[1] == 0),
        len(range_stats),
    ]

    def find_nearest(boundaries: Sequence[int], target: float) -> int:
        index = bisect_left(boundaries, target, key=offsets.__getitem__)
        return min(
            boundaries[max(index - 1, 0) : index + 1],
            key=lambda n: abs(offsets[n] - target),
        )

    shard_starts = [0]
    for shard in range(1, shards):
        boundary = find_nearest(group_boundaries, shard * shard_bytes)
        if abs(offsets[boundary] - shard * shard_bytes) > tolerance * shard_bytes:
            boundary = find_nearest(range(len(offsets)), shard * shard_bytes)
        shard_starts.append(max(boundary, shard_starts[-1]))
    return shard_starts


def assign_shards(
    docs: DataFrame,
    shards: int,
    group_col: str = "text",
    tolerance: float = 0.02,
    range_bytes: int = 128 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Add each record's zero-based `shard` and its zero-based, contiguous `slot` in that shard.

    Shards are nearly equal in total `record_size`. Record order is a seeded permutation that does
    not depend on partitioning. Records with the same `group_col` value are adjacent, and share a
    shard unless that would move its boundary by more than `tolerance` times the shard size.
    Each task assigns slots within ranges of about `range_bytes` or less.

    Null and empty texts count as one byte. Records are never split, so one larger than a shard
    leaves other shards undersized or empty. Rows with the same id and group, including nulls, get
    consecutive slots in one shard. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = _sort_key(group_col, seed).alias("key")
    keys = docs.groupBy(key).agg(
        F.count("*").alias("records"), F.sum(record_size()).alias("size")
    )
    splitters, range_stats = _split_ranges(
        materialize(keys, "shard-keys"), shards, range_bytes
    )

    shard_starts = _find_shard_boundaries(splitters, range_stats, shards, tolerance)
    record_offsets = [0, *accumulate(stats.records for stats in range_stats)]
    shard_by_range = [
        bisect_right(shard_starts, index) - 1 for index in range(len(range_stats))
    ]
    slot_offsets = [
        record_offsets[n] - record_offsets[shard_starts[s]]
        for n, s in enumerate(shard_by_range)
    ]

    # Without explode, Spark would run the range search on in-memory rows before constant folding.
    row = row_to_struct(docs, "shard", "slot").alias("row")
    rows = docs.select(row, explode(array(key)).alias("key"))
    position = (
        row_number().over(
            Window.partitionBy("range").orderBy("key.group", "key.member")
        )
        - 1
    )
    return rows.withColumn("range", _find_range_index(splitters)).select(
        "row.*",
        get(constant_array(shard_by_range, "int"), "range").alias("shard"),
        (get(constant_array(slot_offsets, "bigint"), "range") + position).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
