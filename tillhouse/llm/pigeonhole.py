"""Hamming distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and give each a threshold of -1 or more. If the thresholds add up
to distance - m + 1, two fingerprints within the distance are within the threshold in at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each fingerprint is
assigned its lowest-cost thresholds, which avoids probing skewed buckets. Estimates affect
only the cost: every allocation finds every link.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    desc,
    explode,
    get,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.llm.columns import constant_array
from tillhouse.session import materialize

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16
# Cost estimates use exact sizes for this many of the largest buckets, and the mean for the rest.
KNOWN_BUCKETS = 65_536


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)


def _flip_masks(bits: Sequence[int], count: int) -> list[int]:
    return [_bitmask(subset) for subset in combinations(bits, count)]


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return the XOR masks that flip up to `radius` of the bits, ordered by Hamming weight."""
    return [mask for count in range(radius + 1) for mask in _flip_masks(bits, count)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _meet_in_the_middle_cost(distance: int) -> int:
    """Return the per-fingerprint cost of using meet-in-the-middle instead of probing."""
    return PROBE_COST * (
        _hamming_ball_size(BITS, distance // 2)
        + _hamming_ball_size(BITS, (distance + 1) // 2)
    )


class _BitPartition(NamedTuple):
    """A group of `bits`, its mean bucket size, and its largest buckets' sorted keys and sizes."""

    bits: Sequence[int]
    mean_size: float
    keys: np.ndarray = np.zeros(1, np.int64)
    sizes: np.ndarray = np.zeros(1)

    def widest_radius(self, distance: int) -> int:
        """Return the highest threshold whose probes alone cost no more than meet-in-the-middle."""
        probes = (
            _hamming_ball_size(len(self.bits), radius) for radius in range(distance + 1)
        )
        return (
            sum(
                PROBE_COST * count <= _meet_in_the_middle_cost(distance)
                for count in probes
            )
            - 1
        )

    def costs(self, fingerprints: np.ndarray, distance: int) -> np.ndarray:
        """Estimate each fingerprint's probe and verification cost for thresholds from -1 up."""
        costs = np.full((distance + 2, len(fingerprints)), np.inf)
        costs[0] = 0
        query_keys = fingerprints & _bitmask(self.bits)
        for radius in range(self.widest_radius(distance) + 1):
            costs[radius + 1] = costs[radius]
            for mask in _flip_masks(self.bits, radius):
                idx = np.searchsorted(self.keys, query_keys ^ mask) % len(self.keys)
                known_sizes = np.where(
                    self.keys[idx] == query_keys ^ mask, self.sizes[idx], 0
                )
                costs[radius + 1] += PROBE_COST + np.maximum(
                    known_sizes, self.mean_size
                )
        return costs


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find optimal thresholds per partition and query, and their cost, by dynamic programming.

    `costs[p, t + 1, q]` is the cost of threshold t in partition p for query q. A threshold of t
    uses t + 1 units, and the full budget of distance + 1 units must be allocated.
    """
    _, levels, queries = costs.shape
    min_costs = np.full((levels, queries), np.inf)
    min_costs[0] = 0
    choices = []
    for part_costs in costs:
        options = [
            min_costs[budget::-1] + part_costs[: budget + 1] for budget in range(levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(queries, levels - 1)
    thresholds = []
    for choice in reversed(choices):
        units = choice[remaining, np.arange(queries)]
        thresholds.append(units - 1)
        remaining = remaining - units
    return np.array(thresholds[::-1]), min_costs[-1]


def group_correlated_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Build partitions of near-equal width by greedily adding the most correlated bit to each."""
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining in range(parts, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(sorted(group))
    return groups


def _compute_bit_correlation(fingerprints: DataFrame, total: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((BITS, BITS))
        for batch in batches:
            bits = to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(BITS * BITS), "count": cooccurrence.ravel()}
        )

    counts = fingerprints.mapInArrow(
        count_bit_pairs, "cell long, count double"
    ).groupBy("cell")
    p_joint = (
        np.array([n for _, n in sorted(counts.sum("count").collect())]).reshape(
            BITS, -1
        )
        / total
    )
    covariance = p_joint - np.outer(p_joint.diagonal(), p_joint.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _choose_partitions(
    fingerprints: DataFrame, total: int, distance: int
) -> list[_BitPartition]:
    """Choose the lowest-cost bit partitioning. Larger tables get fewer, wider partitions."""
    correlation = _compute_bit_correlation(fingerprints, total)

    def build_partitions(parts: int) -> list[_BitPartition]:
        groups = group_correlated_bits(correlation, parts)
        return [_BitPartition(bits, total / 2 ** len(bits)) for bits in groups]

    def estimate_cost(partitions: list[_BitPartition]) -> float:
        costs = np.array(
            [part.costs(np.zeros(1, np.int64), distance) for part in partitions]
        )
        return allocate_thresholds(costs)[1][0] + PROBE_COST * len(partitions)

    return min(
        map(build_partitions, range(distance // 2 + 1, distance + 2)), key=estimate_cost
    )


def _build_inverted_index(
    fingerprints: DataFrame, partitions: Sequence[_BitPartition], *extra_cols: str
) -> DataFrame:
    keys = array(
        *(col("fingerprint").bitwiseAND(_bitmask(part.bits)) for part in partitions)
    )
    return fingerprints.select(
        "fingerprint", posexplode(keys).alias("part", "key"), *extra_cols
    )


def _with_largest_buckets(
    fingerprints: DataFrame, partitions: list[_BitPartition]
) -> list[_BitPartition]:
    sizes = (
        _build_inverted_index(fingerprints, partitions).groupBy("part", "key").count()
    )
    largest = sizes.filter(col("count") > PROBE_COST).orderBy(
        desc("count"), "part", "key"
    )
    stats = np.array(sorted(largest.limit(KNOWN_BUCKETS).collect()), np.int64).reshape(
        -1, 3
    )
    stats_by_part = [
        stats[stats[:, 0] == part_idx] for part_idx in range(len(partitions))
    ]
    return [
        part._replace(keys=rows[:, 1].copy(), sizes=rows[:, 2]) if len(rows) else part
        for part, rows in zip(partitions, stats_by_part)
    ]


def _assign_thresholds(
    fingerprints: DataFrame, partitions: Sequence[_BitPartition], distance: int
) -> DataFrame:
    """Assign `thresholds` per fingerprint, setting `crowded` if meet-in-the-middle is cheaper."""

    def allocate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = np.array([part.costs(values, distance) for part in partitions])
            thresholds, min_cost = allocate_thresholds(costs)
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(partitions)
            lists = pa.ListArray.from_arrays(
                offsets, thresholds.T.ravel().astype(np.int32)
            )
            crowded = min_cost > _meet_in_the_middle_cost(distance)
            yield pa.record_batch(
                {"fingerprint": values, "thresholds": lists, "crowded": crowded}
            )

    return fingerprints.mapInArrow(
        allocate, "fingerprint long, thresholds array<int>, crowded boolean"
    )


def _probe_buckets(
    queries: DataFrame,
    fingerprints: DataFrame,
    partitions: Sequence[_BitPartition],
    distance: int,
) -> DataFrame:
    """Probe every bucket within a query's thresholds and verify candidates by Hamming distance."""
    ball_masks = [
        [
            _hamming_ball_masks(part.bits, radius)
            for radius in range(part.widest_radius(distance) + 1)
        ]
        for part in partitions
    ]
    mask_lookup = constant_array(ball_masks, "array<array<bigint>>")
    masks = get(get(mask_lookup, "part"), get("thresholds", "part"))
    probes = _build_inverted_index(queries, partitions, "thresholds").withColumn(
        "flip", explode(masks)
    )
    probes = probes.select(
        col("fingerprint").alias("query"),
        "part",
        col("key").bitwiseXOR(col("flip")).alias("key"),
    )
    hamming_distance = bit_count(col("query").bitwiseXOR(col("fingerprint")))
    candidates = probes.join(
        _build_inverted_index(fingerprints, partitions), ["part", "key"]
    )
    return candidates.filter(hamming_distance.between(1, distance)).select(
        "query", "fingerprint"
    )


def _meet_in_the_middle(crowded: DataFrame, distance: int) -> DataFrame:
    """Link the `crowded` fingerprints into exact components at a fixed cost per fingerprint.

    Two fingerprints are within the distance if and only if some value is within ceil(distance / 2)
    of one and floor(distance / 2) of the other. Each fingerprint that generates a value is linked
    to the minimum fingerprint within the smaller radius of it, which avoids enumerating all pairs.
    """
    masks = constant_array(
        _hamming_ball_masks(range(BITS), (distance + 1) // 2), "bigint"
    )
    variants = crowded.select("fingerprint", posexplode(masks).alias("place", "flip"))
    variants = variants.withColumn("value", col("fingerprint").bitwiseXOR(col("flip")))
    inner_match = when(
        col("place") < _hamming_ball_size(BITS, distance // 2), col("fingerprint")
    )
    min_match = F.min(inner_match).over(Window.partitionBy("value")).alias("lowest")
    return variants.select(min_match, "fingerprint").filter(
        col("lowest") != col("fingerprint")
    )


def find_hamming_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return `low`, `high` edges with the same components as all pairs within `distance` bits.

    `fingerprints` must be a materialised DataFrame of distinct `fingerprint` values.
    """
    if not 0 <= distance <= 6:
        raise ValueError("the distance must be from 0 to 6 bits")
    fingerprints = fingerprints.select("fingerprint")
    total = fingerprints.count()
    if total < 2 or distance == 0:
        return (
            fingerprints.limit(0)
            .select("fingerprint", "fingerprint")
            .toDF("low", "high")
        )
    partitions = _with_largest_buckets(
        fingerprints, _choose_partitions(fingerprints, total, distance)
    )
    plans = materialize(
        _assign_thresholds(fingerprints, partitions, distance), "probe-plans"
    )
    links = _probe_buckets(
        plans.filter(~col("crowded")), fingerprints, partitions, distance
    )
    links = links.union(_meet_in_the_middle(plans.filter("crowded"), distance))
    cols = links.columns
    return links.select(
        least(*cols).alias("low"), greatest(*cols).alias("high")
    ).distinct()
