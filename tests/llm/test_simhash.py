import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    reference_connected_components,
    make_edge_case_rows,
    records,
    read_sample_table,
)
from tests.support import get_dataset_dir
from tillhouse.llm import pigeonhole, queries
from tillhouse.llm.simhash import drop_near_duplicates, find_simhash_groups


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if hamming_distance(a, b) <= distance
    }


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_sample_groups_match_brute_force(spark):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_sample_table("documents")
    }
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 2
    )
    group_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", group_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    actual = queries.simhash_duplicates(spark, get_dataset_dir("sf0.01")).collect()
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_components_match_brute_force_for_dense_and_sparse_fingerprints(
    spark, monkeypatch, distance
):
    """A low probe cost makes this small table count as dense enough to exercise every code path."""
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1 if distance < 3 else 0.05)
    rng = random.Random(distance)

    def flip_random_bits(fingerprint, num_flips, bits=64):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(bits), num_flips))

    dense_base, skewed_base, chain_tail = (rng.getrandbits(64) for _ in range(3))
    values = {flip_random_bits(dense_base, rng.randint(2, 5)) for _ in range(1200)}
    values |= {
        flip_random_bits(skewed_base, rng.randint(1, 9), bits=24) for _ in range(300)
    }
    values |= {
        chain_tail := flip_random_bits(chain_tail, rng.randint(1, distance + 1))
        for _ in range(200)
    }
    fingerprints = np.array(list(values), np.uint64).view(np.int64).tolist()

    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = set(
        map(tuple, pigeonhole.find_hamming_links(fingerprints_df, distance).collect())
    )
    expected = find_pairs_within_distance(fingerprints, distance)
    assert edges <= expected
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1) ** 2
    thresholds, cost = pigeonhole.allocate_thresholds(costs)
    allocations = [units for units in product(range(5), repeat=3) if sum(units) == 4]
    assert cost == pytest.approx(
        np.min([costs[range(3), a].sum(axis=0) for a in allocations], axis=0)
    )
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    recomputed_cost = np.take_along_axis(costs, thresholds[:, None] + 1, 1).sum(axis=0)[
        0
    ]
    assert recomputed_cost == pytest.approx(cost)


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = pigeonhole.group_correlated_bits(
        -0.5 * (cluster_ids[:, None] == cluster_ids), parts=4
    )
    assert sorted(groups) == [list(range(first_bit, 64, 4)) for first_bit in range(4)]


def test_assigns_fingerprint_and_group_to_every_edge_case_row(spark):
    fingerprints = [
        (row["doc_id"], reference_simhash(row["text"])) for row in make_edge_case_rows()
    ]

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other == value and doc_id is not None
            ),
            default=None,
        )

    rows = find_simhash_groups(documents(spark, make_edge_case_rows())).collect()
    actual = Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in rows
    )
    assert actual == Counter(
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_rows = records(drop_near_duplicates(docs))
    assert all(row in records(docs) for row in deduplicated_rows)
    distinct_fingerprints = {
        reference_simhash(row["text"]) for row in make_edge_case_rows()
    }
    assert sorted(
        reference_simhash(row["text"]) for row in deduplicated_rows
    ) == sorted(distinct_fingerprints)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
