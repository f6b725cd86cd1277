"""Test market basket analysis against brute-force enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.support import (
    assert_rows_equal,
    timestamp_after,
    dated_sales,
    create_df,
    collect_sorted_rows,
)
from tillhouse.operators import baskets
from tillhouse.operators.graph import connected_components
from tillhouse.schemas import BIGINT, schema_of


def create_basket_slices(spark, contents, slice_size):
    sales = [
        {
            "client_id": i % 7,
            "timestamp": timestamp_after(days=i // 7),
            "produit_id": product_id,
        }
        for i, basket in enumerate(contents)
        for product_id in [*basket, basket[0], None]
    ]
    return baskets.basket_slices(
        dated_sales(spark, sales + [{"client_id": None}]), slice_size
    )


def count_subsets(contents, *sizes):
    return Counter(
        subset
        for basket in contents
        for n in sizes
        for subset in combinations(sorted(basket), n)
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(6)
    return [rng.sample(range(5, 20), size) for size in [1, 2, 6, 9, 12, 15] * 10]


@pytest.mark.parametrize("slice_size", [4, baskets.SLICE_SIZE])
def test_product_affinity_is_independent_of_slice_size(spark, contents, slice_size):
    item_counts = count_subsets(contents, 1)
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[a,],
            item_counts[b,],
            pair_count * len(contents) / (item_counts[a,] * item_counts[b,]),
        )
        for (a, b), pair_count in count_subsets(contents, 2).items()
    ]
    assert_rows_equal(
        collect_sorted_rows(
            baskets.product_affinity(create_basket_slices(spark, contents, slice_size))
        ),
        expected,
    )


def test_frequent_bundles_returns_all_frequent_itemsets(spark, contents):
    expected = [
        (",".join(map(str, subset)), len(subset), count)
        for subset, count in count_subsets(contents, 2, 3, 4).items()
        if count >= 15
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert len(expected) < len(count_subsets(contents, 2, 3, 4))
    actual = baskets.frequent_bundles(
        create_basket_slices(spark, contents, 4), min_share=Fraction(1, 4)
    )
    assert_rows_equal(collect_sorted_rows(actual), expected)


def test_counts_large_baskets_without_enumerating_subsets(spark):
    # The two large baskets each have more than a billion subsets of size four.
    contents = [list(range(400))] * 2 + [[n] for n in range(400)] + [[1, 20, 300, 399]]
    actual = baskets.frequent_bundles(
        create_basket_slices(spark, contents, baskets.SLICE_SIZE)
    )
    expected = count_subsets([[1, 20, 300, 399]], 2, 3, 4)
    assert_rows_equal(
        collect_sorted_rows(actual),
        [(",".join(map(str, ids)), len(ids), 3) for ids in expected],
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    shuffled = random.Random(7).sample(range(1000, 1200), 200)
    star_edges = [(5000, leaf) for leaf in range(4000, 4300)]
    edges = [
        *pairwise(range(200)),
        *pairwise(shuffled),
        *star_edges,
        (9, 8),
        (9000, 9000),
    ]
    graph = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], schema_of(a=BIGINT, b=BIGINT)
    )
    components = [range(200), shuffled, [*range(4000, 4300), 5000]]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_rows_equal(collect_sorted_rows(connected_components(graph)), expected)


def test_product_families_keeps_edges_at_pruning_threshold(spark):
    # Product 2 has exactly 1/20 the support of product 1; the ratio of 4 to 3 is just below that.
    contents = [[1, 2]] * 2 + [[1]] * 38 + [[3, 4]] * 2 + [[3]] * 39 + [[5, 6]]
    families = baskets.product_families(create_basket_slices(spark, contents, 4))
    assert collect_sorted_rows(families) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]
