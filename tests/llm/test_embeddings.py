import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    create_embeddings_df,
    reference_connected_components,
    records,
    read_sample_table,
)
from tests.support import get_dataset_dir
from tillhouse.llm import embedding_dedup, nearest, queries
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.neighbour_descent import (
    Descent,
    run_nn_descent,
    label_connected_components,
)
from tillhouse.llm.small_world import build_layers, search_layers
from tillhouse.llm.vectors import encode

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def generate_vector_cluster(rng, size, spread, dimension=32):
    """Generate vectors with varying norms, clustered around a random direction."""
    vectors = rng.normal(size=dimension) + spread * rng.normal(size=(size, dimension))
    return (vectors * rng.uniform(0.5, 2, (size, 1))).astype(np.float32)


def generate_near_threshold_pairs(rng, num_pairs, dimension=64):
    """Generate independent vector pairs, each with a cosine similarity just above 0.98."""
    base, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, dimension, 2)))[
        0
    ].transpose(2, 0, 1)
    rotated = 0.9801 * base + math.sqrt(1 - 0.9801**2) * orthogonal
    return np.concatenate([base, rotated]).astype(np.float32)


def brute_force_links(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def embeddings_from_arrays(spark, vectors, labels):
    return create_embeddings_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )


def test_groups_match_brute_force_for_pairs_clusters_duplicates_and_chains(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    angles = np.linspace(0, 1.5, 250)
    arc = np.pad(np.c_[np.cos(angles), np.sin(angles)], ((0, 0), (0, 30))).astype(
        np.float32
    )
    clusters = [
        generate_vector_cluster(rng, size, 0.1)
        for size in [1] * 300 + [2] * 60 + [12, 25]
    ]
    clusters += [
        generate_vector_cluster(rng, 200, 0.11),
        generate_vector_cluster(rng, 80, 0.01),
        arc,
        arc[:3].repeat(40, axis=0),
    ]
    vectors = np.concatenate(clusters)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = brute_force_links(vectors, labels)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    groups = embedding_groups(
        embeddings_from_arrays(spark, vectors, labels), Descent(leaf_size=128)
    )
    assert sorted(groups.vectors.collect()) == expected
    assert groups.recall == 1


def test_near_threshold_pairs_are_classified_exactly(spark):
    rng = np.random.default_rng(5)
    rows = []
    for pair_id in range(80):
        base, orthogonal = np.linalg.qr(rng.normal(size=(24, 2)))[0].T
        angle = math.acos(0.98) + (-1) ** pair_id * 10.0 ** -(2 + pair_id // 10)
        rotated = math.cos(angle) * base + math.sin(angle) * orthogonal
        rows += [
            (2 * pair_id, base.tolist(), pair_id),
            (2 * pair_id + 1, rotated.tolist(), pair_id),
        ]
    actual = records(
        embedding_groups(create_embeddings_df(spark, rows, pa.float64())).vectors
    )
    assert {row["vec_id"]: row["n_links"] for row in actual} == {
        n: n // 2 % 2 for n in range(160)
    }


def test_nn_descent_finds_links_missing_from_initial_neighbour_lists(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate(
        [generate_vector_cluster(rng, 20, 0.05) for _ in range(10)]
    )
    labels = np.zeros(200, int)
    embeddings_df = embeddings_from_arrays(spark, vectors, labels)
    nodes_df = encode(
        embeddings_df.selectExpr("vec_id AS node", "embedding", "0L AS block")
    )
    graph_df = run_nn_descent(nodes_df, Descent(neighbours=4, trees=3, leaf_size=5))
    # Initialization from the tree leaves covers at most 12 of a node's 19 links.
    num_links = graph_df.filter(col("similarity") >= 0.98).count()
    assert num_links > 0.9 * brute_force_links(vectors, labels).sum()


def test_audit_reports_true_recall_of_undersized_forest(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([generate_vector_cluster(rng, 2, 0.1) for _ in range(200)])
    labels = np.zeros(400, int)
    with pytest.warns(UserWarning, match="of their links"):
        low_recall_config = Descent(trees=1, leaf_size=2)
        groups = embedding_groups(
            embeddings_from_arrays(spark, vectors, labels),
            low_recall_config,
            max_forests=2,
        )
    num_links = sum(row["n_links"] for row in records(groups.vectors))
    assert groups.recall == pytest.approx(
        num_links / brute_force_links(vectors, labels).sum()
    )


def test_single_forest_finds_isolated_pairs_in_block_with_many_leaves(spark):
    vectors = generate_near_threshold_pairs(np.random.default_rng(6), 800)
    embeddings_df = embeddings_from_arrays(spark, vectors, np.zeros(1600, int))
    groups = embedding_groups(embeddings_df, Descent(leaf_size=2), max_forests=1)
    assert sorted(groups.vectors.collect()) == [
        (n, 1, n % 800, n < 800) for n in range(1600)
    ]


def test_tree_count_increases_with_block_size():
    tree_counts = [Descent().trees_for(1000**power) for power in range(1, 5)]
    assert tree_counts[0] == 8 and (np.diff(tree_counts) > 0).all()


def test_audit_sample_grows_until_it_includes_rare_pairs(spark):
    rng = np.random.default_rng(7)
    vectors = np.concatenate(
        [generate_near_threshold_pairs(rng, 15), rng.normal(size=(3000, 64))]
    )
    embeddings_df = embeddings_from_arrays(spark, vectors, np.zeros(len(vectors), int))
    with pytest.warns(UserWarning, match="of their links"):
        groups = embedding_groups(
            embeddings_df, Descent(trees=1, leaf_size=8), audit_rows=8, max_forests=1
        )
    num_links = sum(row["n_links"] for row in records(groups.vectors))
    assert groups.recall == pytest.approx(num_links / 30)


def test_large_cluster_does_not_mask_missed_pairs_in_audit(spark):
    dense_degrees = dict.fromkeys(range(4, 1004), 999)
    audit = embedding_dedup._RecallAudit(
        sparse=dict.fromkeys(range(4), 1), crowded=dense_degrees
    )
    link_counts_df = spark.createDataFrame(
        [(0, 1), (1, 1), *dense_degrees.items()], "node long, links long"
    )
    assert embedding_dedup._estimate_recall(link_counts_df, audit) == 0.5


def test_recall_is_null_without_links_to_audit(spark, tmp_path):
    embeddings_df = embeddings_from_arrays(spark, np.eye(5), np.zeros(5, int))
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert dict(result_df.dtypes)["audited_recall"] == "double"
    assert [row["audited_recall"] for row in records(result_df)] == [None] * 5


def test_local_connected_components_match_reference():
    rng = np.random.default_rng(3)
    nodes, (src, dst) = rng.permutation(500) * 7, rng.integers(0, 500, (2, 400))
    expected = reference_connected_components(nodes, zip(nodes[src], nodes[dst]))
    assert label_connected_components(nodes, src, dst).tolist() == [
        expected[node] for node in nodes
    ]


def test_grouping_handles_edge_case_vectors(spark):
    rows = [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, 100)]
    rows += [(1, [1e200, 1e200], 1), (2, [1e-200, 1e-200], 1), (2, [1e-200, 1e-200], 1)]
    rows += [(None, [3.0, 3.0], 1), (4, [1.0, 1.0], None), (5, [1.0, 1.0], None)]
    rows += [(6, [1.0, 1.0], 2), (7, [1.0, 1.0, 0.0], 1)]
    actual = embedding_groups(
        create_embeddings_df(spark, rows, pa.float64())
    ).vectors.collect()
    singleton_rows = [(n, 0, n, True) for n in (4, 5, 6, 7, *range(100, 112))]
    linked_rows = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(singleton_rows + linked_rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    assert embedding_groups(empty_df).vectors.count() == 0
    result_df = nearest.search(nearest.build_index(empty_df), empty_df, k=3)
    assert (
        result_df.count() == 0
        and nearest.measure_recall(result_df, empty_df, empty_df, k=3) == 1
    )


def test_sample_neighbour_scores_and_reported_recall_match_brute_force(spark):
    sample_rows = sorted(
        read_sample_table("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in sample_rows])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    neighbours = defaultdict(list)
    rows = records(
        queries.nearest_neighbours(spark, get_dataset_dir("sf0.1")).orderBy("rank")
    )
    for row in rows:
        neighbours[row["query_id"]].append(row["vec_id"])
        assert row["rank"] == len(neighbours[row["query_id"]])
        assert row["score"] == pytest.approx(
            scores[row["query_id"], row["vec_id"]], abs=1e-13
        )
    assert {q: len(ids) for q, ids in neighbours.items()} == dict.fromkeys(
        range(0, len(sample_rows), 20), 20
    )
    assert all((np.diff(scores[q, ids]) <= 0).all() for q, ids in neighbours.items())
    recall = np.mean(
        [np.isin(ids, np.argsort(-scores[q])[:20]) for q, ids in neighbours.items()]
    )
    assert recall >= 0.95 and rows[0]["audited_recall"] == pytest.approx(recall)


def test_narrow_beam_search_finds_top_inner_products_with_varying_norms():
    rng = np.random.default_rng(4)
    vectors = rng.permutation(
        np.concatenate([generate_vector_cluster(rng, 100, 1.0, 16) for _ in range(30)])
    )
    layers = build_layers(vectors, links=8, beam=48)
    assert [len(layer) for layer in layers] == [3000, 375, 46, 5]
    query_vectors = rng.normal(size=(100, 16)).astype(np.float32)
    approx_top_k = search_layers(vectors, layers, query_vectors, beam=40)[:, :10]
    exact_top_k = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(approx_top_k, exact_top_k)
            ]
        )
        > 0.9
    )


def test_search_handles_invalid_vectors_ties_and_few_candidates_across_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "QUERY_BLOCK_ROWS", 2)
    rows = [(n, vector, None) for n, vector in enumerate(INVALID_VECTORS, -10)]
    rows += [(n, [1.0, 0.0], None) for n in [*range(10, 60), 11]]
    rows += [(1, [2.0, 0.0], 1), (2, [-1.0, 1.0], 1), (None, [9.0, 9.0], 1)]
    rows += [(3, [1.0, 1.0, 1.0], 1), (4, [0.0, 0.0, -2.0], 1)]
    embeddings_df = create_embeddings_df(spark, rows)
    query_df = embeddings_df.filter("vec_id < 2 OR vec_id IN (3, 11) OR vec_id IS NULL")
    result_df = nearest.search(
        nearest.build_index(embeddings_df, shards=2), query_df, k=3
    )
    assert sorted(result_df.collect()) == [
        *((1, rank, 9 + rank, 2.0) for rank in (1, 2, 3)),
        (3, 1, 4, -2.0),
        (11, 1, 1, 2.0),
        (11, 2, 10, 1.0),
        (11, 3, 12, 1.0),
    ]
    assert nearest.measure_recall(result_df, embeddings_df, query_df, k=3) == 1
