"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Nodes arrive in random order, and each layer contains the first 1/`links` of the layer below. A
layer is an adjacency array with one row per node, padded with -1. Similarity is the inner product.
Queries traverse the graph in batches so that the search is vectorized with NumPy.
"""

from collections.abc import Sequence

import numpy as np

_QUERY_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 8
# Small enough that a batch's gathered vectors fit in the CPU cache.
_GATHER_BATCH_SIZE = 16
# Sentinel for an empty slot: it sorts last, decodes to node -1 and counts as expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _GATHER_BATCH_SIZE)
        for start in range(0, num_rows, _GATHER_BATCH_SIZE)
    ]


def _products(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the inner products of each query with the vectors in its row of `nodes`."""
    products = np.empty(nodes.shape, np.float32)
    for batch in _batch_slices(len(nodes)):
        products[batch] = (vectors.take(nodes[batch], 0) @ queries[batch, :, None])[
            ..., 0
        ]
    return products


def _encode_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack nodes into int64s that sort nearest first: 32-bit score, 31-bit node, expanded flag."""
    bits = (-scores).view(np.int32)
    sort_key = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return np.where(
        nodes < 0, _EMPTY_ENTRY, sort_key.astype(np.int64) << 32 | nodes << 1
    )


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Search a layer from `candidates` for each query's `beam` nearest nodes, nearest first."""
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    visited[:, 0] = True
    best = np.full((len(queries), beam), _EMPTY_ENTRY)
    active_rows = np.arange(len(queries))
    while len(active_rows):
        candidates = np.sort(candidates.reshape(len(active_rows), -1), axis=1)
        flat_indices = candidates + (active_rows[:, None] * visited.shape[1] + 1)
        is_visited = visited.take(flat_indices)
        is_visited[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
        visited.ravel()[flat_indices] = True
        candidates = np.sort(np.where(is_visited, -1, candidates), axis=1)[
            :, is_visited.sum(axis=1).min() :
        ]

        new_entries = _encode_entries(
            _products(vectors, candidates, queries[active_rows]), candidates
        )
        top_k = np.sort(np.hstack([best[active_rows], new_entries]), axis=1)[:, :beam]
        frontier = np.sort(np.where(top_k & 1, _EMPTY_ENTRY, top_k), axis=1)[
            :, :_EXPANSIONS_PER_STEP
        ]
        best[active_rows] = top_k | (top_k <= frontier[:, -1:])

        is_active = frontier[:, 0] != _EMPTY_ENTRY
        active_rows = active_rows[is_active]
        nodes = _decode_nodes(frontier[is_active])
        candidates = layer[np.where(nodes < 0, nodes[:, :1], nodes)]
    return _decode_nodes(best)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select `count` neighbours per node, ranking last those closer to a selected neighbour."""
    scores = _products(vectors, candidates, vectors[nodes])
    order = np.argsort(np.where(candidates < 0, np.inf, -scores), axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    dominates = np.empty((*candidates.shape, candidates.shape[1]), bool)
    for batch in _batch_slices(len(candidates)):
        batch_vectors = vectors.take(candidates[batch], 0)
        dominates[batch] = (
            batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
            > scores[batch, None, :]
        )
    pruned = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        pruned[:, rank + 1 :] |= ~pruned[:, rank, None] & dominates[:, rank, rank + 1 :]
    return np.take_along_axis(
        candidates, np.argsort(pruned, axis=1, kind="stable")[:, :count], 1
    )


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray, links: int
) -> None:
    """Link the neighbours of new nodes back to them, pruning adjacency rows that overflow."""
    sources = np.repeat(new_nodes, links)
    targets = layer[new_nodes, :links].ravel()
    sources = sources[targets >= 0]
    targets = targets[targets >= 0]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", vectors[sources], vectors[targets]), targets)
    )
    nodes, first_index, row = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    candidates = np.pad(layer[nodes], ((0, 0), (0, links)), constant_values=-1)
    slot = (candidates >= 0).sum(axis=1)[row] + np.arange(len(row)) - first_index[row]
    in_bounds = slot < candidates.shape[1]
    candidates[row[in_bounds], slot[in_bounds]] = sources[order][in_bounds]

    max_degree = layer.shape[1]
    layer[nodes] = candidates[:, :max_degree]
    overflow_rows = np.flatnonzero(candidates[:, max_degree] >= 0)
    for batch in np.split(
        overflow_rows, range(_QUERY_BATCH_SIZE, len(overflow_rows), _QUERY_BATCH_SIZE)
    ):
        layer[nodes[batch]] = _select_diverse_neighbours(
            vectors, nodes[batch], candidates[batch], max_degree
        )


def build_layers(vectors: np.ndarray, links: int, beam: int) -> list[np.ndarray]:
    """Build the HNSW layers and return them bottom layer first.

    Nodes are inserted in batches of increasing size, with `links` neighbours per node. The last
    slot of each bottom-layer row links to the next node, so every node is reachable.
    """
    sizes = [len(vectors)]
    while sizes[-1] >= 2 * links:
        sizes.append(sizes[-1] // links)
    layers = [np.full((size, 2 * links + 1), -1, np.int32) for size in sizes]
    start = 1
    while start < len(vectors):
        end = min(
            start + min(start // 4 + 1, _QUERY_BATCH_SIZE),
            *(size for size in sizes if size > start)
        )
        new_nodes = np.arange(start, end)
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for layer in (layer[:, :-1] for layer in reversed(layers)):
            in_layer = end <= len(layer)
            candidates = _beam_search(
                vectors,
                layer[:start],
                vectors[new_nodes],
                candidates,
                beam if in_layer else 1,
            )
            if in_layer:
                layer[new_nodes, :links] = _select_diverse_neighbours(
                    vectors, new_nodes, candidates, links
                )
                _add_reverse_links(vectors, layer, new_nodes, links)
        start = end
    layers[0][:, -1] = np.roll(np.arange(len(vectors)), -1)
    return layers


def search_layers(
    vectors: np.ndarray, layers: Sequence[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's `beam` approximate nearest neighbours, nearest first, padded with -1."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for layer in reversed(layers[1:]):
        entry_points = _beam_search(
            vectors, layer, queries, entry_points, _EXPANSIONS_PER_STEP
        )
    return _beam_search(vectors, layers[0], queries, entry_points, beam)
