"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

Random projection trees initialise each node's neighbour list. Local joins over each node's forward
and reverse neighbours then refine the lists until convergence. A list that fills up with links is
enlarged. Vectors are shuffled and compared as quantised codes with one byte per component.

A graph row has `node`, `other` and `similarity` columns. A row with a null similarity is a
connectivity edge (`tie`): it only records that a path of links connects the two nodes. These edges
are never dropped, so a link evicted from both lists still counts towards the connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.vectors import split_by_dimension, decode_vectors
from tillhouse.session import materialize

_SIGNATURE_BITS = 48
_MIN_TREES = 8
_CANDIDATE_SCHEMA = "node long, other long, similarity double"


@dataclass(frozen=True)
class Descent:
    """NN-descent settings for finding links: pairs with cosine similarity of at least `threshold`.

    A neighbour list starts with capacity `neighbours` and can grow to `max_neighbours`; a node with
    that many links is saturated. Candidates must lie within `reach` times the threshold angle, as
    more distant ones lead to no links. The forest has `trees` trees with up to `leaf_size` nodes
    per leaf, and shuffles the codes once per tree. If `trees` is None, it is chosen so that a pair
    at the threshold shares no leaf with probability at most `miss_chance`. The descent converges
    when an iteration finds no new link and the fraction of new edges is at most `settled`.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 32
    reach: float = 4.0
    trees: int | None = None
    leaf_size: int = 512
    settled: float = 0.01
    miss_chance: float = 1e-4

    def __post_init__(self) -> None:
        if (
            not -1 < self.threshold < 1
            or not 1 <= self.neighbours <= self.max_neighbours
        ):
            raise ValueError(
                "need -1 < threshold < 1 and 1 <= neighbours <= max_neighbours"
            )
        if not 0 < self.miss_chance < 1 or self.leaf_size < 2:
            raise ValueError("need 0 < miss_chance < 1 and leaf_size >= 2")

    def cosine_at(self, multiple: float) -> float:
        """Return the cosine of a multiple of the threshold angle."""
        return math.cos(min(multiple * math.acos(self.threshold), math.pi))

    def widened(self, margin: float) -> "Descent":
        """Return settings with a threshold angle `margin` radians wider and the same radius."""
        angle = math.acos(self.threshold)
        widened_angle = min(angle + margin, math.pi)
        threshold = max(math.cos(widened_angle), math.nextafter(-1, 0))
        return replace(
            self, threshold=threshold, reach=self.reach * angle / widened_angle
        )

    def trees_for(self, block_size: int) -> int:
        """Return the tree count that meets `miss_chance` for a pair with no common neighbour.

        If the first `depth` hyperplanes do not separate a pair, its gap in the tree's sort order is
        at most the cell size, and it shares a leaf unless a leaf boundary falls in that gap. This
        assumes each hyperplane halves a cell; vectors confined to a narrow cone need more trees.
        """
        # Beyond a right angle a large block has no isolated pairs.
        p_same_side = max(1 - math.acos(self.threshold) / math.pi, 0.5)
        depth = np.arange(_SIGNATURE_BITS + 1)
        p_split = p_same_side**depth * np.where(
            depth < _SIGNATURE_BITS, 1 - p_same_side, 1
        )
        p_same_leaf = np.maximum(1 - (1 + block_size / 2.0**depth) / self.leaf_size, 0)
        num_trees = math.log(self.miss_chance) / math.log1p(-(p_split @ p_same_leaf))
        return max(math.ceil(num_trees), _MIN_TREES)


def split_batch_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into runs of consecutive rows with the same `block`."""
    blocks = batch["block"].to_numpy()
    boundaries = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
    return (batch.slice(a, b - a) for a, b in zip(boundaries, boundaries[1:]) if a < b)


def label_connected_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with its component's minimum ID, given edges as indices `src` and `dst`."""
    order = np.argsort(nodes)
    labels = np.argsort(order)
    while (unmerged := labels[src] != labels[dst]).any():
        edge_labels = np.sort([labels[src[unmerged]], labels[dst[unmerged]]], axis=0)
        np.minimum.at(labels, order[edge_labels[1]], edge_labels[0])
        while (labels[order[labels]] != labels).any():
            labels = labels[order[labels]]
    return nodes[order[labels]]


def _local_join(members: pa.RecordBatch, settings: Descent) -> pa.RecordBatch:
    """Compare all pairs in a group; return each node's top candidates and connectivity edges."""
    vectors = decode_vectors(members["code"])
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    min_cosine = min(settings.cosine_at(settings.reach), settings.threshold)
    rows = np.flatnonzero(similarity.max(axis=1) >= min_cosine)
    nodes = members["node"].to_numpy()[rows]
    similarity = similarity[np.ix_(rows, rows)]

    adjacency = similarity >= settings.threshold
    link_counts = adjacency.sum(axis=1)
    capacity = np.where(
        link_counts < settings.neighbours, settings.neighbours, 2 * link_counts
    )
    top_k = np.argsort(-similarity, axis=1)[:, : settings.max_neighbours]
    fits = np.arange(top_k.shape[1]) < capacity[:, None]
    src, rank = np.nonzero(
        fits & (np.take_along_axis(similarity, top_k, 1) >= min_cosine)
    )
    dst = top_k[src, rank]

    roots = label_connected_components(nodes, *np.nonzero(adjacency))
    non_root = roots != nodes
    return pa.record_batch(
        {
            "node": np.concatenate([nodes[src], nodes[non_root]]),
            "other": np.concatenate([nodes[dst], roots[non_root]]),
            "similarity": pa.concat_arrays(
                [pa.array(similarity[src, dst]), pa.nulls(non_root.sum(), pa.float64())]
            ),
        }
    )


def _generate_forest_candidates(
    nodes: DataFrame, settings: Descent, seed: int
) -> DataFrame:
    """Generate candidate edges between nodes that share a random projection tree leaf.

    Sorting by random hyperplane signature orders a tree's leaves from left to right. Splitting
    that order into even chunks bounds the leaf size, however large or dense a block is.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_dimension(batches, "code"):
            vectors = decode_vectors(batch["code"])
            for tree in range(settings.trees):
                rng = np.random.default_rng([seed, tree])
                sign_bits = (
                    vectors @ rng.standard_normal((vectors.shape[1], _SIGNATURE_BITS))
                    > 0
                )
                path = sign_bits @ 2 ** np.arange(_SIGNATURE_BITS)
                block = batch["block"].to_numpy() ^ tree
                yield pa.record_batch(
                    {
                        "block": block,
                        "path": path,
                        "node": batch["node"],
                        "code": batch["code"],
                    }
                )

    def join_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in split_batch_by_block(batch):
                size = math.ceil(
                    run.num_rows / math.ceil(run.num_rows / settings.leaf_size)
                )
                for start in range(0, run.num_rows, size):
                    yield _local_join(run.slice(start, size), settings)

    schema = "block long, path long, node long, code binary"
    sort_keys = ("block", "path", "node")
    signatures = nodes.select("block", "node", "code").mapInArrow(
        compute_signatures, schema
    )
    leaves = signatures.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return leaves.mapInArrow(join_leaves, _CANDIDATE_SCHEMA)


def _generate_neighbour_candidates(
    graph: DataFrame, nodes: DataFrame, settings: Descent
) -> DataFrame:
    """Generate candidate edges between the neighbours of every pivot that has a new edge.

    Pivots with many reverse neighbours are salted into slices. Saturated pivots are skipped
    because their neighbourhoods are compared exactly afterwards.
    """
    edges = graph.filter(col("similarity").isNotNull())
    forward = edges.select(
        col("node").alias("pivot"), col("other").alias("node"), "fresh", "saturated"
    )
    reverse = edges.select(col("other").alias("pivot"), "node", "fresh", lit(False))
    adjacency = forward.withColumn("own", lit(True)).union(
        reverse.withColumn("own", lit(False))
    )
    is_active = (
        bool_or("fresh") & ~bool_or("saturated") & (F.min("node") < F.max("node"))
    )
    pivots = adjacency.groupBy("pivot").agg(
        is_active.alias("due"), ceil(count("*") / settings.leaf_size).alias("slices")
    )
    hashed_slice = array(pmod(xxhash64("node"), "slices") + 1)
    slices = when(col("own"), sequence(lit(1), "slices")).otherwise(hashed_slice)
    members = (
        adjacency.join(pivots.filter("due"), "pivot")
        .select("pivot", explode(slices).alias("slice"), "node")
        .distinct()
        .join(nodes.select("node", "code"), "node")
    )

    def join_group(table: pa.Table) -> pa.Table:
        [batch] = table.sort_by("node").combine_chunks().to_batches()
        return pa.Table.from_batches([_local_join(batch, settings)])

    return members.groupBy("pivot", "slice").applyInArrow(join_group, _CANDIDATE_SCHEMA)


def _merge(
    graph: DataFrame | None, candidates: DataFrame, settings: Descent
) -> DataFrame:
    """Merge in candidates and keep each node's top neighbours, growing lists full of links."""
    edges = candidates.withColumn("fresh", lit(True))
    if graph is not None:
        edges = edges.union(graph.select("node", "other", "similarity", lit(False)))
    edges = edges.groupBy("node", "other", isnull("similarity").alias("tie")).agg(
        F.max("similarity").alias("similarity"), bool_and("fresh").alias("fresh")
    )
    by_node = Window.partitionBy("node")
    num_links = count_if(col("similarity") >= settings.threshold).over(by_node)
    enlarged = least(2 * num_links, lit(settings.max_neighbours))
    ranked = edges.withColumns(
        {
            "rank": row_number().over(
                by_node.orderBy(desc_nulls_last("similarity"), "other")
            ),
            "room": when(
                num_links < settings.neighbours, settings.neighbours
            ).otherwise(enlarged),
            "saturated": num_links >= settings.max_neighbours,
        }
    )
    retained_edges = ranked.filter(col("tie") | (col("rank") <= col("room")))
    return materialize(retained_edges.drop("tie", "rank", "room"), "neighbours")


def run_nn_descent(
    nodes: DataFrame, settings: Descent, seed: int = 0, graph: DataFrame | None = None
) -> DataFrame:
    """Initialise or extend a graph with a new forest's candidates, then refine it to convergence.

    `nodes` has a unique `node`, its `code` and the `block` within which it is compared.
    """
    if settings.trees is None:
        max_block_size = nodes.groupBy("block").count().agg(F.max("count")).first()[0]
        settings = replace(settings, trees=settings.trees_for(max_block_size or 0))
    graph = _merge(graph, _generate_forest_candidates(nodes, settings, seed), settings)
    is_new = col("fresh")
    similarity = col("similarity")
    while True:
        num_edges, num_new_edges, num_new_links = graph.agg(
            count(similarity),
            count_if(is_new & similarity.isNotNull()),
            count_if(is_new & ~col("saturated") & (similarity >= settings.threshold)),
        ).first()
        if not num_new_links and num_new_edges <= settings.settled * num_edges:
            return graph
        graph = _merge(
            graph, _generate_neighbour_candidates(graph, nodes, settings), settings
        )
