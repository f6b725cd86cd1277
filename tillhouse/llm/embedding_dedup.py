"""Near-duplicate embedding detection with NN-descent, connected components and a recall audit.

Identical vectors are first collapsed into one node. NN-descent runs on quantized vectors, with the
threshold relaxed by the quantization error, and borderline pairs are verified exactly. Where even
the largest neighbour lists are saturated with links, the surrounding nodes form a candidate pool,
whose links are counted exactly in tiles without materializing the pairs.
"""

import math
import warnings
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.neighbour_descent import (
    Descent,
    run_nn_descent,
    label_connected_components,
    split_batch_by_block,
)
from tillhouse.llm.vectors import (
    cosine_similarity,
    encode,
    is_valid_vector,
    to_normalized_matrix,
)
from tillhouse.operators.graph import connected_components
from tillhouse.session import materialize

TILE_ROWS = 1024

# Exceeds the floating-point error of an angle, so the triangle inequality still holds.
_ANGLE_MARGIN = 1e-6

# Caps the broadcast per audit pass at about 16 MB of doubles. Larger audits take more passes.
_AUDIT_PARTS_AT_ONCE = 2**21


class EmbeddingGroups(NamedTuple):
    """One row in `vectors` per input row, and the audited `recall` (None if no link was sampled)."""

    vectors: DataFrame
    recall: float | None


class _RecallAudit(NamedTuple):
    """Exact link counts by audited node. A `sparse` node's links do not fill its neighbour list."""

    sparse: dict[int, int]
    crowded: dict[int, int]


def _build_candidate_pools(
    graph: DataFrame, nodes: DataFrame, settings: Descent
) -> DataFrame:
    """Assign a `pool` and `band` to each node that is connected or close to a saturated node.

    Bands are concentric rings around the pool's lowest node, each as wide as the threshold angle,
    so links never skip a band. Band 0 is a ball of half that width, in which every pair is linked.
    """
    saturated = graph.filter("saturated").select("node").distinct()
    nearby_edges = graph.filter(col("similarity") >= settings.cosine_at(2))
    nearby_edges = nearby_edges.join(saturated.toDF("other"), "other", "left_semi")
    edges = (
        graph.filter(isnull("similarity"))
        .unionByName(nearby_edges)
        .select("node", "other")
    )
    pools = connected_components(edges).toDF("node", "pool")
    saturated_pools = (
        pools.join(saturated, "node", "left_semi").select("pool").distinct()
    )
    centres = (
        nodes.select("node", "embedding")
        .toDF("pool", "centre")
        .join(saturated_pools, "pool")
    )

    band_width = math.acos(settings.threshold)
    similarity = cosine_similarity(col("embedding"), col("centre"))
    angle = acos(greatest(least(similarity, lit(1.0)), lit(-1.0)))
    band = ceil((angle - band_width / 2 + _ANGLE_MARGIN) / (band_width + _ANGLE_MARGIN))
    members = nodes.join(pools, "node").join(
        materialize(centres, "pool-centres"), "pool"
    )
    members = members.select("pool", band.alias("band"), "node", "copies", "embedding")
    return materialize(members, "pools")


def _count_pool_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return partial `links` counts per pool member, each with a connected node in `tied`."""
    band = col("band")
    other_band = col("other_band")
    band_stats = members.groupBy("pool", "band").agg(
        ceil(F.count("*") / TILE_ROWS).alias("tiles"),
        F.sum("copies").alias("band_copies"),
        F.min("node").alias("tied"),
    )
    band_stats = materialize(band_stats, "pool-bands")
    members = members.join(band_stats, ["pool", "band"])
    core_links = (col("band_copies") - col("copies")).alias("links")
    core_counts = members.filter(band == 0).select("node", core_links, "tied")

    tile_key = array(band, pmod(xxhash64("node"), "tiles") + 1)
    other_key = array(other_band, "other_tile")
    other_bands = band_stats.select("pool", "band", "tiles").toDF(
        "pool", "other_band", "other_tiles"
    )
    tile_pair_rows = (
        members.withColumn("other_band", explode(sequence(band - 1, band + 1)))
        .filter(band + other_band > 0)
        .join(other_bands, ["pool", "other_band"])
        .withColumn("other_tile", explode(sequence(lit(1), "other_tiles")))
        .select(
            concat(
                array("pool"), least(tile_key, other_key), greatest(tile_key, other_key)
            ).alias("task"),
            (tile_key <= other_key).alias("left"),
            (tile_key >= other_key).alias("right"),
            "node",
            "copies",
            "embedding",
        )
    )

    def count_links(table: pa.Table) -> pa.Table:
        node_ids = table["node"].to_numpy()
        copies = table["copies"].to_numpy()
        left, right = (
            np.flatnonzero(table[side].to_numpy()) for side in ("left", "right")
        )
        vectors = to_normalized_matrix(table["embedding"])
        is_linked = (vectors[left] @ vectors[right].T >= threshold) & (
            left[:, None] != right
        )
        link_counts = np.zeros(len(node_ids), np.int64)
        link_counts[left], link_counts[right] = (
            is_linked @ copies[right],
            copies[left] @ is_linked,
        )
        left_idx, right_idx = np.nonzero(is_linked)
        components = label_connected_components(
            node_ids, left[left_idx], right[right_idx]
        )
        return pa.table(
            {"node": node_ids, "links": link_counts, "tied": components}
        ).filter(link_counts > 0)

    tile_counts = tile_pair_rows.groupBy("task").applyInArrow(
        count_links, "node long, links long, tied long"
    )
    counts = (
        tile_counts.union(core_counts)
        .groupBy("node", "tied")
        .agg(F.sum("links").alias("links"))
    )
    return counts.select("node", "links", "tied")


def _verify_edges(
    edges: DataFrame, nodes: DataFrame, threshold: float, tolerance: float
) -> DataFrame:
    """Return the distinct edges that meet `threshold`, given angle errors of at most `tolerance`."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    angle = acos(least(F.max("similarity"), lit(1.0)))
    pairs = edges.groupBy(*endpoints).agg(
        (angle + tolerance <= math.acos(threshold)).alias("sure")
    )
    pairs = materialize(pairs, "embedding-pairs")
    vectors = nodes.select("node", "embedding")
    verified = pairs.filter(~col("sure")).join(vectors, "node")
    verified = verified.join(vectors.toDF("other", "other_embedding"), "other")
    verified = verified.filter(
        cosine_similarity(col("embedding"), col("other_embedding")) >= threshold
    )
    return (
        pairs.filter("sure")
        .select("node", "other")
        .union(verified.select("node", "other"))
    )


def _count_links(
    graph: DataFrame, nodes: DataFrame, settings: Descent, tolerance: float
) -> DataFrame:
    """Return partial counts of `links` to other nodes' rows, each with a connected node in `tied`."""

    def count_edge_links(edges: DataFrame) -> DataFrame:
        pairs = _verify_edges(edges, nodes, settings.threshold, tolerance)
        symmetric_edges = pairs.selectExpr(
            "stack(2, node, other, other, node) AS (node, tied)"
        )
        return symmetric_edges.join(
            nodes.select("node", "copies").toDF("tied", "links"), "tied"
        )

    edges = graph.filter(col("similarity") >= settings.widened(tolerance).threshold)
    if graph.filter("saturated").isEmpty():
        return materialize(count_edge_links(edges), "embedding-links")
    # Both endpoints of a candidate edge share a component, so no edge crosses a pool boundary.
    members = _build_candidate_pools(graph, nodes, settings)
    pool_links = _count_pool_links(members, settings.threshold)
    links = count_edge_links(edges.join(members, "node", "left_anti")).unionByName(
        pool_links
    )
    return materialize(links, "embedding-links")


def _count_exact_links(
    sample: DataFrame, nodes: DataFrame, threshold: float
) -> list[Row]:
    """Count `links` and distinct `partners` by brute force for each sampled `node` that has any."""
    sample = sample.select("node", "block", "embedding").toArrow()
    sample_by_block = {
        block["block"][0].as_py(): (
            block["node"].to_numpy(),
            to_normalized_matrix(block["embedding"]),
        )
        for batch in sample.sort_by("block").combine_chunks().to_batches()
        for block in split_batch_by_block(batch)
    }
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample_by_block)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in split_batch_by_block(batch.sort_by("block"))
        ):
            if block_sample := broadcast_sample.value.get(block["block"][0].as_py()):
                sample_ids, sample_vectors = block_sample
                candidate_ids = block["node"].to_numpy()
                copies = block["copies"].to_numpy()
                candidate_matrix = to_normalized_matrix(block["embedding"]).T
                link_counts, partner_counts = np.zeros((2, len(sample_ids)), np.int64)
                chunk_size = max(TILE_ROWS**2 // len(candidate_ids), 1)
                for start in range(0, len(sample_ids), chunk_size):
                    is_linked = (
                        sample_vectors[start : start + chunk_size] @ candidate_matrix
                        >= threshold
                    )
                    rows = start + np.flatnonzero(is_linked.any(axis=1))
                    is_linked = is_linked[rows - start] & (
                        sample_ids[rows, None] != candidate_ids
                    )
                    link_counts[rows], partner_counts[rows] = (
                        is_linked @ copies,
                        is_linked.sum(axis=1),
                    )
                columns = {
                    "node": sample_ids,
                    "links": link_counts,
                    "partners": partner_counts,
                }
                yield pa.record_batch(columns).filter(link_counts > 0)

    counts = nodes.drop("key").mapInArrow(
        count_links, "node long, links long, partners long"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("links", "partners"))
    exact_counts = counts.groupBy("node").agg(*sum_exprs).collect()
    broadcast_sample.destroy()
    return exact_counts


def _run_recall_audit(
    nodes: DataFrame, settings: Descent, initial_rows: int, min_sparse: int
) -> _RecallAudit:
    """Expand the audit sample until it has `min_sparse` sparse nodes or covers every node."""
    num_nodes, dimension = nodes.agg(F.count("*"), F.max(size("embedding"))).first()
    bucket = pmod(col("key")[0], lit(num_nodes))
    audit = _RecallAudit({}, {})
    start = 0
    sample_size = initial_rows
    while start < num_nodes:
        end = start + max(min(sample_size, _AUDIT_PARTS_AT_ONCE // dimension), 1)
        sample = nodes.filter(bucket.between(start, end - 1))
        # Cap the crowded nodes, or large groups would exhaust memory while sampling for rare pairs.
        needs_crowded = len(audit.crowded) <= min_sparse
        for node, link_count, partner_count in _count_exact_links(
            sample, nodes, settings.threshold
        ):
            if partner_count < settings.neighbours:
                audit.sparse[node] = link_count
            elif needs_crowded:
                audit.crowded[node] = link_count
        if len(audit.sparse) >= min_sparse:
            break
        # Extrapolate from the sparse rate so far and oversample by 25% to avoid an extra pass.
        start = end
        sample_size = math.ceil(end * (1.25 * min_sparse / (len(audit.sparse) + 1) - 1))
    return audit


def _estimate_recall(links: DataFrame, audit: _RecallAudit) -> float | None:
    """The mean share of their links that the sparse or the crowded nodes have, whichever is lower.

    They are judged apart, because a large group would hide the loss of isolated pairs.
    """
    strata = [true_counts for true_counts in audit if true_counts]
    if not strata:
        return None
    audited_nodes = pa.table(
        {"node": [node for true_counts in strata for node in true_counts]}
    )
    audited_nodes = broadcast(links.sparkSession.createDataFrame(audited_nodes))
    found_counts = dict(
        links.join(audited_nodes, "node").groupBy("node").sum("links").collect()
    )
    return min(
        sum(
            min(found_counts.get(node, 0) / count, 1)
            for node, count in true_counts.items()
        )
        / len(true_counts)
        for true_counts in strata
    )


def _summarize_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each `key` whose rows have links."""
    link_totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "tied").distinct())
    node_stats = nodes.join(link_totals, "node", "left").join(
        components, "node", "left"
    )
    node_stats = node_stats.select(
        "key",
        "lowest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "node").alias("component"),
    )
    node_stats = materialize(node_stats.filter(col("n_links") > 0), "embedding-groups")
    component_ids = node_stats.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    return node_stats.join(materialize(component_ids, "group-names"), "component")


def embedding_groups(
    embeddings: DataFrame,
    settings: Descent = Descent(),
    audit_rows: int = 1024,
    min_recall: float = 0.995,
    max_forests: int = 8,
    audit_min_sparse: int = 600,
) -> EmbeddingGroups:
    """Link vectors with the same `label` whose double-precision cosine meets the threshold.

    Returns each row's `vec_id`, `n_links` (the number of directly linked rows), `component_id` (the
    lowest id in its connected component) and `kept` (whether that id is its own). There are no false
    positives, but links can be missed; the tree count scales with the largest label to keep that rare.

    A recall audit compares about `audit_rows` vectors with all others of their label, then samples
    more until `audit_min_sparse` of them have links but are not in a large group. The rarer those
    are, the higher the cost: a table with fewer is audited in full. Forests are added until the
    audited vectors reach `min_recall`, both inside and outside large groups. Warns if `max_forests`
    are not enough. The recall is None if no audited vector has links other than exact duplicates.

    A row has no links if its label is null, or its vector is null, empty or zero, or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to each
    other. `component_id` is null only if the component has no non-null id. Empty input gives no rows.
    """
    vector = col("embedding")
    # Use two hashes, because a single 64-bit hash would collide across billions of vectors.
    key = array(
        *(xxhash64(lit(salt), "label", size(vector), vector) for salt in range(2))
    )
    rows = embeddings.select("vec_id", "label", vector)
    rows = rows.withColumn(
        "key", when(col("label").isNotNull() & is_valid_vector(vector), key)
    )
    nodes = (
        rows.dropna(subset="key")
        .groupBy("key")
        .agg(
            first(xxhash64("label", size(vector))).alias("block"),
            first(vector).alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("lowest"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )
    codes = materialize(encode(nodes), "vector-codes")
    tolerance = 2 * (codes.agg(F.max("error")).first()[0] or 0) + _ANGLE_MARGIN

    audit = _run_recall_audit(nodes, settings, audit_rows, audit_min_sparse)
    graph = None
    for forest in range(max(max_forests, 1)):
        graph = run_nn_descent(codes, settings.widened(tolerance), forest, graph)
        links = _count_links(graph, nodes, settings, tolerance)
        if (recall := _estimate_recall(links, audit)) is None or recall >= min_recall:
            break
    else:
        warnings.warn(
            f"the audited vectors have only {recall:.3f} of their links", stacklevel=2
        )

    component_id = coalesce("component_id", "vec_id")
    vectors = rows.join(_summarize_nodes(nodes, links), "key", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
    return EmbeddingGroups(vectors, recall)
