"""Approximate nearest neighbour search by inner product, with one small-world graph per shard.

The index is a regular table that can be persisted and reused. Each row is a node: its `embedding`,
the `vec_ids` that share it, and its `neighbours` across all layers as one flat array. Queries are
replicated to every shard in blocks, and the per-shard results are merged into a global top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.small_world import build_layers, search_layers
from tillhouse.llm.vectors import is_valid_vector, to_matrix
from tillhouse.session import materialize

MIN_SHARDS = 4
SHARD_ROWS = 65_536
QUERY_BLOCK_ROWS = 65_536

_QUERIES_AT_ONCE = 128
_HITS = pa.schema(
    {"query_id": pa.int64(), "vec_ids": pa.list_(pa.int64()), "score": pa.float64()}
)
_HITS_DDL = "query_id long, vec_ids array<long>, score double"


def _select_valid_embeddings(df: DataFrame) -> DataFrame:
    valid_rows = df.where(col("vec_id").isNotNull() & is_valid_vector(col("embedding")))
    dimension = size("embedding").alias("dimension")
    return valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding", dimension
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    by_id = _select_valid_embeddings(queries).groupBy(col("vec_id").alias("query_id"))
    return by_id.agg(F.min("embedding").alias("query")).withColumn(
        "dimension", size("query")
    )


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] to fit float32, which is precise enough for graph traversal, and cast."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_index(
    embeddings: DataFrame, shards: int | None = None, links: int = 16, beam: int = 64
) -> DataFrame:
    """Build a sharded index, connecting each new node to `links` of its `beam` nearest candidates.

    Rows are hash-partitioned by id, so duplicate vectors spread evenly across shards, and collapse
    into one node within a shard. By default a shard has at most about `SHARD_ROWS` rows.

    A row is skipped if its id is null, or its vector is null, empty or zero, or has a null or
    non-finite element. Duplicate rows count once. Each vector dimension gets separate graphs.
    """
    if not 2 <= links <= beam:
        raise ValueError("need 2 <= links <= beam")
    shards = shards or max(MIN_SHARDS, math.ceil(embeddings.count() / SHARD_ROWS))
    shard = pmod(xxhash64("vec_id"), lit(shards)).cast("int").alias("shard")
    nodes = _select_valid_embeddings(embeddings).groupBy(
        "dimension", shard, "embedding"
    )
    nodes = nodes.agg(
        sort_array(collect_set("vec_id")).cast("array<long>").alias("vec_ids")
    )
    graph_schema = StructType.fromDDL("node int, layers int, neighbours array<int>")
    schema = StructType(nodes.schema.fields + graph_schema.fields)

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("order").drop_columns("order")
        layers = build_layers(
            _to_scaled_float32(to_matrix(table["embedding"])), links, beam
        )
        node_ids = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.concatenate(layers)[np.argsort(node_ids, kind="stable")]
        layer_counts = np.bincount(node_ids).astype(np.int32)
        offsets = lengths_to_offsets(layer_counts * adjacency.shape[1]).astype(np.int32)
        return (
            table.append_column(
                "node", pa.array(np.arange(len(layer_counts), dtype=np.int32))
            )
            .append_column("layers", pa.array(layer_counts))
            .append_column(
                "neighbours", pa.ListArray.from_arrays(offsets, adjacency.ravel())
            )
            .cast(to_arrow_schema(schema))
        )

    nodes_with_order = nodes.withColumn("order", xxhash64("embedding"))
    return materialize(
        nodes_with_order.groupBy("dimension", "shard").applyInArrow(
            build_shard, schema
        ),
        "index",
    )


class _IndexShard:
    """One shard of the index, loaded into in-memory arrays."""

    def __init__(self, table: pa.Table, count: int):
        table = table.sort_by("node")
        self.count = min(count, table.num_rows)
        self.exact = to_matrix(table["embedding"])
        self.vectors = _to_scaled_float32(self.exact)
        self.vec_ids = pc.list_slice(table["vec_ids"], 0, count).combine_chunks()
        self.lowest_ids = pc.list_element(self.vec_ids, 0).to_numpy()
        layer_counts = table["layers"].to_numpy()
        adjacency = np.asarray(pc.list_flatten(table["neighbours"])).reshape(
            layer_counts.sum(), -1
        )
        offsets = lengths_to_offsets(layer_counts)[:-1]
        self.layers = [
            adjacency[offsets[layer_counts > level] + level]
            for level in range(layer_counts.max())
        ]

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate nearest nodes and their exact scores, breaking ties by lower id."""
        candidates = search_layers(
            self.vectors, self.layers, _to_scaled_float32(queries, axis=1), beam
        )
        candidates = candidates[:, : min(2 * self.count, len(self.exact))]
        scores = (self.exact[candidates] * queries[:, None, :]).sum(axis=2)
        order = np.lexsort((self.lowest_ids[candidates], -scores), axis=1)[
            :, : self.count
        ]
        return np.take_along_axis(candidates, order, 1), np.take_along_axis(
            scores, order, 1
        )

    def beam_for(self, queries: np.ndarray, target_recall: float) -> int:
        """Find a beam width at which `queries` reach `target_recall` against brute-force search."""
        min_scores = np.partition(queries @ self.exact.T, -self.count, axis=1)[
            :, [-self.count]
        ]
        min_scores -= 1e-9 * np.abs(min_scores)
        beam = 4 * self.count
        while (
            beam < len(self.exact)
            and (self.nearest(queries, beam)[1] >= min_scores).mean() < target_recall
        ):
            beam += beam // 2
        return beam


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    candidates = hits.select("query_id", explode("vec_ids").alias("vec_id"), "score")
    candidates = candidates.where(col("vec_id") != col("query_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.96
) -> DataFrame:
    """Return each query's approximate top `k`, excluding itself: `query_id`, `rank`, `vec_id`, `score`.

    Queries have the same schema as the indexed rows. The score is the double-precision inner product
    of the original vectors, and ties go to the lower id. Each task tunes its beam width until its
    first batch of queries reaches `target_recall` against brute-force search.

    A query returns all candidates if there are fewer than `k`, and no rows if it is not valid for
    indexing. Queries are deduplicated by id, keeping the lowest vector. Empty input gives no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(_deduplicate_queries(queries), "queries")
    num_blocks = max(math.ceil(queries.count() / QUERY_BLOCK_ROWS), 1)
    last_shard = index.agg(F.max("shard")).first()[0] or 0

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not nodes.num_rows or not query_block.num_rows:
            return _HITS.empty_table()
        shard = _IndexShard(nodes, k + 1)
        query_block = query_block.sort_by("order")
        beam = shard.beam_for(
            to_matrix(query_block["query"][:_QUERIES_AT_ONCE]), target_recall
        )
        hits = []
        for batch in query_block.to_batches(_QUERIES_AT_ONCE):
            neighbours, scores = shard.nearest(to_matrix(batch["query"]), beam)
            query_ids = np.repeat(batch["query_id"].to_numpy(), shard.count)
            columns = [
                query_ids,
                shard.vec_ids.take(neighbours.ravel()),
                scores.ravel(),
            ]
            hits.append(pa.table(columns, _HITS))
        return pa.concat_tables(hits)

    def explode_range(max_value: int) -> Column:
        return explode(sequence(lit(0), lit(max_value)))

    query_hash = xxhash64("query_id")
    query_blocks = queries.withColumns(
        {"order": query_hash, "block": pmod(query_hash, num_blocks).cast("int")}
    )
    group_keys = ("dimension", "shard", "block")
    nodes = index.withColumn("block", explode_range(num_blocks - 1)).groupBy(
        *group_keys
    )
    cogrouped = nodes.cogroup(
        query_blocks.withColumn("shard", explode_range(last_shard)).groupBy(*group_keys)
    )
    return _select_top_k(cogrouped.applyInArrow(search_shard, _HITS_DDL), k)


def measure_recall(
    results: DataFrame,
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    audit_rows: int = 256,
) -> float:
    """Measure the recall@k of `search` results on a sample of the queries.

    Ground truth comes from a brute-force scan of every row. Ties with the k-th score count as hits.
    """
    sample = (
        _deduplicate_queries(queries)
        .orderBy(xxhash64("query_id", lit(1)))
        .limit(audit_rows)
    )
    broadcast_sample = results.sparkSession.sparkContext.broadcast(sample.toArrow())

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension in np.intersect1d(
                batch["dimension"], broadcast_sample.value["dimension"]
            ):
                candidates = batch.filter(pc.equal(batch["dimension"], dimension))
                query_rows = broadcast_sample.value.filter(
                    pc.equal(broadcast_sample.value["dimension"], dimension)
                )
                scores = (
                    to_matrix(query_rows["query"])
                    @ to_matrix(candidates["embedding"]).T
                )
                top_indices = np.argsort(-scores, axis=1)[:, : k + 1]
                columns = [
                    np.repeat(query_rows["query_id"].to_numpy(), top_indices.shape[1]),
                    candidates["vec_id"]
                    .to_numpy()[top_indices]
                    .reshape(-1, 1)
                    .tolist(),
                    np.take_along_axis(scores, top_indices, 1).ravel(),
                ]
                yield pa.record_batch(columns, _HITS)

    exact = _select_top_k(
        _select_valid_embeddings(embeddings)
        .distinct()
        .mapInArrow(search_brute_force, _HITS_DDL),
        k,
    )
    min_score = F.min(col("score") - 1e-9 * F.abs("score")).alias("worst")
    expected = materialize(
        exact.groupBy("query_id").agg(min_score, F.count("*").alias("due")), "audit"
    )
    expected_count = expected.agg(F.sum("due")).first()[0]
    matched = results.join(broadcast(expected), "query_id").where(
        col("score") >= col("worst")
    )
    return matched.count() / expected_count if expected_count else 1.0
