"""Connected components, for grouping transitively linked nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillhouse.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    # Joining on an aggregate instead of the grouping key shuffles both sides, which AQE needs in
    # order to split the skewed partition holding a large component's root.
    min_neighbours = edges.groupBy("high").agg(
        F.min("high").alias("node"), F.min("low").alias("lowest")
    )
    return edges.join(
        min_neighbours.drop("high"), col("low") == col("node"), "left"
    ).select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.join(min_neighbours, "high").select(
        source.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        (bool_or("has_lower") & (count("*") > 1)).alias("inner")
    )
    return nodes.filter(col("inner")).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the minimum node of its `component`.

    This alternates the two star operations of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Long paths shrink geometrically, the edge count never grows, and
    neighbours are aggregated rather than collected into lists. Self-loops are ignored.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") > col("low")), "links")
    while not _is_star_forest(edges):
        next_edges = _small_star(_large_star(edges))
        edges = materialize(next_edges.distinct(), "links")
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")
