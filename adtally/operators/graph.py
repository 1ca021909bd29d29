"""Traversal algorithms for a directed graph given as distinct (parent, child) edges.

The graph may be of any depth and may have cycles. Each iteration runs a few joins and materializes
the result to shared storage, so plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    posexplode,
    size,
    when,
)

from adtally.operators.frames import union_by_name
from adtally.operators.joins import join_lookup
from adtally.storage.scratch import materialize, replace_materialized

_LEVELS_PER_PASS = 4


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("parent") != col("child"))


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        paths.join(edges, col("node") == col("parent"))
        .filter(~array_contains("nodes", col("child")))
        .select(
            col("child").alias("node"), concat("nodes", array("child")).alias("nodes")
        )
    )


def find_simple_paths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every simple path from a start `node`, as its end `node` and its `nodes` array."""
    edges = materialize(_drop_self_loops(edges))
    frontier = materialize(start_nodes.select("node", array("node").alias("nodes")))
    path_dfs, path_length = [frontier], 1
    while not frontier.isEmpty():
        levels = []
        for _ in range(_LEVELS_PER_PASS):
            frontier = _extend_paths(frontier, edges)
            levels.append(frontier)
        path_length += _LEVELS_PER_PASS
        path_dfs.append(materialize(union_by_name(levels)))
        frontier = path_dfs[-1].filter(size("nodes") == path_length)
    return union_by_name(path_dfs)


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` from each `ancestor` to every other reachable `node`.

    With all distances up to d known, a longer shortest path of up to 2d edges is one of length d
    followed by a known one. The number of iterations is therefore logarithmic in the depth.
    """
    distances = materialize(
        _drop_self_loops(edges).selectExpr(
            "parent AS ancestor", "child AS node", "1 AS distance"
        )
    )
    max_distance = 1
    while not (frontier := distances.filter(col("distance") == max_distance)).isEmpty():
        extended = (
            frontier.select("ancestor", col("node").alias("via"))
            .join(distances.withColumnRenamed("ancestor", "via"), "via")
            .select(
                "ancestor", "node", (col("distance") + max_distance).alias("distance")
            )
            .filter(col("ancestor") != col("node"))
        )
        pairs = distances.unionByName(extended).groupBy("ancestor", "node")
        distances = replace_materialized(
            distances, pairs.agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2
    return distances


def _with_min_neighbour(pairs: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = pairs.groupBy(col("high").alias("_node")).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(
        pairs, min_neighbours.withColumnRenamed("_node", endpoint_col), [endpoint_col]
    )


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(pairs, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_min_neighbour(pairs, "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = pairs.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("ties")
    )
    return nodes.filter("is_high = 1 AND ties > 1").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with `component`, the smallest node in its weakly connected component.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increases the number of edges and collects no adjacency lists.
    """
    endpoint_exprs = ("greatest(parent, child) AS high", "least(parent, child) AS low")
    pairs = materialize(_drop_self_loops(edges).selectExpr(*endpoint_exprs).distinct())
    while not _is_star_forest(pairs):
        pairs = replace_materialized(pairs, _small_star(_large_star(pairs)))
    labelled = join_lookup(nodes, pairs.toDF("node", "component"), ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))
