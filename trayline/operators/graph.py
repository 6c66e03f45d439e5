"""Graph algorithms built on iterative joins. Each iteration is materialized to keep plans small and restartable."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.operators.reshape import union_all
from trayline.operators.skew import as_lookup
from trayline.session import materialize

# Number of BFS levels between materializations of the visited set, which bounds plan size on deep graphs.
_LEVELS_PER_TABLE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), label each node with its component's minimum node as ``component``.

    The minimum nodes themselves and isolated nodes are omitted. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): long chains shrink geometrically, the edge count never grows, and the
    neighbours of a high-degree node are only combined through a partial ``min`` aggregation.
    """
    # Orient every edge from its larger endpoint, ``node``, to its smaller one, ``other``.
    edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(edges.filter("node <> other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return as_lookup(
        edges.groupBy("node").agg(F.min("other").alias("lowest")), ["node"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return edges.join(min_neighbours, "other", "left").selectExpr(
        "node", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, points_down)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("points_down").alias("points_down")
    )
    return degrees.filter("points_down = 1 AND degree > 1").isEmpty()


def breadth_first_search(
    roots: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return every ``node`` reachable from each ``root``, with its minimum ``depth``.

    ``edges`` are directed from ``node`` to ``target``, have a ``label``, and are followed only where the
    ``scope`` columns match. The output ``label`` is the minimum over the final edges of the shortest paths,
    or null at depth 0. Each iteration expands only newly visited nodes, so the search terminates on cycles.
    """
    keys = [*scope, "root", "node"]
    edges = materialize(
        edges.groupBy(*scope, "node", "target").agg(F.min("label").alias("label"))
    )
    frontier = materialize(
        roots.select(*scope, "root")
        .distinct()
        .selectExpr("*", "root AS node", "0 AS depth")
    )
    visited = union_all([frontier, edges.select("label").limit(0)])
    for depth in count(1):
        frontier = materialize(
            frontier.select(*keys)
            .join(edges, [*scope, "node"])
            .groupBy(*scope, "root", F.col("target").alias("node"))
            .agg(F.min("label").alias("label"))
            .join(visited, keys, "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_TABLE == 0:
            visited = materialize(visited)
