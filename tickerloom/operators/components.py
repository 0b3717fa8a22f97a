"""Connected components by star contraction (Kiveris et al., "Connected components in MapReduce
and beyond", 2014). Path lengths shrink geometrically, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import join_lookup
from tickerloom.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = join_lookup(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (name, is_node)")
    node_status = endpoints.groupBy("name").agg(
        F.expr("bool_or(is_node) AND count(*) > 1 AS is_tangled")
    )
    return node_status.filter("is_tangled").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in `edges` to its component's `root` (minimum node).

    `edges` contains undirected (node, neighbour) pairs.
    """
    star_edges = materialize(
        edges.filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS root"
        )
        .distinct()
    )
    while not _has_converged(star_edges):
        star_edges = materialize(_small_star(materialize(_large_star(star_edges))))
    return star_edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `root` and `size` of the connected component of each distinct `node`."""
    node_roots = find_component_roots(edges)
    sizes = node_roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    with_roots = nodes.join(node_roots, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    with_sizes = join_lookup(with_roots, sizes, ["root"], "left")
    return with_sizes.selectExpr("node", "root", "coalesce(size, 1) AS size")
