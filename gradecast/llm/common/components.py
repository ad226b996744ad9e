"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from gradecast.llm.common.tables import count_by_key, skew_aware_join
from gradecast.runtime import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Materialize distinct edges from the larger endpoint (``node``) to the smaller (``root``)."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return materialize(oriented.filter("node != root").distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbour."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    neighbours = count_by_key(symmetric_edges, ["node"], F.min("root").alias("parent"))
    return materialize(neighbours.filter("parent < node AND n_rows > 1"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no output row.

    ``edges`` has two node id columns. In each iteration, a node's parent is its smallest neighbour.
    The edge to the parent is redirected to the grandparent, and every other edge to the parents of
    its endpoints (Liu and Tarjan, 2019). The edge count never grows, and long paths halve until
    only stars remain. Each iteration is materialized, and no task needs all of a node's edges.
    """
    edges = _canonicalize_edges(edges)
    while not (parents := _find_unconverged_nodes(edges)).isEmpty():
        root_parents = parents.withColumnsRenamed(
            {"node": "root", "parent": "root_parent"}
        )
        joined = skew_aware_join(
            skew_aware_join(edges, parents, ["node"], "left"),
            root_parents,
            ["root"],
            "left",
        )
        upper = when(col("parent") != col("root"), col("parent")).otherwise(col("node"))
        lower = coalesce("root_parent", "root")
        edges = _canonicalize_edges(
            joined.select(upper.alias("upper"), lower.alias("lower"))
        )
    return edges


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a `connected_components` result with new edges, recomputing only affected roots."""
    for _ in edges.columns:
        joined = skew_aware_join(
            edges.toDF("node", "other"), components, ["node"], "left"
        )
        edges = joined.select("other", coalesce("root", "node").alias("node"))
    merged_roots = connected_components(edges)
    remapped = skew_aware_join(
        components, merged_roots.toDF("root", "new_root"), ["root"], "left"
    )
    return materialize(
        merged_roots.union(remapped.select("node", coalesce("new_root", "root")))
    )
