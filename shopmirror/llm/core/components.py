"""Connected components by alternating star contractions (Kiveris et al., 2014).

Each iteration runs two aggregations and two joins, never increases the edge count, and is
checkpointed to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import Workspace


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node, which is itself omitted from the result.
    """
    endpoints = edge_list.columns
    directed = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("component")
    )
    edges = workspace.table(
        directed.filter(F.col("node") != F.col("component")).distinct()
    )
    while not _is_star_forest(edges):
        edges = workspace.advance(edges, _link_to_min_parent(_shortcut_edges(edges)))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum parent of its smaller endpoint, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "component")
    joined = null_safe_join(edges, grandparents, ["component"], "left")
    return joined.select(
        "node", F.coalesce("least", "component").alias("component")
    ).distinct()


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its minimum parent."""
    min_parents = _min_parents(edges)
    other_parents = null_safe_join(edges, min_parents, ["node"], "inner").filter(
        "component != least"
    )
    return (
        min_parents.union(other_parents.select("component", "least"))
        .toDF("node", "component")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree one."""
    endpoints = edges.select("node", F.lit(True).alias("child"))
    endpoints = endpoints.union(edges.select("component", F.lit(False)))
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("child") & (F.count("*") > 1)).alias("crowded")
    )
    return node_flags.filter("crowded").count() == 0
