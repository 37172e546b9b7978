"""Connected components of an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of edges never grows, paths halve in length with each
iteration, and no component is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.aggregate import summarise
from freightlens.operators.skew import with_salted_aggregates
from freightlens.session import checkpoint_to_shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the smallest node in its connected component.

    ``edges`` has two columns of the same orderable type. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    parent_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    parent_edges = checkpoint_to_shared_dir(parent_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint_to_shared_dir(_small_star(_large_star(parent_edges)))
    roots = parent_edges.selectExpr("parent AS node", "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_salted_aggregates(
        _symmetrise_edges(edges),
        ["node"],
        "neighbour",
        lowest=(F.min, F.least("node", "neighbour")),
    )
    return with_min.filter("neighbour > node").selectExpr(
        "neighbour AS node", "lowest AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    with_min = with_salted_aggregates(
        edges, ["node"], "parent", lowest=(F.min, F.col("parent"))
    )
    return with_min.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has that parent as its only neighbour."""
    degrees = summarise(
        _symmetrise_edges(edges),
        ["node"],
        links=F.count("*"),
        has_parent=F.bool_or(F.col("neighbour") < F.col("node")),
    )
    return degrees.filter("has_parent AND links > 1").isEmpty()
