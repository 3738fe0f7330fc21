"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes takes about log2(n) iterations.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.operators.skew import HotKeys, find_hot_keys, salted_join
from revisory.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected graph in the two columns of ``edges``.

    A component's ID is its smallest node. That node has no row in the result.
    """
    src, dst = (F.col(name) for name in edges.columns)
    parent_edges = materialize(
        edges.filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    while True:
        endpoints = parent_edges.selectExpr(
            "stack(2, node, true, parent, false) AS (node, points_down)"
        )
        unconverged_count, max_degree = (
            endpoints.groupBy("node")
            .agg(F.count("*").alias("degree"), F.max("points_down").alias("has_parent"))
            .selectExpr("count_if(has_parent AND degree > 1)", "max(degree)")
            .first()
        )
        if not unconverged_count:
            return parent_edges.withColumnRenamed("parent", "component")
        hot_nodes = find_hot_keys(endpoints, ["node"], at_most=max_degree)
        parent_edges = materialize(
            _small_star(_large_star(parent_edges, hot_nodes), hot_nodes)
        )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = salted_join(
        edges, grandparents, ["parent"], "left", replace(hot_nodes, columns=("parent",))
    )
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    joined = salted_join(edges, _min_parent_per_node(edges), ["node"], hot=hot_nodes)
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()
