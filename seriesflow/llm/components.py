"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seriesflow.operators.skew import Lookup
from seriesflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge must connect a ``node`` to a smaller ``other``. Every iteration makes each node's
    smallest neighbour its parent and rewires the remaining edges to those parents, which also
    halves every path, until all components are stars. Minima are aggregated map-side and the edges
    of high-degree nodes are joined in place, so no task collects a full adjacency list.
    """
    while True:
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("other").alias("root"), F.max("other").alias("last")
            )
        )
        links = parents.select("node", "root")
        non_root_parents = (
            links.select(col("root").alias("node")).distinct().join(links, "node")
        )
        if (
            links.filter(parents["root"] != parents["last"])
            .unionByName(non_root_parents)
            .isEmpty()
        ):
            return links

        lookup = Lookup(links, ["node"])
        joined = lookup.join(edges).selectExpr(
            "node AS child", "root AS parent", "other AS node"
        )
        endpoints = lookup.join(joined, "left").selectExpr(
            "IF(node = parent, child, parent) AS one", "coalesce(root, node) AS two"
        )
        rewired = endpoints.selectExpr(
            "greatest(one, two) AS node", "least(one, two) AS other"
        )
        edges = materialize(rewired.filter("node != other").distinct())
