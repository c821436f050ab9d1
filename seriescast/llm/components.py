"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the component's smallest node.

    In each round a node takes the smallest label among its neighbours' and
    its own, then the label of that label, so that labels cross long chains in
    few rounds. Labels are written to the shared folder after each round.
    """
    both = written(edges.union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    labels = written(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(seen, labels.node == seen.a).select("node", "component", F.least("component", "near").alias("near"))
        of = labels.select(F.col("node").alias("near"), F.col("component").alias("beyond"))
        changed = F.col("component") != F.least("near", "beyond")
        following = written(
            nearest.join(of, "near").select("node", F.least("near", "beyond").alias("component"), changed.alias("changed")), "labels"
        )
        labels = following.select("node", "component")
        if following.where("changed").isEmpty():
            return labels
