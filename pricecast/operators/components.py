"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); component is its smallest node.

    Each round merges every node into its smallest neighbour and keeps only the edges
    between merged nodes, so long chains shrink fast and a node with very many neighbours
    costs one partial aggregate.  Rounds are saved to the shared folder.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    merged: DataFrame | None = None
    while edges.limit(1).count():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        step = saved(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("to")), "merge")
        if merged is None:
            merged = step.withColumnRenamed("to", "component")
        else:
            now = merged.join(step.withColumnRenamed("node", "component"), "component", "left")
            merged = saved(now.select("node", F.coalesce("to", "component").alias("component")), "components")
        to_a, to_b = step.toDF("a", "a2"), step.toDF("b", "b2")
        edges = saved(edges.join(to_a, "a").join(to_b, "b").where("a2 <> b2").select(
            F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "edges")
    if merged is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return merged
