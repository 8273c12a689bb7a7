"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.files import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its least node.

    Every round merges each node into its least neighbour and keeps the edges between
    merged nodes, so a star is done in one round and paths shrink by a factor.  Each
    round's tables are stored: a lost executor costs one step, not the whole run.
    Loops, repeated and reversed edges are fine; edges with a null are ignored.
    """
    edges = stored(edges.select("a", "b").dropna().where("a <> b").distinct(), "edges")
    merges = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.col("node")).alias("into")), "merges")
        merges.append(merged)
        edges = stored(
            edges.join(merged.select(F.col("node").alias("a"), F.col("into").alias("_a")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("_b")), "b")
            .where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .distinct(), "edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = merges.pop().withColumnRenamed("into", "component")
    for merged in reversed(merges):
        later = result.withColumnRenamed("node", "into")
        result = stored(merged.join(later, "into", "left")
                        .select("node", F.coalesce("component", "into").alias("component")), "merges")
    return result
