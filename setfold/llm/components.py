"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setfold.llm.tables import stored


def _ordered(salt: Column, node: str) -> Column:
    return F.struct(F.xxhash64(salt, node).alias("h"), F.col(node).alias("v"))


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, root): one common root for all nodes that links join, directly or through others.

    Every round each node joins the neighbour (or itself) that comes first in that round's hash order,
    and links between joined nodes are carried over to their roots. The number of nodes falls by a
    constant share per round, whatever the shape of the graph, and only tables in the shared folder
    pass from round to round. Nodes without links are not listed.
    """
    edges = stored(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        salt = F.lit(len(steps))
        first = both.groupBy("a").agg(F.min(_ordered(salt, "b")).alias("other"))
        moved = stored(first.select(F.col("a").alias("node"), F.least("other", _ordered(salt, "a"))["v"].alias("root")), "roots")
        steps.append(moved)
        edges = edges.join(moved.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
        edges = edges.join(moved.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        edges = stored(edges.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = steps.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return roots
