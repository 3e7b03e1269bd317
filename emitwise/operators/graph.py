"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emitwise.sources.tables import write_and_read


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``edges`` (``a``, ``b``) is connected with.

    In each round every node joins its smallest neighbour and edges within the joined sets
    vanish, so the graph shrinks quickly whatever its shape. Nodes without an edge to another one are left out.
    """
    edges = write_and_read(edges.where("a <> b").distinct(), "graph-edges")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = write_and_read(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "graph-parents")
        above = parents.select(F.col("a").alias("up"), F.col("up").alias("top"))
        parents = write_and_read(parents.join(above, "up").select("a", F.col("top").alias("up")), "graph-parents")
        up = parents.select(F.col("a").alias("root"), "up")
        roots = write_and_read(roots.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root")), "graph-roots")
        ends = edges.join(parents, "a").select(F.col("up").alias("x"), F.col("b").alias("a")).join(parents, "a")
        edges = write_and_read(ends.select(F.col("x").alias("a"), F.col("up").alias("b")).where("a <> b").distinct(), "graph-edges")
    return roots
