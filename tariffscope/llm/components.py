"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.config import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Each round a node takes the smallest root among its own and its
    neighbours', then the root of that root, so that chains shorten
    geometrically. Every round ends in a checkpoint.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    both = cut_lineage(both.where(F.col("a") != F.col("b")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    roots = cut_lineage(roots.select("node", F.least("node", "b").alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        own = roots.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("root").alias("before"), F.least("root", "near").alias("root")
        )
        jump = roots.select(F.col("node").alias("at"), F.col("root").alias("further"))
        new = own.join(jump, F.col("root") == F.col("at")).select("node", "before", F.least("root", "further").alias("root"))
        new = cut_lineage(new)
        roots = new.select("node", "root")
        if new.where(F.col("root") < F.col("before")).isEmpty():
            return roots
