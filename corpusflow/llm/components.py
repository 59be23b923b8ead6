"""Connected components of a graph held as a table of links.

Every pass gives each node the smallest id among itself and its neighbours, then
replaces the ends of all links by those ids. Links inside a merged group vanish,
so the graph shrinks by at least half each pass and a star of any size takes
one. All passes are joins and minima in Spark; nothing is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat, point either way or join a node to itself; nulls are left
    out. Without links the result is empty.
    """
    both = links.where("a is not null and b is not null")
    both = scratch.save(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    found: DataFrame | None = None
    while True:
        least = scratch.save(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least")), "least"
        )
        if found is None:
            found = least.withColumnRenamed("least", "component")
        else:
            moved = found.join(least.withColumnRenamed("node", "component"), "component", "left")
            found = scratch.save(moved.select("node", F.coalesce("least", "component").alias("component")), "found")
        left = both.join(least.select(F.col("node").alias("a"), F.col("least").alias("x")), "a")
        left = left.join(least.select(F.col("node").alias("b"), F.col("least").alias("y")), "b")
        both = scratch.save(left.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
        if both.isEmpty():
            return found
