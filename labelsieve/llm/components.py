"""Connected components of a graph held as a table of edges.

Alternates two steps until nothing changes: every node hands its larger
neighbours to the smallest node it knows, then its smaller ones. The number of
rounds grows with the logarithm of the longest chain. All steps are grouped
minimums and joins; nothing but a row count and a checksum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelsieve.llm.worktables import WorkTables


def connected_components(edges: DataFrame, tables: WorkTables) -> DataFrame:
    """``edges`` (a, b) to one row per node with an edge: node, component, the
    smallest node that can be reached. Edges with a null end or from a node to
    itself say nothing; repeated and reversed edges count once."""
    links = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        links = tables.keep(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if state == before or not state[0]:
            roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
        before = state
        links = _smaller_to_smallest(_larger_to_smallest(links)).distinct()


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
        links.select(F.col("high").alias("node"), F.col("low").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    larger = both.where("other > node").join(smallest, "node")
    return larger.select(F.col("other").alias("high"), "low").distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").where("low != least")
    return others.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
        smallest.select("high", F.col("least").alias("low")))
